"""Homes, overlays, clusters and nearest places against plain recomputation."""

from __future__ import annotations

import math

import numpy as np
import pytest
from test_job_results import POLYGON, _areas, _table
from test_jobs import _centroid, _location, _rings, _valid_points
from test_spatial_join import _random_polygon, _wkt

from geoloom.functions import geometry as G
from geoloom.functions.hexgrid import HexGrid
from geoloom.operators.overlay import common_areas, hexagon_shares
from geoloom.plans import homes, overlays, road_risk, sightings
from geoloom.session import work_path
from geoloom.sources import zones as Z

# ------------------------------------------------------------------ overlays


def _common(a, b):
    """Common area of two lists of rings, from strips between all vertices and crossings, where every side runs straight."""
    edges = [[(p, q) for ring in rings for p, q in zip(ring, ring[1:]) if p[0] != q[0]] for rings in (a, b)]
    xs = {p[0] for e in edges for pq in e for p in pq}
    for (p, q) in edges[0]:
        for (s, t) in edges[1]:
            m, n = (q[1] - p[1]) / (q[0] - p[0]), (t[1] - s[1]) / (t[0] - s[0])
            if m != n:
                xs.add((s[1] - n * s[0] - p[1] + m * p[0]) / (m - n))
    lo, hi = max(min(p[0] for pq in e for p in pq) for e in edges), min(max(p[0] for pq in e for p in pq) for e in edges)
    xs, total = sorted(x for x in xs if lo <= x <= hi), 0.0
    for x0, x1 in zip(xs, xs[1:]):
        x = (x0 + x1) / 2
        ys = [sorted(p[1] + (q[1] - p[1]) * (x - p[0]) / (q[0] - p[0]) for p, q in e if min(p[0], q[0]) < x < max(p[0], q[0])) for e in edges]
        spans = [list(zip(y[::2], y[1::2])) for y in ys]
        total += (x1 - x0) * sum(max(0.0, min(u[1], v[1]) - max(u[0], v[0])) for u in spans[0] for v in spans[1])
    return total


@pytest.fixture(scope="module")
def shapes(spark):
    """Concave shapes with holes, some of two parts, turning either way."""
    import random

    rng, out = random.Random(4), {}
    for i in range(24):
        parts = [_random_polygon(rng, rng.randint(0, 4) + 20 * k, rng.randint(0, 4)) for k in range(1 + i % 2)]
        out[i] = [[ring[::-1] if i % 3 == 0 else ring for ring in p] for p in parts]
    rows = Z.with_geometry(spark.createDataFrame([(i, _wkt(p)) for i, p in out.items()], "id int, wkt string"), "wkt")
    return {i: [r for p in parts for r in p] for i, parts in out.items()}, rows.drop("wkt").cache()


def test_common_areas(shapes):
    rings, rows = shapes
    got = {(r["a"], r["b"]): r["area"] for r in common_areas(rows.withColumnRenamed("id", "a"), rows.withColumnRenamed("id", "b"), "a", "b").collect()}
    for i in rings:
        for j in rings:
            assert got.get((i, j), 0.0) == pytest.approx(_common(rings[i], rings[j]), abs=1e-9)


def test_common_areas_leave_out_pairs_that_share_little(shapes):
    rings, rows = shapes
    size = {i: _common(r, r) for i, r in rings.items()}
    sized = rows.withColumn("size", G.area_centroid("geometry")["area"])
    got = {(r["a"], r["b"]): r["area"] for r in common_areas(sized.withColumnRenamed("id", "a"), sized.withColumnRenamed("id", "b"), "a", "b", least=0.3).collect()}
    for i in rings:
        for j in rings:
            both = _common(rings[i], rings[j])
            if both >= 0.3 * (size[i] + size[j] - both):
                assert got[i, j] == pytest.approx(both, abs=1e-9)
    assert len(got) < common_areas(rows.withColumnRenamed("id", "a"), rows.withColumnRenamed("id", "b"), "a", "b").count()


def _hexagon(grid, q, r):
    u, v = grid.size * math.sqrt(3) * (q + r / 2), 1.5 * grid.size * r
    corners = [(u + grid.size * math.cos(math.radians(90 + 60 * k)), v + grid.size * math.sin(math.radians(90 + 60 * k))) for k in range(6)]
    return [[*corners, corners[0]]]


def test_hexagon_shares(shapes):
    rings, rows = shapes
    grid = HexGrid(size=0.7, ref_lat=40.0)
    got = {(r["id"], r["q"], r["r"]): r["share"] for r in hexagon_shares(rows, "id", grid).collect()}
    whole = 1.5 * math.sqrt(3) * grid.size**2
    for i in list(rings)[:8]:
        flat = [[(x * grid.k, y) for x, y in ring] for ring in rings[i]]
        for q in range(-8, 28):
            for r in range(-4, 10):
                assert got.get((i, q, r), 0.0) == pytest.approx(_common(flat, _hexagon(grid, q, r)) / whole, abs=1e-8)
    assert 1.0 in got.values()


def test_states_tile_their_countries(spark, sf_small):
    rows = overlays.zone_area_share(spark, sf_small).collect()
    got = {(r["country_id"], r["state_id"]): r["share"] for r in rows}
    countries, states = _areas(sf_small, "country"), _areas(sf_small, "state")
    want = {}
    for c, (_, rings) in countries.items():
        area = _common(rings, rings)
        found = {(c, s): _common(rings, other) / area for s, (_, other) in states.items()}
        want |= {k: pytest.approx(v, abs=1e-9) for k, v in found.items() if v > 1e-9} or {(c, None): 0.0}
    assert got == want and len(got) == len(rows)


def test_zone_jobs_over_tiles_and_hexagons(spark, sf_small):
    zones = _table(sf_small, "zones")
    zones = {r.zone_id: _rings(r.geometry_wkt) for r in zones[zones.geometry_wkt.fillna("").str.match(POLYGON)].itertuples()}
    files = _table(sf_small, "hazard_rasters")
    files = files[files.path.str.startswith("hazard/") & files.path.str.endswith(".tif")].dropna(subset=["width", "x0"])
    size, want = 16, set()
    for f in files.drop_duplicates(["x0", "y0", "width", "height", "pixel_width"]).itertuples():
        same = files[(files.x0 == f.x0) & (files.y0 == f.y0) & (files.width == f.width) & (files.height == f.height)]
        for tx in range(math.ceil(f.width / size)):
            for ty in range(math.ceil(f.height / size)):
                x = [f.x0 + min(v, f.width) * f.pixel_width for v in (tx * size, tx * size + size)]
                y = [f.y0 - min(v, f.height) * f.pixel_height for v in (ty * size, ty * size + size)]
                box = [[(x[0], y[0]), (x[1], y[0]), (x[1], y[1]), (x[0], y[1]), (x[0], y[0])]]
                for z, rings in zones.items():
                    if min(p[0] for p in rings[0]) < x[1] and (common := _common(rings, box)) > 1e-9:
                        if _common(rings, rings) - common > 1e-9 and (x[1] - x[0]) * (y[0] - y[1]) - common > 1e-9:
                            want |= {(z, path, tx, ty) for path in same.path}
    assert want
    want |= {(z, None, None, None) for z in zones.keys() - {w[0] for w in want}}
    assert {tuple(r) for r in overlays.zone_partial_tiles(spark, sf_small, size=size).collect()} == want

    grid = HexGrid(size=0.4)
    areas, whole = {}, 1.5 * math.sqrt(3) * grid.size**2
    for r in overlays.zone_hex_shares(spark, sf_small, grid).collect():
        assert 1e-9 < r["share"] <= 1
        areas[r["zone_id"]] = areas.get(r["zone_id"], 0) + r["share"] * whole
    assert areas == {z: pytest.approx(_common(rings, rings) * grid.k, rel=1e-7) for z, rings in zones.items()}


# --------------------------------------------------------------------- homes


def _homes(d):
    b = _table(d, "buildings")
    return b[b["class"].isin(["residential", "apartments"]) & b.geometry_wkt.fillna("").str.match(POLYGON)]


def test_flood_exposure_of_regions(spark, data_root):
    d = f"{data_root}/sf0.01"
    files = _table(d, "hazard_rasters")
    files = files.assign(period=files.path.str.extract(r"^hazard/flood/.*/[^/_]*_RP(\d+)_[^/]*\.tif$")[0]).dropna(subset=["period", "width", "x0"])
    points, want = [_centroid(w)[1:] for w in _homes(d).geometry_wkt], {}
    for zone, (_, rings) in _areas(d, "region").items():
        inside = [p for p in points if _location(*p, rings) == 1]
        for period, group in files.groupby("period"):
            depths = []
            for x, y in inside:
                found = []
                for f in group.itertuples():
                    i, j = math.floor((x - f.x0) / f.pixel_width), math.floor((f.y0 - y) / f.pixel_height)
                    if 0 <= i < f.width and 0 <= j < f.height:
                        v = f.bands[0][int(j * f.width + i)]
                        found += [v] if v is not None and v > 0 and v != f.nodata else []
                depths += [max(found)] if found else []
            want[zone, int(period)] = (len(inside), len(depths), *((pytest.approx(np.mean(depths)), max(depths)) if depths else (None, None)))
    got = {(r["zone_id"], r["return_period"]): (r["homes"], r["flooded"], r["mean_depth"], r["max_depth"]) for r in homes.region_flood_exposure(spark, d).collect()}
    assert got == want and any(w[1] for w in want.values())


# ------------------------------------------------------------------ clusters


def test_species_richness_of_map_tiles(spark, sf_small):
    pts, exact = _valid_points(sf_small), {}
    names = pts.common_name.str.strip().str.lower()
    for x, y, name in zip(pts.longitude, pts.latitude, names):
        if name:
            for z in range(13):
                n = 2**z
                tile = (math.floor(n * (x + 180) / 360), math.floor(n * (1 - math.asinh(math.tan(math.radians(y))) / math.pi) / 2))
                exact.setdefault((z, *(min(max(t, 0), n - 1) for t in tile)), set()).add(name)
    out = work_path(spark, "richness")
    for _ in range(2):  # a delivery that comes again changes nothing
        got = {(r["zoom"], r["x"], r["y"]): r["num_species"] for r in sightings.map_tile_species_richness(spark, sf_small, out=out).collect()}
        assert got.keys() == exact.keys()
        assert all(abs(got[k] - len(v)) <= 0.05 * len(v) + 1 for k, v in exact.items())
