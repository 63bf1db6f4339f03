"""Jobs on the small tables and on hand-made rows, against brute force or exact laws."""

from __future__ import annotations

import math
import os
import re
from fractions import Fraction

import pandas as pd
import pytest
from pyspark.sql import functions as F

from geoloom.functions import grids
from geoloom.functions.hexgrid import DEFAULT_GRID
from geoloom.operators.hull import hull_vertices
from geoloom.plans import observations, routes


def _rings(wkt: str):
    """Rings of a (multi)polygon WKT as lists of float pairs (test helper)."""
    return [[tuple(map(float, p.split())) for p in ring.split(",")] for ring in re.findall(r"\(([^()]+)\)", wkt)]


def _location(x, y, rings):
    crossings = 0
    for ring in rings:
        for (ax, ay), (bx, by) in zip(ring, ring[1:]):
            o = (bx - ax) * (y - ay) - (x - ax) * (by - ay)
            if o == 0 and min(ax, bx) <= x <= max(ax, bx) and min(ay, by) <= y <= max(ay, by):
                return 0
            if (ay > y) != (by > y) and (by > ay) == (o > 0):
                crossings += 1
    return 1 if crossings % 2 else -1


def _valid_points(d):
    s = pd.read_parquet(os.path.join(d, "sightings.parquet"))
    s = s.drop_duplicates("sighting_id")
    ok = re.compile(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$")
    lo, la = s["anonymized_longitude"].str.strip(" "), s["anonymized_latitude"].str.strip(" ")
    keep = lo.fillna("").str.match(ok) & la.fillna("").str.match(ok)
    s = s[keep].assign(longitude=lo[keep].astype(float), latitude=la[keep].astype(float))
    return s[s.longitude.between(-180, 180) & s.latitude.between(-90, 90)]


def test_flagship_matches_brute_force(spark, sf_small):
    pts = _valid_points(sf_small)
    z = pd.read_parquet(os.path.join(sf_small, "zones.parquet"))
    z = z[(z.subtype == "country") & z.geometry_wkt.notna() & z.geometry_wkt.str.match(r"^(MULTI)?POLYGON \(")]
    want = {}
    for _, c in z.iterrows():
        rings = _rings(c.geometry_wkt)
        n = sum(_location(x, y, rings) == 1 for x, y in zip(pts.longitude, pts.latitude))
        if n:
            want[c.zone_id] = n
    rows = observations.observations_per_country(spark, sf_small).collect()
    assert {r["zone_id"]: r["num"] for r in rows} == want
    assert [r["num"] for r in rows] == sorted(want.values(), reverse=True)


def test_hull_degenerate_cases():
    import numpy as np

    assert hull_vertices(np.array([[1.0, 1.0], [1.0, 1.0]])).tolist() == [[1.0, 1.0]]
    assert hull_vertices(np.array([[0.0, 0.0], [1.0, 1.0], [2.0, 2.0]])).tolist() == [[0.0, 0.0], [2.0, 2.0]]
    sq = np.array([[0, 0], [1, 0], [1, 1], [0, 1], [0.5, 0.5], [0.5, 0]], dtype=float)
    assert hull_vertices(sq).tolist() == [[0, 0], [1, 0], [1, 1], [0, 1]]


def test_hull_of_many_points_equals_the_plain_chain():
    import numpy as np

    rng = np.random.default_rng(4)
    for pts in (rng.normal(size=(3000, 2)), rng.integers(0, 30, (3000, 2)).astype(float), np.array([[k, 2 * k] for k in range(99)], float)):
        h = [tuple(p) for p in hull_vertices(pts)]
        turns = [(b[0] - a[0]) * (c[1] - b[1]) - (b[1] - a[1]) * (c[0] - b[0]) for a, b, c in zip(h, h[1:] + h[:1], h[2:] + h[:2])]
        assert len(h) == 2 or min(turns) > 0
        for (ax, ay), (bx, by) in zip(h, h[1:] + h[:1]):
            assert ((bx - ax) * (pts[:, 1] - ay) - (pts[:, 0] - ax) * (by - ay) >= -1e-12).all()


def test_geohash_and_s2_known_values(spark):
    df = spark.createDataFrame([(0.0, 0.0), (-0.1276, 51.5072), (-122.4194, 37.7749), (180.0, 90.0)], "lon double, lat double")
    got = [r["g"] for r in df.select(grids.geohash("lon", "lat", 2).alias("g")).collect()]
    assert got == ["s0", "gc", "9q", "zz"]
    s2 = [r["c"] for r in df.select(grids.s2_cell_id("lon", "lat", 2).alias("c")).collect()]
    # the level-2 parent of the leaf cell 0x1000000000000001 that holds (0, 0)
    assert s2[0] == 0x1100000000000000
    assert s2[2] < 0  # face 4 and 5 ids do not fit a signed long's positive half


def test_hex_cells_hold_their_centres(spark):
    cells = spark.range(-50, 50).select((F.col("id") * 7).cast("int").alias("q"), (F.col("id") * 3 + 1000).cast("int").alias("r"))
    g = DEFAULT_GRID
    c = cells.select("q", "r", F.expr(g.center_lon_sql("q", "r")).alias("lon"), F.expr(g.center_lat_sql("q", "r")).alias("lat"))
    back = c.select("q", "r", g.cell_of("lon", "lat").alias("c"), F.expr(g.cell_and_location_sql("lon", "lat")).alias("l")).collect()
    for r in back:
        assert (r["c"]["q"], r["c"]["r"]) == (r["q"], r["r"])
        assert r["l"]["loc"] == 1


def test_route_lines_order_and_short_routes(spark):
    # made-up stops: route 1 has an equal stop_seq broken by time, route 2 has one stop
    from datetime import datetime

    rows = [
        (1, 20, "b", 1.0, 1.0, datetime(2026, 3, 1, 10)),
        (1, 10, "a", 0.0, 0.0, datetime(2026, 3, 1, 9)),
        (1, 20, "c", 2.0, 2.0, datetime(2026, 3, 1, 8)),
        (1, 10, "a", 0.0, 0.0, datetime(2026, 3, 1, 9)),
        (2, 10, "x", 5.0, 5.0, datetime(2026, 3, 1, 9)),
        (3, 10, "y", None, None, datetime(2026, 3, 1, 9)),
    ]
    df = spark.createDataFrame(rows, "route_id long, stop_seq int, stop_name string, longitude double, latitude double, recorded_at timestamp")
    path = os.path.join(spark.conf.get("spark.checkpoint.dir"), "routes_case")
    df.write.mode("overwrite").parquet(os.path.join(path, "waypoints.parquet"))
    out = {r["route_id"]: r for r in routes.route_lines(spark, path).collect()}
    assert [(v["x"], v["y"]) for v in out[1]["path"]] == [(0.0, 0.0), (2.0, 2.0), (1.0, 1.0)]
    assert out[2]["path"] is None and out[2]["vertex_count"] == 1
    assert 3 not in out
    rings = routes.stop_buffers_planar(spark, path).collect()
    for r in rings:
        ring = r["ring"]
        assert ring[0] == ring[-1] and len(ring) == 33
    metres = routes.stop_buffers_metres(spark, path).collect()
    for r in metres:
        assert r["ring"][0] == r["ring"][-1]


def test_csv_roundtrip_is_exact_on_odd_rows(spark, odd_dir):
    from geoloom.plans import sightings as P
    from geoloom.sources import csv as C

    back = P.sightings_csv_roundtrip(spark, odd_dir)
    raw = C._as_text(spark.read.parquet(os.path.join(odd_dir, "sightings.parquet")))
    assert raw.exceptAll(back).count() == 0 and back.exceptAll(raw).count() == 0
    assert back.where(F.col("anonymized_longitude") == "").count() > 0
    assert back.where(F.col("anonymized_longitude").isNull()).count() > 0


def test_road_risk_tables_agree(spark, sf_small):
    from geoloom.plans import road_risk as RR

    table = {(r["q"], r["r"]): r for r in RR.cell_feature_table(spark, sf_small).collect()}
    cells = {(r["q"], r["r"]) for r in RR.road_hex_cells(spark, sf_small).collect()}
    assert set(table) == cells and cells
    for job, col in (
        (RR.cell_service_station_counts, "service_stations"),
        (RR.cell_emergency_service_counts, "emergency_services"),
        (RR.cell_residential_building_counts, "res_building"),
        (RR.cell_speed_limits, "speed_limit"),
    ):
        got = {(r["q"], r["r"]): r[col] for r in job(spark, sf_small).collect()}
        assert got == {k: v[col] for k, v in table.items()}, col
    flood = RR.cell_flood_counts(spark, sf_small).collect()
    assert {(r["q"], r["r"]) for r in flood} == cells
    pivot = {(r["q"], r["r"]): r for r in RR.cell_flood_pivot(spark, sf_small).collect()}
    for r in flood:
        if r["return_period"] == 10:
            assert pivot[(r["q"], r["r"])]["ten_year"] == r["flood_pixels"]
    norm = [r["norm_risk_score"] for r in RR.normalized_risk_score(spark, sf_small).collect()]
    assert min(norm) == 0.0 and max(norm) == 1.0


def test_segment_hex_cover_matches_brute_force(spark):
    import random

    g = DEFAULT_GRID
    rng = random.Random(3)
    segs = []
    for k in range(120):
        x1, y1 = 3 + rng.random() * 2, 50 + rng.random()
        if k % 4 == 0:
            x2, y2 = x1, y1 + rng.random() * 0.3  # vertical
        elif k % 4 == 1:
            x2, y2 = x1 + rng.random() * 0.5, y1  # horizontal
        else:
            x2, y2 = x1 + (rng.random() - 0.5) * 0.8, y1 + (rng.random() - 0.5) * 0.4
        segs.append((k, x1, y1, x2, y2))
    df = spark.createDataFrame(segs, "id long, ax double, ay double, bx double, by double").select(
        "id", F.struct("ax", "ay", "bx", "by").alias("seg")
    )
    cand = df.select("id", "seg", F.explode(F.expr(g.segment_cells_sql("seg"))).alias("c")).select(
        "id", "seg", F.col("c.q").alias("q"), F.col("c.r").alias("r")
    )
    got = {(r["id"], r["q"], r["r"]) for r in cand.where(F.expr(g.segment_touches_cell_sql("seg", "q", "r"))).collect()}
    # brute force: every cell in a wide window round each segment, tested with the same closed predicate
    wide = df.select("id", "seg", F.expr(g.cell_of_sql("seg.ax", "seg.ay")).alias("c0"))
    wide = wide.select("id", "seg", F.explode(F.sequence(F.col("c0.q") - 30, F.col("c0.q") + 30)).alias("q"), "c0")
    wide = wide.select("id", "seg", "q", F.explode(F.sequence(F.col("c0.r") - 12, F.col("c0.r") + 12)).alias("r"))
    want = {(r["id"], r["q"], r["r"]) for r in wide.where(F.expr(g.segment_touches_cell_sql("seg", "q", "r"))).collect()}
    assert got == want and got
    assert {(r["id"], r["q"], r["r"]) for r in g.touched(wide, "seg").collect()} == want


def test_state_counts_match_brute_force(spark, sf_small):
    pts = _valid_points(sf_small)
    z = pd.read_parquet(os.path.join(sf_small, "zones.parquet"))
    z = z[(z.subtype == "state") & z.geometry_wkt.notna() & z.geometry_wkt.str.match(r"^POLYGON \(")]
    want = {}
    for _, c in z.iterrows():
        rings = _rings(c.geometry_wkt)
        n = sum(_location(x, y, rings) >= 0 for x, y in zip(pts.longitude, pts.latitude))
        if n:
            want[c.iso_code] = want.get(c.iso_code, 0) + n
    got = {r["state"]: r["num"] for r in observations.state_counts_with_shapes(spark, sf_small).collect()}
    assert got == want


def test_geoparquet_polygons_round_trip(spark, sf_small):
    from geoloom.session import work_path
    from geoloom.sources import geoparquet
    from geoloom.sources import zones as Z

    src = Z.countries(Z.zones(spark, sf_small)).select("zone_id", "geometry")
    out = work_path(spark, "polygon_roundtrip")
    geoparquet.write(src, out, files=2)
    back = geoparquet.read(spark, out)
    assert {(r["zone_id"], repr(r["geometry"])) for r in back.collect()} == {(r["zone_id"], repr(r["geometry"])) for r in src.collect()}


def test_approx_species_within_error_of_exact(spark, sf_small):
    exact = {}
    for r in observations.species_per_state(spark, sf_small).collect():
        exact[r["state"]] = exact.get(r["state"], 0) + 1
    approx = {r["state"]: r["approx_species"] for r in observations.approx_distinct_species_per_state(spark, sf_small).collect()}
    assert set(approx) == set(exact)
    for k, n in exact.items():
        assert abs(approx[k] - n) <= 0.05 * n + 1


def test_cell_assignment_agrees_with_outline_test(spark):
    import random

    g = DEFAULT_GRID
    rng = random.Random(2)
    pts = spark.createDataFrame([(3 + rng.random() * 3, 50 + rng.random() * 2) for _ in range(3000)], "lon double, lat double")
    fast = g.assign(pts, "lon", "lat", with_location=True)
    slow = fast.select("lon", "lat", "q", "r", "loc", F.expr(g.cell_and_location_sql("lon", "lat")).alias("c"))
    for r in slow.collect():
        assert (r["q"], r["r"]) == (r["c"]["q"], r["c"]["r"])
        assert r["loc"] == r["c"]["loc"]


def _centroid(wkt):
    parts = re.findall(r"\(\(.*?\)\)", wkt) if wkt.startswith("MULTI") else [wkt[wkt.index("("):]]
    area = nx = ny = 0  # exact, as footprints are tiny beside their coordinates
    for part in parts:
        for k, ring in enumerate(re.findall(r"\(([^()]+)\)", part)):
            pts = [tuple(map(Fraction, p.split())) for p in ring.split(",")]
            a = sx = sy = 0
            for (x0, y0), (x1, y1) in zip(pts, pts[1:]):
                c = x0 * y1 - x1 * y0
                a, sx, sy = a + c, sx + (x0 + x1) * c, sy + (y0 + y1) * c
            sign, turn = (1 if k == 0 else -1), (1 if a > 0 else -1)
            area += sign * abs(a) / 2
            nx += sign * turn * sx / 6
            ny += sign * turn * sy / 6
    return float(area), float(nx / area), float(ny / area)


def test_buildings_per_region_match_brute_force(spark, sf_small):
    from geoloom.plans import road_risk

    b = pd.read_parquet(os.path.join(sf_small, "buildings.parquet"))
    b = b[b["class"].isin(["residential", "apartments"]) & b.geometry_wkt.notna() & b.geometry_wkt.str.match(r"^(MULTI)?POLYGON \(")]
    cents = [_centroid(w) for w in b.geometry_wkt]
    z = pd.read_parquet(os.path.join(sf_small, "zones.parquet"))
    z = z[(z.subtype == "region") & z.geometry_wkt.notna() & z.geometry_wkt.str.startswith("POLYGON (")]
    want = {}
    for _, r in z.iterrows():
        rings = _rings(r.geometry_wkt)
        hits = [a for a, x, y in cents if _location(x, y, rings) == 1]
        want[r.zone_id] = (len(hits), pytest.approx(sum(hits), abs=1e-12))
    got = {r["zone_id"]: (r["res_building"], r["total_area"]) for r in road_risk.buildings_per_region(spark, sf_small).collect()}
    assert set(got) == set(want)
    for k, (n, area) in want.items():
        assert got[k][0] == n and got[k][1] == area


def test_raster_tiles_cover_every_pixel_once(spark, sf_small):
    from geoloom.sources import rasters as R

    files = R.tif_only(R.catalog(spark, sf_small)).where(F.size("bands") == 1)

    def pixels(size):
        px = R.tile_pixels(R.tiles(files, size=size))
        return px.select("path", "i", "j", "value", "lon", "lat")

    whole = pixels(100000)
    n = whole.count()
    assert n == files.select(F.sum(F.col("width") * F.col("height"))).first()[0]
    for size in (16, 37):
        small = pixels(size)
        assert small.count() == n
        assert small.exceptAll(whole).count() == 0 and whole.exceptAll(small).count() == 0
    t = R.tiles(files, size=37).select("path", "tile_x", "tile_y", "tile_w", "tile_h", "width", "height").collect()
    for r in t:
        assert r["tile_w"] == min(37, r["width"] - 37 * r["tile_x"]) and r["tile_h"] == min(37, r["height"] - 37 * r["tile_y"])
