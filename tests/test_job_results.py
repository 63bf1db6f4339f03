"""Results of jobs on the small tables against plain recomputation in Python."""

from __future__ import annotations

import json
import math
import os
import re
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from test_jobs import _centroid, _location, _rings, _valid_points
from test_spatial_join import _polygons_meet, _segments_meet

from geoloom.plans import layouts, observations, rasters, road_risk, sightings
from geoloom.session import work_path
from geoloom.sources import geoparquet
from geoloom.sources import zones as Z

POLYGON = r"^(MULTI)?POLYGON \(\(.*\)\)$"


def _table(d, name):
    return pd.read_parquet(os.path.join(d, f"{name}.parquet"))


def _areas(d, subtype):
    z = _table(d, "zones")
    z = z[(z.subtype == subtype) & z.geometry_wkt.fillna("").str.match(POLYGON)]
    return {r.zone_id: (r.iso_code, _rings(r.geometry_wkt)) for r in z.itertuples()}


def _study_area(d):
    return next(rings for code, rings in _areas(d, "country").values() if code == Z.STUDY_AREA_CODE)


@pytest.fixture(scope="module")
def located(sf_small):
    """Valid sightings with the countries they are strictly inside."""
    pts, countries = _valid_points(sf_small), _areas(sf_small, "country")
    pts = pts.assign(zone_id=[[k for k, (_, rings) in countries.items() if _location(x, y, rings) == 1] for x, y in zip(pts.longitude, pts.latitude)])
    pts = pts.explode("zone_id").dropna(subset=["zone_id"])
    return pts.assign(species=pts.common_name.str.strip().str.lower().replace("", None), day=pts.observed_at.str.extract(r"(\d{4}-\d\d-\d\d)")[0])


def test_country_jobs(spark, sf_small, located):
    known = located.dropna(subset=["species"]).groupby("zone_id").species
    got = {r["zone_id"]: (r["num_species"], r["num"]) for r in observations.country_species_richness(spark, sf_small).collect()}
    assert got == {k: (s.nunique(), len(s)) for k, s in known}
    got = {(r["zone_id"], r["day"] and str(r["day"])): r["num"] for r in observations.daily_sightings_per_country(spark, sf_small).collect()}
    assert got == Counter(zip(located.zone_id, located.day.astype(object).where(located.day.notna(), None)))
    got = {r["zone_id"]: r["num"] for r in observations.sampled_country_ranking(spark, sf_small, fraction=1.0).collect()}
    assert got == Counter(located.zone_id)


def test_states_and_their_copy(spark, sf_small):
    pts, states = _valid_points(sf_small), _areas(sf_small, "state")
    want = {(i, code) for i, x, y in zip(pts.sighting_id, pts.longitude, pts.latitude) for code, rings in states.values() if _location(x, y, rings) >= 0}
    assert observations.distinct_states_observed(spark, sf_small).first()[0] == len({code for _, code in want if code})
    assert {(r["sighting_id"], r["state"]) for r in observations.state_partitioned_copy(spark, sf_small).collect()} == want


def _geohash(lon, lat):
    """The first two letters of a geohash: ten halvings, longitude first."""
    bounds, bits = [[-180.0, 180.0], [-90.0, 90.0]], 0
    for k in range(10):
        half, v = bounds[k % 2], (lon, lat)[k % 2]
        middle = sum(half) / 2
        half[v < middle] = middle
        bits = bits * 2 + (v >= middle)
    return "".join("0123456789bcdefghjkmnpqrstuvwxyz"[b] for b in divmod(bits, 32))


def test_layout_copies_hold_every_sighting(spark, sf_small):
    pts = _valid_points(sf_small)
    got = {r["sighting_id"]: r["geohash"] for r in layouts.geohash_partitioned_copy(spark, sf_small).collect()}
    assert got == {i: _geohash(x, y) for i, x, y in zip(pts.sighting_id, pts.longitude, pts.latitude)}
    for job in (layouts.s2_partitioned_copy, layouts.hilbert_clustered_copy):
        assert sorted(r["sighting_id"] for r in job(spark, sf_small).collect()) == sorted(pts.sighting_id)


def test_table_load_repeats_nothing(spark, sf_small):
    pts = _valid_points(sf_small)
    for _ in range(2):
        ids = [r["sighting_id"] for r in sightings.observations_table_load(spark, sf_small).collect()]
        assert len(ids) == len(pts) + 1 and set(pts.sighting_id) <= set(ids)


def test_region_jobs(spark, sf_small):
    area = _study_area(sf_small)
    p = _table(sf_small, "places")
    p = p[p.geometry_wkt.fillna("").str.match(r"^POINT \([-0-9.]+ [-0-9.]+\)$")]
    inside = {r.place_id: (r.categories or {}).get("primary") for r in p.itertuples() if _location(*map(float, r.geometry_wkt[7:-1].split()), area) >= 0}
    for job, categories in ((road_risk.service_stations_in_region, road_risk.SERVICE_CATEGORIES), (road_risk.emergency_services_in_region, road_risk.EMERGENCY_CATEGORIES)):
        assert {r["place_id"] for r in job(spark, sf_small).collect()} == {k for k, c in inside.items() if c in categories}

    edges = [e for r in area for e in zip(r, r[1:])]
    roads = _table(sf_small, "road_segments")
    roads = roads[(roads["class"] == "motorway") & roads.geometry_wkt.fillna("").str.match(r"^LINESTRING \(")]
    lines = {r.segment_id: _rings(r.geometry_wkt)[0] for r in roads.itertuples()}
    want = {k for k, v in lines.items() if _location(*v[0], area) >= 0 or any(_segments_meet(a, b, *e) for a, b in zip(v, v[1:]) for e in edges)}
    assert {r["segment_id"] for r in road_risk.motorways_in_region(spark, sf_small).collect()} == want

    files = _table(sf_small, "hazard_rasters")
    files = files[files.path.str.endswith(".tif")]
    want = set()
    for r in files.itertuples():
        x0, x1, y0, y1 = r.x0, r.x0 + r.width * r.pixel_width, r.y0 - r.height * r.pixel_height, r.y0
        if _polygons_meet([[(x0, y0), (x1, y0), (x1, y1), (x0, y1), (x0, y0)]], area):
            want.add(r.path)
    assert {r["path"] for r in rasters.rasters_touching_region(spark, sf_small).collect()} == want


def test_buildings(spark, sf_small):
    b = _table(sf_small, "buildings")
    b = b[b.geometry_wkt.fillna("").str.match(POLYGON)]
    cents = {r["building_id"]: (r["area"], r["cx"], r["cy"]) for r in road_risk.building_centroids(spark, sf_small).collect()}
    assert set(cents) == set(b.building_id)
    for r in b.itertuples():
        assert cents[r.building_id] == pytest.approx(_centroid(r.geometry_wkt), rel=1e-6)
    homes, area = b[b["class"].isin(["residential", "apartments"])], _study_area(sf_small)
    corners = {r.building_id: [_location(x, y, area) for ring in _rings(r.geometry_wkt) for x, y in ring] for r in homes.itertuples()}
    got = {r["building_id"] for r in road_risk.residential_buildings_in_region(spark, sf_small).collect()}
    assert {k for k, v in corners.items() if max(v) >= 0} <= got <= set(corners)


def test_raster_tiles_and_bands(spark, sf_small):
    files = {r.path: r for r in _table(sf_small, "hazard_rasters").itertuples()}
    for job, zero in ((rasters.flood_raster_tiles, False), (rasters.landslide_raster_tiles, True)):
        counts = Counter()
        for r in job(spark, sf_small, size=37).collect():
            counts[r["path"]] += r["valid_pixels"]
        assert counts
        for path, n in counts.items():
            v = np.asarray(files[path].bands[0], float)
            assert n == int((~np.isnan(v) & (v != files[path].nodata) & ((v != 0) | (not zero))).sum())
    got = {}
    for r in rasters.ortho_band_index(spark, sf_small).collect():
        got.setdefault(r["path"], {})[r["i"], r["j"]] = r["index"]
    for path, index in got.items():
        f = files[path]
        b0, b1 = (np.asarray(b, float) for b in f.bands[:2])
        bad = (b0 + b1 == 0) | (b0 == f.nodata) | (b1 == f.nodata)
        want = {(k % f.width, k // f.width): None if bad[k] else pytest.approx((b1[k] - b0[k]) / (b1[k] + b0[k])) for k in range(len(b0))}
        assert index == want


def test_risk_scores_follow_from_the_features(spark, sf_small):
    rows = pd.DataFrame([r.asDict() for r in road_risk.road_risk(spark, sf_small).collect()])
    profile = road_risk.risk_feature_profile(spark, sf_small).first()
    for name in road_risk.PROFILE_FEATURES:
        v = rows[name].dropna().astype(float)
        assert (profile[f"min_{name}"], profile[f"max_{name}"]) == ((v.min(), v.max()) if len(v) else (None, None))
    tiles = {(r["q"], r["r"], r["return_period"]): r["flood_tiles"] for r in road_risk.cell_flood_counts(spark, sf_small).collect()}

    def part(value, low, high):
        return 0.0 if value is None or value != value else (float(value) - low) / (high - low)

    score = []
    for r in rows.itertuples():
        t10, t50, t100 = (tiles.get((r.q, r.r, p)) for p in (10, 50, 100))
        score.append(
            0.3 * part(r.res_building, 0, 21042) + 1 - 0.5 * part(r.emergency_services, 0, 113) + 1 - 0.5 * part(r.service_stations, 0, 59)
            + 0.3 * part(r.speed_limit, 30, 130) + 0.6 * part(r.max_landslide_class, 1, 5)
            + 0.4 * part(t10, 0, 4) + 0.09 * part(t50, 0, 4) + 0.07 * part(t100, 0, 4)
        )
    assert any(tiles.values())
    got = {(r["q"], r["r"]): r["risk_score"] for r in road_risk.weighted_risk_score(spark, sf_small).collect()}
    assert got == {(q, r): pytest.approx(s) for q, r, s in zip(rows.q, rows.r, score)}
    per_category = Counter()
    for r in road_risk.places_per_cell_category(spark, sf_small).collect():
        per_category[r["q"], r["r"]] += r["num"] * (r["category"] in road_risk.SERVICE_CATEGORIES)
    assert all(per_category[q, r] == n for q, r, n in zip(rows.q, rows.r, rows.service_stations))


def test_geoparquet_inventory(spark, sf_small):
    out = work_path(spark, "inventory")
    shapes = Z.countries(Z.zones(spark, sf_small)).select("zone_id", "geometry")
    geoparquet.write(shapes, out, files=1)
    (row,) = geoparquet.inventory(spark, out).collect()
    xs, ys = zip(*[p for _, rings in _areas(sf_small, "country").values() for ring in rings for p in ring])
    assert (row["primary_column"], row["encoding"]) == ("geometry", "WKB") and row["bbox"] == [min(xs), min(ys), max(xs), max(ys)]
    assert re.match(r"1\.\d", row["version"])
