"""Jobs on map tiles, ground distances and building heights against plain recomputation."""

from __future__ import annotations

import math

import numpy as np
import pytest
from test_job_results import POLYGON, _study_area, _table
from test_jobs import _centroid, _rings, _valid_points
from test_spatial_join import _polygons_meet

from geoloom.functions import geometry as G
from geoloom.functions.hexgrid import DEFAULT_GRID
from geoloom.plans import road_risk, sightings
from geoloom.session import work_path
from geoloom.sources import geoparquet


def test_map_tiles(spark, sf_small):
    pts, want = _valid_points(sf_small), {}
    for x, y in zip(pts.longitude, pts.latitude):
        for z in range(13):
            n = 2**z
            tile = (math.floor(n * (x + 180) / 360), math.floor(n * (1 - math.asinh(math.tan(math.radians(y))) / math.pi) / 2))
            want.setdefault((z, *(min(max(t, 0), n - 1) for t in tile)), []).append((x, y))
    got = {(r["zoom"], r["x"], r["y"]): (r["num"], r["mean_longitude"], r["mean_latitude"]) for r in sightings.sightings_map_tiles(spark, sf_small).collect()}
    assert got == {k: (len(v), *map(pytest.approx, np.mean(v, axis=0))) for k, v in want.items()}


def _buildings(d):
    b = _table(d, "buildings")
    return b[b.geometry_wkt.fillna("").str.match(POLYGON)]


def test_heights_per_road_cell(spark, sf_small):
    b, area = _buildings(sf_small).dropna(subset=["height"]), _study_area(sf_small)
    b = b[[_polygons_meet(_rings(w), area) for w in b.geometry_wkt]]
    spots = spark.createDataFrame([(float(h), *_centroid(w)[1:]) for h, w in zip(b.height, b.geometry_wkt)], "height double, x double, y double")
    held = {}
    for r in DEFAULT_GRID.assign(spots, "x", "y", with_location=True).where("loc = 1").collect():
        held.setdefault((r["q"], r["r"]), []).append(r["height"])
    want = {(r["q"], r["r"]): held.get((r["q"], r["r"]), []) for r in road_risk.road_hex_cells(spark, sf_small).collect()}
    got = {(r["q"], r["r"]): tuple(r)[2:] for r in road_risk.cell_building_height_profile(spark, sf_small).collect()}
    assert got == {k: (len(v), pytest.approx(np.mean(v)), max(v)) if v else (0, None, None) for k, v in want.items()}
    assert any(held.get(k) for k in want)


def test_footprints_in_a_window(spark, sf_small):
    """One made-up footprint covers the window, one has it in its hole."""
    shapes = {r.building_id: r.geometry_wkt for r in _buildings(sf_small).itertuples()}
    shapes[-1] = "POLYGON ((0 40, 10 40, 10 60, 0 60, 0 40))"
    shapes[-2] = "POLYGON ((0 40, 10 40, 10 60, 0 60, 0 40), (1 41, 9 41, 9 59, 1 59, 1 41))"
    x0, y0, x1, y1 = window = (3.4, 50.1, 3.7, 50.3)
    rows = spark.createDataFrame([(k, "made up", w) for k, w in shapes.items()], "building_id long, class string, geometry_wkt string")
    path = work_path(spark, "footprints")
    geoparquet.write(rows.select("building_id", "class", G.parse_wkt("geometry_wkt").alias("geometry")), path, files=3)
    view = _rings(f"POLYGON (({x0} {y0}, {x1} {y0}, {x1} {y1}, {x0} {y1}, {x0} {y0}))")
    want = {k for k, w in shapes.items() if _polygons_meet(_rings(w), view)}
    found = road_risk.footprints_in_window(spark, path, window)
    got = {r["building_id"]: r for r in found.collect()}
    assert set(got) == want and -1 in want and -2 not in want and len(want) > 2
    assert all((r["cx"], r["cy"]) == pytest.approx(_centroid(shapes[k])[1:]) for k, r in got.items())
