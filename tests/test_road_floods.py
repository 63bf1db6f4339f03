"""Flooded lengths of roads against a plain walk along every edge."""

from __future__ import annotations

import math
import re

import numpy as np
import pytest

from geoloom.functions.hexgrid import DEFAULT_GRID
from geoloom.plans import road_risk
from geoloom.sources import rasters as R
from geoloom.sources import zones as Z


def _value(f, x, y):
    i, j = math.floor((x - f.x0) / f.pixel_width), math.floor((f.y0 - y) / f.pixel_height)
    v = f.bands[0][int(j * f.width + i)] if 0 <= i < f.width and 0 <= j < f.height else None
    return v if v is not None and 0 < v < math.inf and v != f.nodata else 0.0


def test_tiles_away_from_roads_are_left_out(spark):
    """The cells' pixels are all found in a raster of nine tiles, of which most are never cut."""
    grid = DEFAULT_GRID
    files = spark.range(2).selectExpr(
        "concat('f', id) AS path", "600 AS width", "600 AS height", "3D + id * 20 AS x0", "52D AS y0", "0.005D AS pixel_width", "0.005D AS pixel_height",
        "-1D AS nodata", "array(transform(sequence(1, 360000), v -> cast(v AS double))) AS bands",
    )
    spots = spark.createDataFrame([(3.01, 51.99), (4.28, 50.72), (4.3, 50.7), (5.9, 51.3)], "x double, y double")
    cells = grid.assign(spots, "x", "y").select("q", "r").distinct()
    near = road_risk._tiles_near_cells(files, cells, grid).collect()
    assert [r["path"] for r in near] == ["f0"] and len(near[0]["near"]) < 9
    everything = grid.assign(R.tile_pixels(R.tiles(files)), "lon", "lat")
    got, want = ({tuple(r) for r in px.join(cells, ["q", "r"], "left_semi").select("q", "r", "value").collect()} for px in (road_risk._pixel_cells(files, cells, grid), everything))
    assert got == want and len(want) > 300


def test_stretches_lie_in_single_pixels(spark):
    """Lines along borders, through corners, of no length, and over rasters of different pixels."""
    files = spark.createDataFrame([(4, 4, 0.0, 4.0, 1.0, 1.0), (3, 3, 1.5, 3.5, 0.5, 0.75), (4, 4, 0.0, 4.0, 1.0, 1.0)], "width int, height int, x0 double, y0 double, pixel_width double, pixel_height double")
    texts = {1: "LINESTRING (0 0, 4 4)", 2: "LINESTRING (4 4, 0 0)", 3: "LINESTRING (-1 2, 9 2)", 4: "LINESTRING (1 1, 1 1)", 5: "LINESTRING (8 8, 9 9)", 6: "MULTILINESTRING ((0.2 0.2, 0.4 0.3), (3 3.5, 3.7 0.1))"}
    lines = Z.with_geometry(spark.createDataFrame(list(texts.items()), "id int, wkt string"), "wkt")
    got = {}
    for r in R.stretches(lines, files, "id").collect():
        got.setdefault(r["id"], []).append((r["edge"], r["x"], r["y"], r["part"]))
    assert got.keys() == {1, 2, 3, 6} and sorted(got[1]) == sorted(got[2])
    cuts = np.unique([0, 1, 2, 3, 4, 1.5, 2.5, 3.5, 1.25, 2.75])  # where the diagonal passes borders of either raster
    assert sorted(x for _, x, _, _ in got[1]) == pytest.approx((cuts[1:] + cuts[:-1]) / 2)
    assert all(y == 2.0 for _, _, y, _ in got[3])
    for pieces in got.values():
        edges = {e for e, *_ in pieces}
        assert sum(part for *_, part in pieces) == pytest.approx(len(edges))
