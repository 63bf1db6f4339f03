"""Grid joins against brute-force answers computed in exact rational arithmetic."""

from __future__ import annotations

import math
import random
from fractions import Fraction

import pytest

from geoloom.functions import geometry as G
from geoloom.operators.spatial_join import GridPlan, _to_parts, crowded_cells, points_in_polygons, polygon_cells, shapes_intersecting


def _orient(a, b, p):
    return (Fraction(b[0]) - Fraction(a[0])) * (Fraction(p[1]) - Fraction(a[1])) - (Fraction(p[0]) - Fraction(a[0])) * (Fraction(b[1]) - Fraction(a[1]))


def _on_segment(a, b, p):
    return _orient(a, b, p) == 0 and min(a[0], b[0]) <= p[0] <= max(a[0], b[0]) and min(a[1], b[1]) <= p[1] <= max(a[1], b[1])


def _location(p, rings):
    crossings = 0
    for ring in rings:
        for a, b in zip(ring, ring[1:]):
            if _on_segment(a, b, p):
                return 0
            if (a[1] > p[1]) != (b[1] > p[1]):
                x = Fraction(a[0]) + (Fraction(p[1]) - Fraction(a[1])) * (Fraction(b[0]) - Fraction(a[0])) / (Fraction(b[1]) - Fraction(a[1]))
                if Fraction(p[0]) < x:
                    crossings += 1
    return 1 if crossings % 2 else -1


def _wkt(parts):
    def ring(r):
        return "(" + ", ".join(f"{x} {y}" for x, y in r) + ")"

    return "MULTIPOLYGON (" + ", ".join("(" + ", ".join(ring(r) for r in p) + ")" for p in parts) + ")"


def _random_polygon(rng, cx, cy):
    """A star-shaped (often concave) ring on a 1/8 grid, sometimes with a square hole."""
    n = rng.randint(3, 9)
    pts = []
    for k in range(n):
        ang = 2 * math.pi * k / n
        r = rng.randint(4, 24) / 8
        pts.append((cx + round(r * math.cos(ang) * 8) / 8, cy + round(r * math.sin(ang) * 8) / 8))
    pts.append(pts[0])
    rings = [pts]
    if rng.random() < 0.4:
        h = 1 / 8
        rings.append([(cx - h, cy - h), (cx + h, cy - h), (cx + h, cy + h), (cx - h, cy + h), (cx - h, cy - h)])
    return rings


@pytest.mark.parametrize("cell", [0.125, 0.5, 2.0, 16.0])
@pytest.mark.parametrize("boundary", [False, True])
def test_points_in_polygons_matches_brute_force(spark, cell, boundary):
    rng = random.Random(11)
    polys = {}
    for pid in range(12):
        parts = [_random_polygon(rng, rng.randint(0, 40) / 8, rng.randint(0, 40) / 8)]
        if rng.random() < 0.3:
            parts.append(_random_polygon(rng, rng.randint(60, 80) / 8, rng.randint(60, 80) / 8))
        polys[pid] = parts
    # points on a 1/8 grid hit vertices, edges and cell borders; a few are null
    pts = [(i, rng.randint(-8, 88) / 8, rng.randint(-8, 88) / 8) for i in range(1500)]
    pts += [(2000 + k, x, y) for k, (x, y) in enumerate(polys[0][0][0][:4])]
    pts.append((9999, None, None))
    pdf = spark.createDataFrame(pts, "id long, x double, y double")
    gdf = spark.createDataFrame([(k, _wkt(v)) for k, v in polys.items()], "pid long, w string").withColumn("geometry", G.parse_wkt("w"))
    got = {
        (r["id"], r["pid"])
        for r in points_in_polygons(pdf, gdf.select("pid", "geometry"), keep=["pid"], boundary=boundary, plan=GridPlan(cell, True)).collect()
    }
    want = set()
    for i, x, y in pts:
        if x is None:
            continue
        for pid, parts in polys.items():
            loc = _location((x, y), [r for p in parts for r in p])
            if loc == 1 or (boundary and loc == 0):
                want.add((i, pid))
    assert got == want


def test_crowded_cells_are_halved(spark):
    """Most points in two towns, one of them a single spot: the same pairs as without halving, and fewer points in a cell."""
    rng = random.Random(3)
    polys = {pid: [_random_polygon(rng, rng.randint(0, 40) / 8, rng.randint(0, 40) / 8)] for pid in range(10)}
    pts = [(i, rng.randint(-8, 48) / 8, rng.randint(-8, 48) / 8) for i in range(400)]
    pts += [(1000 + i, 2 + rng.randint(0, 64) / 128, 3 + rng.randint(0, 64) / 128) for i in range(1200)]
    pts += [(3000 + i, 4.25, 1.5) for i in range(300)] + [(9999, None, None)]
    points = spark.createDataFrame(pts, "id long, x double, y double")
    areas = spark.createDataFrame([(k, _wkt(v)) for k, v in polys.items()], "pid long, w string").select("pid", G.parse_wkt("w").alias("geometry"))
    for boundary in (False, True):
        want = {(i, pid) for i, x, y in pts if x is not None for pid, parts in polys.items() if _location((x, y), parts[0]) >= (0 if boundary else 1)}
        for sample in (1.0, 0.1):
            got = points_in_polygons(points, areas, keep=["pid"], boundary=boundary, plan=GridPlan(2.0, False, sample))
            assert got.columns == ["id", "x", "y", "pid"]
            got = [tuple(r) for r in got.select("id", "pid").collect()]
            assert set(got) == want and len(got) == len(want)
    plan = GridPlan(2.0, False, 1.0)
    town = points.where("id < 3000").selectExpr("*", "floor(x / 2) AS gx", "floor(y / 2) AS gy")
    halved, _ = _to_parts(town, polygon_cells(areas, "geometry", 2.0, ["pid"]), crowded_cells(points, "x", "y", plan), 2.0, ["pid"], "x", "y")
    most = [max(r["count"] for r in df.groupBy(*on).count().collect()) for df, on in ((town, ["gx", "gy"]), (halved, ["_depth", "gx", "gy"]))]
    assert most[0] > 1200 and most[1] < most[0] / 20
    assert crowded_cells(points.limit(0), "x", "y", plan).count() == 0
    assert crowded_cells(points.where("id BETWEEN 3000 AND 4000"), "x", "y", plan).first()["_depth"] == 0


def _segments_meet(a, b, c, d):
    d1, d2, d3, d4 = _orient(c, d, a), _orient(c, d, b), _orient(a, b, c), _orient(a, b, d)
    if ((d1 > 0 > d2) or (d1 < 0 < d2)) and ((d3 > 0 > d4) or (d3 < 0 < d4)):
        return True
    return _on_segment(c, d, a) or _on_segment(c, d, b) or _on_segment(a, b, c) or _on_segment(a, b, d)


def test_lines_touching_area_match_brute_force(spark):
    rng = random.Random(5)
    area = [[(0, 0), (8, 0), (8, 8), (0, 8), (0, 0)], [(3, 3), (5, 3), (5, 5), (3, 5), (3, 3)]]
    lines = {}
    for lid in range(300):
        n = rng.randint(2, 5)
        lines[lid] = [(rng.randint(-16, 80) / 8, rng.randint(-16, 80) / 8) for _ in range(n)]
    # a line crossing the area with no vertex inside, and one wholly inside the hole
    lines[1000] = [(-1, 4), (9, 4.5)]
    lines[1001] = [(3.5, 3.5), (4.5, 4.5)]
    ldf = spark.createDataFrame(
        [(k, "LINESTRING (" + ", ".join(f"{x} {y}" for x, y in v) + ")") for k, v in lines.items()], "lid long, w string"
    ).withColumn("geometry", G.parse_wkt("w"))
    adf = spark.createDataFrame([(1, _wkt([area]))], "aid long, w string").withColumn("area_geometry", G.parse_wkt("w"))
    for cell in (0.5, 4.0):
        got = {r["lid"] for r in shapes_intersecting(ldf.select("lid", "geometry"), adf.select("aid", "area_geometry"), keep=["aid"], plan=GridPlan(cell, True)).collect()}
        want = set()
        for lid, pts in lines.items():
            edges = [e for r in area for e in zip(r, r[1:])]
            meet = any(_segments_meet(a, b, c, d) for a, b in zip(pts, pts[1:]) for c, d in edges)
            if meet or _location(pts[0], area) >= 0:
                want.add(lid)
        assert got == want
        assert 1000 in got and 1001 not in got


def _polygons_meet(a, b):
    ea = [e for r in a for e in zip(r, r[1:])]
    eb = [e for r in b for e in zip(r, r[1:])]
    if any(_segments_meet(p, q, r, s) for p, q in ea for r, s in eb):
        return True
    return _location(a[0][0], b) >= 0 or _location(b[0][0], a) >= 0


def test_small_polygons_touching_area_match_brute_force(spark):
    rng = random.Random(8)
    area = [[(0, 0), (8, 0), (8, 8), (0, 8), (0, 0)], [(3, 3), (5, 3), (5, 5), (3, 5), (3, 3)]]
    squares = {}
    for k in range(400):
        x, y = rng.randint(-16, 72) / 8, rng.randint(-16, 72) / 8
        h = rng.choice([1, 2, 3, 5]) / 16
        squares[k] = [(x, y), (x + h, y), (x + h, y + h), (x, y + h), (x, y)]
    sdf = spark.createDataFrame([(k, _wkt([[v]])) for k, v in squares.items()], "sid long, w string").withColumn(
        "geometry", G.parse_wkt("w")
    )
    adf = spark.createDataFrame([(1, _wkt([area]))], "aid long, w string").withColumn("area_geometry", G.parse_wkt("w"))
    want = {k for k, v in squares.items() if _polygons_meet([v], area)}
    for cell in (0.5, 2.0, 4.0):
        got = {
            r["sid"]
            for r in shapes_intersecting(sdf.select("sid", "geometry"), adf.select("aid", "area_geometry"), keep=["aid"], plan=GridPlan(cell, True)).collect()
        }
        assert got == want
