"""Geometry expressions against hand-computed answers."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from geoloom.functions import geometry as G
from geoloom.functions import text as T

SHAPES = [
    ("POINT (1 2)", "POINT", 1, False),
    ("point(1.5 -2)", "POINT", 1, False),
    ("POINT EMPTY", "POINT", 0, True),
    ("LINESTRING (0 0, 1 1, 2 0)", "LINESTRING", 3, False),
    ("POLYGON ((0 0, 4 0, 4 4, 0 4, 0 0), (1 1, 2 1, 2 2, 1 2, 1 1))", "POLYGON", 10, False),
    ("MULTIPOLYGON (((0 0, 1 0, 1 1, 0 0)), ((5 5, 6 5, 6 6, 5 5)))", "MULTIPOLYGON", 8, False),
    ("MULTIPOINT ((1 2), (3 4))", "MULTIPOINT", 2, False),
    ("MULTIPOINT (1 2, 3 4)", "MULTIPOINT", 2, False),
    ("POLYGON EMPTY", "POLYGON", 0, True),
    ("  polygon   ((0 0,1 0,1 1,0 0))  ", "POLYGON", 4, False),
]
MALFORMED = ["POLYGON ((-70 25, -69 25, -69", "POINT (1 2 3)", "POLYGON ((0 0, 1 0, 1 1, 0 0)) junk", "CIRCLE (1 2)", "POINT ()"]


def test_wkt_report_parses_kinds_and_sizes(spark):
    rows = [(w,) for w, *_ in SHAPES] + [(w,) for w in MALFORMED] + [(None,)]
    df = spark.createDataFrame(rows, "w string").select("w", G.wkt_report("w").alias("r"))
    got = {r["w"]: r["r"] for r in df.collect()}
    for w, kind, n, empty in SHAPES:
        assert got[w]["parsed"] is True, w
        assert got[w]["kind"] == kind
        assert got[w]["vertex_count"] == n
        assert got[w]["is_empty"] is empty
    for w in MALFORMED:
        assert got[w]["parsed"] is False, w
        assert got[w]["kind"] is None
    assert got[None] is None


def test_point_location_edges_vertices_holes(spark):
    square_with_hole = "POLYGON ((0 0, 4 0, 4 4, 0 4, 0 0), (1 1, 2 1, 2 2, 1 2, 1 1))"
    pts = [(0.5, 0.5, 1), (1.5, 1.5, -1), (4.0, 2.0, 0), (0.0, 0.0, 0), (1.5, 1.0, 0), (5.0, 1.0, -1), (2.0, 0.0, 0), (3.0, 3.9, 1)]
    df = spark.createDataFrame([(square_with_hole, x, y, e) for x, y, e in pts], "w string, x double, y double, expect int")
    df = df.withColumn("g", G.parse_wkt("w")).withColumn("edges", F.expr(G.edges_sql("g.parts")))
    out = df.select("x", "y", "expect", F.expr(G.point_location_sql("x", "y", "edges")).alias("loc")).collect()
    for r in out:
        assert r["loc"] == r["expect"], (r["x"], r["y"])


def test_area_and_centroid_with_hole_and_parts(spark):
    df = spark.createDataFrame(
        [
            ("POLYGON ((0 0, 4 0, 4 4, 0 4, 0 0), (1 1, 2 1, 2 2, 1 2, 1 1))",),
            # the same square, rings wound the other way
            ("POLYGON ((0 0, 0 4, 4 4, 4 0, 0 0), (1 1, 1 2, 2 2, 2 1, 1 1))",),
            ("MULTIPOLYGON (((0 0, 2 0, 2 2, 0 2, 0 0)), ((10 0, 12 0, 12 2, 10 2, 10 0)))",),
        ],
        "w string",
    ).withColumn("g", G.parse_wkt("w"))
    res = [r["c"] for r in df.select(G.area_centroid("g").alias("c")).collect()]
    for c in res[:2]:
        assert c["area"] == pytest.approx(15.0)
        assert c["cx"] == pytest.approx((16 * 2 - 1 * 1.5) / 15)
        assert c["cy"] == pytest.approx((16 * 2 - 1 * 1.5) / 15)
    assert res[2]["area"] == pytest.approx(8.0)
    assert res[2]["cx"] == pytest.approx(6.0)
    assert res[2]["cy"] == pytest.approx(1.0)


def _times(df, function: str) -> int:
    """How often a function stands in the plan that Spark runs."""
    return df._jdf.queryExecution().optimizedPlan().toString().lower().count(f"{function}(")


def test_rings_are_summed_once_for_a_centre(spark):
    shapes = spark.range(3).select(F.concat(F.lit("POINT (1 "), "id", F.lit(")")).alias("w")).withColumn("g", G.parse_wkt("w")).cache()
    assert _times(shapes.select(G.area_centroid("g").alias("c")), "signum") == 2  # for x and for y


def test_texts_are_parsed_once_for_a_report(spark):
    texts = spark.range(3).select(F.concat(F.lit("POINT (1 "), "id", F.lit(")")).alias("w")).cache()
    assert _times(texts.select(G.wkt_report("w").alias("r")), "array_min") == 2  # for x and for y


def test_segments_touch_cases(spark):
    cases = [
        ((0, 0, 2, 2), (0, 2, 2, 0), True),  # proper crossing
        ((0, 0, 1, 1), (1, 1, 2, 0), True),  # shared end point
        ((0, 0, 1, 0), (2, 0, 3, 0), False),  # collinear, apart
        ((0, 0, 2, 0), (1, 0, 3, 0), True),  # collinear overlap
        ((0, 0, 1, 1), (0, 1, 0.4, 0.6), False),
        ((0, 0, 2, 0), (1, 0, 1, 5), True),  # touching at a T
    ]
    rows = [(*map(float, a), *map(float, b), e) for a, b, e in cases]
    df = spark.createDataFrame(rows, "sax double, say double, sbx double, sby double, eax double, eay double, ebx double, eby double, e boolean")
    df = df.select(
        F.struct(F.col("sax").alias("ax"), F.col("say").alias("ay"), F.col("sbx").alias("bx"), F.col("sby").alias("by")).alias("s"),
        F.struct(F.col("eax").alias("ax"), F.col("eay").alias("ay"), F.col("ebx").alias("bx"), F.col("eby").alias("by")).alias("t"),
        "e",
    )
    for r in df.select("e", F.expr(G.segments_touch_sql("s", "t")).alias("got")).collect():
        assert r["got"] == r["e"]


def test_coordinate_and_time_parsing(spark):
    rows = [
        (" -71.5 ", "40.25", None),
        ("", "40", "missing"),
        (None, "1", "missing"),
        ("NaN", "1", "unparseable"),
        ("1e5", "1", "unparseable"),
        ("-262.44", "32.1", "out_of_range"),
        ("10", "-90.5", "out_of_range"),
        ("180", "-90", None),
    ]
    df = spark.createDataFrame(rows, "lon string, lat string, reason string")
    for r in df.select("reason", T.coordinate_reject_reason("lon", "lat").alias("got")).collect():
        assert r["got"] == r["reason"]
    ts = spark.createDataFrame(
        [("2026-03-05T00:09:51Z",), ("2026-03-08 15:52:25.250",), ("not recorded",), (None,), ("2026-02-30 00:00:00",)], "t string"
    )
    got = [r["v"] for r in ts.select(F.date_format(T.parse_utc_timestamp("t"), "yyyy-MM-dd HH:mm:ss.SSS").alias("v")).collect()]
    assert got == ["2026-03-05 00:09:51.000", "2026-03-08 15:52:25.250", None, None, None]
    # species keys: case and outer spaces do not matter, typographic apostrophes stay distinct
    names = spark.createDataFrame([(" Dusky Reedling  ",), ("marlow’s thrushlet",), ("marlow's thrushlet",), ("   ",), (None,)], "n string")
    keys = [r["k"] for r in names.select(T.species_key("n").alias("k")).collect()]
    assert keys == ["dusky reedling", "marlow’s thrushlet", "marlow's thrushlet", None, None]
