"""Streams, samples and loads on rows made up for the tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from geoloom.functions import geometry as G
from geoloom.plans import sightings
from geoloom.session import work_path
from geoloom.sources import geoparquet
from geoloom.streaming import sightings_stream as ST

START = dt.datetime(2026, 3, 25)


def row(key: int, days: int = 0, longitude: str = "-100.5"):
    return (key, longitude, "40.5", "2026-03-01 10:00:00", "wren", "Troglodytes", None, START + dt.timedelta(days=days))


def test_append_keeps_late_files_and_drops_copies_across_restarts(spark):
    source, target, quarantine, checkpoint = (work_path(spark, n) for n in ("arrivals", "target", "quarantine", "checkpoint"))
    for rows in ([row(1), row(2)], [row(3, -20), row(1)], [row(4, -8), row(5, 0, "NaN"), row(5, 0, "NaN")], [row(5, 0, "NaN"), row(6)]):
        spark.createDataFrame(rows, ST.RAW_SCHEMA).coalesce(1).write.mode("append").parquet(source)
        ST.start_observations_append(spark, source, target, quarantine, checkpoint).awaitTermination()
    assert sorted(r["sighting_id"] for r in ST.read_observations(spark, target).collect()) == [1, 2, 3, 4, 6]
    assert spark.read.schema("sighting_id long").parquet(quarantine).count() == 1


def test_sample_draws_copies_apart(spark):
    folder = work_path(spark, "copies")
    spark.createDataFrame([row(k // 2) for k in range(400)], ST.RAW_SCHEMA).write.parquet(f"{folder}/sightings.parquet")
    kept = sightings.sightings_sample(spark, folder, fraction=0.5).groupBy("sighting_id").count().collect()
    assert {r["count"] for r in kept} == {1, 2} and 140 < sum(r["count"] for r in kept) < 260


def test_wkt_numbers_and_flat_shapes(spark):
    texts = ["POINT (.5 1)", "POINT (5. +1)", "POINT (. 1)", "POLYGON ((0 0, 1 1, 0 0))"]
    shapes = spark.createDataFrame([(t,) for t in texts], "w string").select(G.parse_wkt("w").alias("g"))
    rows = shapes.select("g.xmin", G.area_centroid("g").alias("a")).collect()
    assert [r["xmin"] for r in rows] == [0.5, 5.0, None, 0.0] and rows[3]["a"]["area"] == 0


def test_partition_keys_and_row_groups_in_a_second_session(spark):
    other, path = spark.newSession(), work_path(spark, "keys")
    points = other.range(1000).select("id", G.point(F.lit(1.0), F.lit(2.0)).alias("geometry"), F.element_at(F.array(F.lit("é"), F.lit("a/b=c")), (F.col("id") % 2 + 1).cast("int")).alias("key"))
    geoparquet.write(points, path, partition_by="key")
    assert {r["key"]: r["count"] for r in other.read.parquet(path).groupBy("key").count().collect()} == {"é": 500, "a/b=c": 500}
