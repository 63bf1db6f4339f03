"""Clean building footprints: of those drawn twice, the newest stays."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoloom.functions import geometry as G
from geoloom.operators.overlay import common_areas
from geoloom.session import dealt_out, stored, table, work_path
from geoloom.sources import zones as Z


def outranked(pairs: DataFrame) -> DataFrame:
    """Which nodes go when a list is worked down: a node goes if it is paired with one kept before it.

    ``pairs`` holds (a, b), a above b in the list.  Each pass settles all nodes that no
    open one stands above, so passes follow the longest chain of pairs, not the rows.
    """
    gone, left = [], stored(pairs.select("a", "b").distinct(), "open-pairs")
    while not left.isEmpty():
        tops = left.select("a").distinct().join(left.select(F.col("b").alias("a")), "a", "left_anti")
        gone.append(stored(left.join(tops, "a", "left_semi").select(F.col("b").alias("node")).distinct(), "outranked"))
        for end in ("a", "b"):  # pairs of a kept node go with their other end
            left = left.join(gone[-1].withColumnRenamed("node", end), end, "left_anti")
        left = stored(left.select("a", "b"), "open-pairs")
    return reduce(DataFrame.union, gone) if gone else left.select(F.col("b").alias("node"))


def footprint_conflation(spark: SparkSession, data_dir: str, least: float = 0.5, out: str | None = None) -> DataFrame:
    """Which building footprints stay: building_id, kept, duplicate_of, overlap.

    Two footprints are duplicates if their common area is at least ``least`` of what
    they cover together.  From the newest down (equally new: smallest id first), one
    that duplicates a footprint kept before it is dropped, and names the first such.
    The kept buildings are written to the new folder ``out``, with all columns.
    Footprints with the same text are compared once, however many there are.
    """
    buildings = table(spark, data_dir, "buildings")
    rank = F.struct((-F.unix_micros("updated_at")).alias("age"), F.col("building_id").alias("id"))
    shapes = Z.with_geometry(dealt_out(buildings.select("building_id", "updated_at", "geometry_wkt")))
    shapes = shapes.where(G.is_areal(F.col("geometry")) & G.is_nonempty(F.col("geometry")))
    shapes = G.materialize(shapes, {"size": G.area_centroid("geometry")["area"]}).where("size > 0")
    shapes = stored(shapes.select("building_id", rank.alias("rank"), F.sha2("geometry_wkt", 256).alias("drawn"), "geometry", "size"), "footprints")
    firsts = shapes.groupBy("drawn").agg(F.min("rank").alias("first"))
    one = stored(shapes.join(firsts, (shapes["drawn"] == firsts["drawn"]) & (F.col("rank") == F.col("first"))).select("rank", "geometry", "size"), "drawings")

    sides = [one.select(F.col("rank").alias(n), "geometry", "size") for n in "ab"]
    common = common_areas(*sides, "a", "b", least=least).where("a < b")
    for n in "ab":
        common = common.join(one.select(F.col("rank").alias(n), F.col("size").alias(f"size_{n}")), n)
    overlap = F.col("area") / (F.col("size_a") + F.col("size_b") - F.col("area"))
    pairs = stored(common.select("a", "b", overlap.alias("overlap")).where(F.col("overlap") >= least), "duplicates")
    gone = outranked(pairs)
    by_kept = pairs.join(gone.withColumnRenamed("node", "a"), "a", "left_anti").join(gone.withColumnRenamed("node", "b"), "b", "left_semi")
    dropped = by_kept.groupBy(F.col("b").alias("first")).agg(F.min(F.struct("a", "overlap")).alias("by"))

    named = shapes.select("building_id", "rank", "drawn").join(firsts, "drawn").join(dropped, "first", "left")
    copy = F.col("by").isNull() & (F.col("rank") != F.col("first"))
    found = stored(named.select(
        "building_id", (F.col("by").isNull() & ~copy).alias("kept"),
        F.when(copy, F.col("first.id")).otherwise(F.col("by.a.id")).alias("duplicate_of"), F.when(copy, 1.0).otherwise(F.col("by.overlap")).alias("overlap"),
    ), "conflated")
    buildings.join(found.where("kept").select("building_id"), "building_id", "left_semi").write.parquet(out or work_path(spark, "clean_buildings"))
    return found
