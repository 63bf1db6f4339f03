"""What road operators ask about floods: how much of a motorway lies under water."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoloom.functions import geometry as G
from geoloom.operators.proximity import ground_distance
from geoloom.plans import road_risk
from geoloom.session import stored
from geoloom.sources import rasters as R


def motorway_flood_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Length, flooded length and flood depth of the study area's motorways, per return period.

    Motorways are cut at the borders of pixels, and each stretch takes the greatest
    depth among the rasters of a period that hold it; so overlapping rasters count it
    once.  The mean depth is weighted by length.  Dry motorways have a row as well.
    """
    files = road_risk.flood_files(spark, data_dir).dropna(subset=["width", "height", "x0", "y0", "pixel_width", "pixel_height"])
    roads = stored(road_risk.motorway_lines_in_area(spark, data_dir).select("segment_id", "geometry"), "motorways")
    cut = R.stretches(roads, files, "segment_id")
    metres = F.col("part") * ground_distance(*map(F.col, ("ax", "ay", "bx", "by")))
    found = R.values_at(cut.select("segment_id", "edge", "stretch", metres.alias("metres"), "x", "y"), files, ("x", "y"), keep=("return_period",))
    found = found.where(R.valid_pixel(F.col("value"), F.col("nodata")) & (F.col("value") > 0) & (F.col("value") < float("inf")))
    wet = found.groupBy("segment_id", "return_period", "edge", "stretch").agg(F.first("metres").alias("metres"), F.max("value").alias("depth"))
    wet = wet.groupBy("segment_id", "return_period").agg(
        F.sum("metres").alias("flooded_m"), (F.sum(F.col("metres") * F.col("depth")) / F.sum("metres")).alias("mean_depth"), F.max("depth").alias("max_depth")
    )
    edges = F.expr(G.edges_sql("geometry.parts", closed=False))
    length = F.aggregate(edges, F.lit(0.0), lambda total, e: total + ground_distance(e["ax"], e["ay"], e["bx"], e["by"]))
    every = road_risk.in_every_period(roads.select("segment_id", length.alias("length_m")), files)
    return every.join(wet, ["segment_id", "return_period"], "left").select(
        "segment_id", "return_period", "length_m", F.coalesce("flooded_m", F.lit(0.0)).alias("flooded_m"), "mean_depth", "max_depth"
    )
