"""Structured Streaming jobs over arriving sighting files.

Arrivals are Parquet files with the raw export's columns, dropped into a
folder in any order.  There is no watermark, so no row is dropped for being
late: both jobs remember every id in their state store (use the RocksDB store for
long streams), and drop copies that arrive later.

Sinks are written from ``foreachBatch`` into one folder per batch id with
overwrite, so a batch replayed after a restart replaces its own output: with
the checkpointed source offsets and state this gives exactly-once results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from geoloom.functions import text as TX
from geoloom.operators.spatial_join import in_polygon, plan_grid, polygon_cells
from geoloom.sources import sightings as S
from geoloom.sources import zones as Z

RAW_SCHEMA = T.StructType(
    [
        T.StructField("sighting_id", T.LongType()),
        T.StructField("anonymized_longitude", T.StringType()),
        T.StructField("anonymized_latitude", T.StringType()),
        T.StructField("observed_at", T.StringType()),
        T.StructField("common_name", T.StringType()),
        T.StructField("scientific_name", T.StringType()),
        T.StructField("observer_note", T.StringType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)


def arrivals(spark: SparkSession, source_dir: str, max_files: int | None = None) -> DataFrame:
    """The arrival folder as a stream of raw rows; ``max_files`` bounds a micro-batch."""
    reader = spark.readStream.schema(RAW_SCHEMA)
    return (reader.option("maxFilesPerTrigger", max_files) if max_files else reader).parquet(source_dir)


def _write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")


def start_observations_append(
    spark: SparkSession,
    source_dir: str,
    target: str,
    quarantine: str,
    checkpoint: str,
    *,
    max_files: int | None = None,
    available_now: bool = True,
    interval: str = "10 seconds",
):
    """Start the stream that keeps the typed observations table current.

    Valid rows go to ``target`` and rows with bad coordinates to
    ``quarantine``; progress lives in ``checkpoint``.  The state store remembers every
    id, so a copy that arrives in a later batch is dropped without reading the
    outputs; a batch that runs again replaces its own earlier output.
    Returns the running ``StreamingQuery``.
    """
    typed = S.with_coordinates(arrivals(spark, source_dir, max_files).dropDuplicates(["sighting_id"]))

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        good = batch.where(F.col("reject_reason").isNull()).select(
            "sighting_id",
            "longitude",
            "latitude",
            TX.parse_utc_timestamp("observed_at").alias("observed_at"),
            "common_name",
            "scientific_name",
            "loaded_at",
        )
        bad = batch.where(F.col("reject_reason").isNotNull()).select(
            "sighting_id", F.col("reject_reason").alias("reason"), "anonymized_longitude", "anonymized_latitude", "loaded_at"
        )
        _write_batch(good, target, batch_id)
        _write_batch(bad, quarantine, batch_id)
        batch.unpersist()

    w = typed.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime=interval)
    return w.start()


def read_observations(spark: SparkSession, target: str) -> DataFrame:
    """The observations table the stream keeps: one row per valid sighting."""
    columns = "sighting_id bigint, longitude double, latitude double, observed_at timestamp, common_name string, scientific_name string, loaded_at timestamp"
    rows = spark.read.schema(columns).parquet(target)
    return rows.drop("batch_id")  # the folders' key


def start_country_counts(
    spark: SparkSession,
    source_dir: str,
    zones_df: DataFrame,
    sink_path: str,
    checkpoint: str,
    *,
    max_files: int | None = None,
    available_now: bool = True,
):
    """Start the stream that keeps sightings per country current.

    Points are matched to the countries with a stream-static join on grid
    cells (broadcast when their size check allows); the running count per
    country is the only aggregation state, one row per country.  Each batch
    writes the complete counts into its own folder; readers take the newest.
    """
    raw = arrivals(spark, source_dir, max_files).dropDuplicates(["sighting_id"])
    pts = S.with_coordinates(raw).where(F.col("reject_reason").isNull()).select("sighting_id", "longitude", "latitude")
    countries = Z.countries(zones_df).select("zone_id", "geometry")
    plan = plan_grid(countries)
    cells = polygon_cells(countries, "geometry", plan.cell, ["zone_id"])
    c = float(plan.cell)
    keyed = pts.withColumn("gx", F.floor(F.col("longitude") / c)).withColumn("gy", F.floor(F.col("latitude") / c))
    j = keyed.join(F.broadcast(cells) if plan.broadcast else cells, ["gx", "gy"])
    hits = j.where(in_polygon("longitude", "latitude"))
    counts = hits.groupBy("zone_id").agg(F.count(F.lit(1)).alias("num"))

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{sink_path}/batch_id={batch_id}")

    w = counts.writeStream.outputMode("complete").foreachBatch(sink).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")
    return w.start()


def read_country_counts(spark: SparkSession, sink_path: str, zones_df: DataFrame) -> DataFrame:
    """The newest complete counts written by the country-count stream, with names."""
    snaps = spark.read.parquet(sink_path)
    last = snaps.agg(F.max("batch_id")).first()[0]
    latest = snaps.where(F.col("batch_id") == last).select("zone_id", "num")
    return latest.join(zones_df.select("zone_id", "name"), "zone_id").select("zone_id", "name", "num")
