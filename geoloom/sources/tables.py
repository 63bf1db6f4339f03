"""Managed tables of observations and map features in the session catalog.

A table is declared once with a fixed schema (observations as plain
longitude/latitude doubles, features with a geometry column), and loads are
idempotent: a row is inserted only when it is not already there, so a rerun or a
restart after a stop leaves every row exactly once.  Each insert is one Spark
job whose files are committed together at its end.
"""

from __future__ import annotations

from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

OBSERVATIONS_DDL = (
    "sighting_id BIGINT, longitude DOUBLE, latitude DOUBLE, observed_at TIMESTAMP, "
    "common_name STRING, scientific_name STRING"
)

FEATURES_DDL = (
    "layer STRING, id BIGINT, class STRING, updated_at TIMESTAMP, kind STRING, "
    "geometry ARRAY<ARRAY<ARRAY<STRUCT<x: DOUBLE, y: DOUBLE>>>>"  # parts, rings, vertices
)


def create_observations(spark: SparkSession, name: str) -> None:
    """Create the observations table if it does not exist."""
    create(spark, name, OBSERVATIONS_DDL)


def create(spark: SparkSession, name: str, columns: str) -> None:
    """Create a managed table with declared columns if it does not exist.

    With a session-scoped catalog a managed table's folder outlives the
    session that made it; when the catalog has no such table but its folder
    in the warehouse exists, the table is registered over that folder, so the
    rows loaded before are kept and a rerun does not repeat them.
    """
    if spark.catalog.tableExists(name):
        return
    try:
        spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({columns}) USING parquet")
    except PySparkException as err:
        if err.getCondition() != "LOCATION_ALREADY_EXISTS":
            raise
        location = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/{name.split('.')[-1]}"
        spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({columns}) USING parquet LOCATION '{location}'")


def drop(spark: SparkSession, name: str) -> None:
    spark.sql(f"DROP TABLE IF EXISTS {name}")


def insert_literal_once(
    spark: SparkSession, name: str, longitude: float, latitude: float, common_name: str, scientific_name: str | None
) -> None:
    """Insert one hand-entered observation, stamped now, unless the same row is already there.

    A hand-entered row has no sighting_id; it is the same row when its
    coordinates and names are equal.
    """
    row = spark.createDataFrame(
        [(float(longitude), float(latitude), common_name, scientific_name)],
        "longitude double, latitude double, common_name string, scientific_name string",
    )
    existing = spark.table(name).where(F.col("sighting_id").isNull())
    cond = [
        row["longitude"].eqNullSafe(existing["longitude"]),
        row["latitude"].eqNullSafe(existing["latitude"]),
        row["common_name"].eqNullSafe(existing["common_name"]),
        row["scientific_name"].eqNullSafe(existing["scientific_name"]),
    ]
    new = row.join(existing, cond, "left_anti").select(
        F.lit(None).cast("bigint").alias("sighting_id"),
        "longitude",
        "latitude",
        F.current_timestamp().alias("observed_at"),
        "common_name",
        "scientific_name",
    )
    new.write.insertInto(name)


def append_new(spark: SparkSession, name: str, rows: DataFrame) -> None:
    """Append the rows whose sighting_id the table does not hold yet."""
    have = spark.table(name).where(F.col("sighting_id").isNotNull()).select("sighting_id")
    new = rows.join(have, "sighting_id", "left_anti").select(
        "sighting_id", "longitude", "latitude", "observed_at", "common_name", "scientific_name"
    )
    new.write.insertInto(name)


def _version() -> Column:
    """Orders the versions of a feature: by time, then by a hash of the content."""
    return F.struct("updated_at", F.xxhash64("class", "kind", "geometry").alias("content"))


def append_newer(spark: SparkSession, name: str, rows: DataFrame) -> None:
    """Append the versions of features that are newer than those the table ``name`` holds.

    Older ones stay in the table's files, so nothing is rewritten; :func:`newest` reads past them.
    """
    key = ["layer", "id"]
    have = spark.table(name).groupBy(*key).agg(F.max(_version()).alias("_have"))
    new = rows.withColumn("_version", _version()).join(have, key, "left").where(F.col("_have").isNull() | (F.col("_version") > F.col("_have")))
    new.select(spark.table(name).columns).write.insertInto(name)


def newest(spark: SparkSession, name: str) -> DataFrame:
    """Every feature's newest version in the table ``name``."""
    rows = spark.table(name)
    best = rows.groupBy("layer", "id").agg(F.max_by(F.struct("class", "updated_at", "kind", "geometry"), _version()).alias("_row"))
    return best.select("layer", "id", "_row.*")
