"""The raw sighting export and its typed forms.

The export arrives as text: coordinates may be blank, padded, ``NaN`` or out of
range, timestamps come in several shapes, and about 2% of rows are delivered
twice (rows sharing a ``sighting_id`` are exact copies).  Every job that locates
sightings starts from :func:`valid_points`, which types the coordinates, drops
rejected rows and removes copies with one shuffle on ``sighting_id``, after
projecting to the columns the job needs so the shuffle stays narrow.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoloom.functions import text as T
from geoloom.sources import csv as csv_io

RAW_COLUMNS = (
    "sighting_id",
    "anonymized_longitude",
    "anonymized_latitude",
    "observed_at",
    "common_name",
    "scientific_name",
    "observer_note",
    "loaded_at",
)

# The export as it is declared: every delivered field is text; the id and the
# arrival time are typed by the feeder.
RAW_SCHEMA = (
    "sighting_id bigint, anonymized_longitude string, anonymized_latitude string, observed_at string, "
    "common_name string, scientific_name string, observer_note string, loaded_at timestamp"
)


def raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sighting table as delivered, copies included, read with its declared schema."""
    return spark.read.schema(RAW_SCHEMA).parquet(f"{data_dir.rstrip('/')}/sightings.parquet")


def exported(spark: SparkSession, path: str, line_breaks: bool = True) -> DataFrame:
    """Sightings from headered CSV exports; text stays as delivered, the id and arrival time are typed.

    Without ``line_breaks`` in values, large files are split over tasks.
    """
    text = csv_io.read_text_table(spark, path, list(RAW_COLUMNS), line_breaks)
    return text.withColumn("sighting_id", F.col("sighting_id").try_cast("bigint")).withColumn("loaded_at", F.col("loaded_at").try_cast("timestamp"))


def with_coordinates(df: DataFrame) -> DataFrame:
    """Add ``longitude``, ``latitude`` and ``reject_reason`` (null when valid)."""
    reason = T.coordinate_reject_reason("anonymized_longitude", "anonymized_latitude")
    return (
        df.withColumn("reject_reason", reason)
        .withColumn("longitude", F.when(F.col("reject_reason").isNull(), T.parse_decimal("anonymized_longitude")))
        .withColumn("latitude", F.when(F.col("reject_reason").isNull(), T.parse_decimal("anonymized_latitude")))
    )


def located(df: DataFrame, columns: list[str] | tuple[str, ...] = ()) -> DataFrame:
    """Rows with valid coordinates: sighting_id, longitude, latitude + ``columns``.

    Copies are not removed here; see :func:`valid_points`.
    """
    typed = with_coordinates(df).where(F.col("reject_reason").isNull())
    return typed.select("sighting_id", "longitude", "latitude", *columns)


def valid_points(df: DataFrame, columns: list[str] | tuple[str, ...] = ()) -> DataFrame:
    """One row per sighting_id with valid coordinates.

    The projection comes first, so only ``sighting_id``, the two coordinates and
    ``columns`` cross the shuffle on ``sighting_id``; map-side partial
    aggregation removes copies that share a partition before they are sent.
    Sighting ids are near-unique, so the shuffle has no hot key.
    """
    return located(df, columns).dropDuplicates(["sighting_id"])


def with_species(df: DataFrame, source: str = "common_name") -> DataFrame:
    """Add ``species``: the common name trimmed and lower-cased, null when blank."""
    return df.withColumn("species", T.species_key(source))


def observations(df: DataFrame) -> DataFrame:
    """Typed observations: one per valid sighting, names unchanged.

    Columns: sighting_id, longitude, latitude (doubles), observed_at (UTC
    timestamp, null when unreadable), common_name, scientific_name.
    """
    pts = valid_points(df, ["observed_at", "common_name", "scientific_name"])
    return pts.select(
        "sighting_id",
        "longitude",
        "latitude",
        T.parse_utc_timestamp("observed_at").alias("observed_at"),
        "common_name",
        "scientific_name",
    )


def quarantine(df: DataFrame) -> DataFrame:
    """One row per rejected sighting_id with the first failing reason.

    Columns: sighting_id, reason, anonymized_longitude, anonymized_latitude
    (exactly as delivered).
    """
    typed = with_coordinates(df.select("sighting_id", "anonymized_longitude", "anonymized_latitude"))
    return (
        typed.where(F.col("reject_reason").isNotNull())
        .select("sighting_id", F.col("reject_reason").alias("reason"), "anonymized_longitude", "anonymized_latitude")
        .dropDuplicates(["sighting_id"])
    )
