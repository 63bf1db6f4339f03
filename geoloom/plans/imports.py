"""Bring delivered files into the Parquet tables that the other jobs read.

Each job writes one new table into the data folder and fails if it is already
there, so an import never replaces data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoloom.functions import geometry as G
from geoloom.session import table
from geoloom.sources import geojson, shapefile
from geoloom.sources import sightings as S


def _saved(spark: SparkSession, df: DataFrame, data_dir: str, name: str) -> DataFrame:
    df.write.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
    return table(spark, data_dir, name)


def import_sightings(spark: SparkSession, data_dir: str, source: str, line_breaks: bool = False) -> DataFrame:
    """Sightings from headered CSV exports; text stays as delivered, the id and arrival time are typed.

    Set ``line_breaks`` if values hold line breaks: each file is then one task.
    """
    return _saved(spark, S.exported(spark, source, line_breaks), data_dir, "sightings")


def import_zones(spark: SparkSession, data_dir: str, source: str) -> DataFrame:
    """Zones from shapefile sets whose records name zone_id, name, subtype and iso_code."""
    rows, a = shapefile.read(spark, source), F.col("attributes")
    zones = rows.select(
        a["zone_id"].try_cast("bigint").alias("zone_id"), a["name"].alias("name"), a["subtype"].alias("subtype"), a["iso_code"].alias("iso_code"),
        G.areal_wkt("geometry").alias("geometry_wkt"), F.lit(None).cast("timestamp").alias("valid_from"),
    )
    return _saved(spark, zones, data_dir, "zones")


def import_basins(spark: SparkSession, data_dir: str, source: str) -> DataFrame:
    """Watershed documents from a folder of GeoJSON files, one document a file; its id is a hash of its path."""
    return _saved(spark, geojson.read_files(spark, source), data_dir, "basin_docs")
