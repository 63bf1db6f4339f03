"""Administrative zones: countries, states and the regions of the study area."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoloom.functions import geometry as G
from geoloom.session import table

STUDY_AREA_CODE = "LM"


def zones(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "zones")


def with_geometry(df: DataFrame, wkt: str = "geometry_wkt", out: str = "geometry") -> DataFrame:
    """Add the parsed geometry of a WKT column, computed once per row."""
    return G.materialize(df, {out: G.parse_wkt(wkt)})


def areal(df: DataFrame, subtype: str, polygon_only: bool = False) -> DataFrame:
    """Zones of one subtype whose text parses as a non-empty (multi)polygon."""
    z = with_geometry(df.where(F.col("subtype") == subtype))
    g = F.col("geometry")
    kinds = ["POLYGON"] if polygon_only else ["POLYGON", "MULTIPOLYGON"]
    return z.where(g.isNotNull() & g["kind"].isin(*kinds) & (F.size(g["parts"]) > 0))


def countries(df: DataFrame) -> DataFrame:
    return areal(df, "country")


def states(df: DataFrame) -> DataFrame:
    return areal(df, "state", polygon_only=True)


def regions(df: DataFrame) -> DataFrame:
    return areal(df, "region", polygon_only=True)


def lookup(df: DataFrame, iso_code: str, subtype: str) -> DataFrame:
    """Zones whose iso_code and subtype equal the given values exactly."""
    return df.where((F.col("iso_code") == iso_code) & (F.col("subtype") == subtype))


def study_area(df: DataFrame, iso_code: str = STUDY_AREA_CODE) -> DataFrame:
    """The study-area country as an areal geometry column ``area_geometry``."""
    z = with_geometry(lookup(df, iso_code, "country"), out="area_geometry")
    g = F.col("area_geometry")
    return z.where(g.isNotNull() & G.is_areal(g) & (F.size(g["parts"]) > 0)).select("zone_id", "area_geometry")
