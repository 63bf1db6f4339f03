"""Survey routes: ordered stops joined into lines, buffers round stops, and what was sighted near them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoloom.functions import buffers
from geoloom.operators.proximity import within_distance
from geoloom.session import table
from geoloom.sources import sightings as S


def _stops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct stops with coordinates (rows sharing route_id and recorded_at are copies)."""
    w = table(spark, data_dir, "waypoints")
    return w.where(F.col("longitude").isNotNull() & F.col("latitude").isNotNull()).dropDuplicates(
        ["route_id", "recorded_at"]
    )


def route_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each route's stops as a line in stop order (equal stop_seq ordered by time).

    A route with fewer than two stops gets a null path.  Groups are one route
    each, so the collected arrays stay as small as a route.
    """
    s = _stops(spark, data_dir)
    agg = s.groupBy("route_id").agg(
        F.array_sort(F.collect_list(F.struct("stop_seq", "recorded_at", F.col("longitude").alias("x"), F.col("latitude").alias("y")))).alias("_s")
    )
    path = F.transform("_s", lambda v: F.struct(v["x"].alias("x"), v["y"].alias("y")))
    n = F.size("_s")
    return agg.select("route_id", n.cast("int").alias("vertex_count"), F.when(n >= 2, path).alias("path"))


def stop_buffers_planar(spark: SparkSession, data_dir: str, radius: float = 0.25, sides: int = 32) -> DataFrame:
    """A closed regular 32-gon of radius ``radius`` (coordinate units) round every stop."""
    s = _stops(spark, data_dir)
    return s.select("route_id", "recorded_at", buffers.planar_ring("longitude", "latitude", radius, sides).alias("ring"))


def stop_buffers_metres(spark: SparkSession, data_dir: str, metres: float = 1000.0, sides: int = 32) -> DataFrame:
    """A closed ring of points ``metres`` away on the sphere round every stop."""
    s = _stops(spark, data_dir)
    return s.select("route_id", "recorded_at", buffers.geodesic_ring("longitude", "latitude", metres, sides).alias("ring"))


def sightings_per_route_buffer(spark: SparkSession, data_dir: str, metres: float = 1000.0) -> DataFrame:
    """Valid sightings within ``metres`` on the ground of any stop, for every route that has a stop.

    Sightings at one place are joined as one row that carries their number, so
    a much-watched feeder is compared with each stop once.
    """
    stops = table(spark, data_dir, "waypoints").where("longitude IS NOT NULL AND latitude IS NOT NULL")
    stops = stops.select("route_id", F.col("longitude").alias("centre_longitude"), F.col("latitude").alias("centre_latitude")).distinct()
    places = S.valid_points(S.raw(spark, data_dir)).groupBy("longitude", "latitude").agg(F.count(F.lit(1)).alias("here"))
    near = within_distance(places, stops, metres).groupBy("route_id", "longitude", "latitude").agg(F.first("here").alias("here"))
    counts = near.groupBy(F.col("route_id").alias("near_id")).agg(F.sum("here").alias("num"))
    return stops.select("route_id").distinct().join(counts, F.col("route_id").eqNullSafe(F.col("near_id")), "left").select(
        "route_id", F.coalesce("num", F.lit(0)).alias("num")
    )


# Reference SQL (DuckDB dialect) for the route lines.
ROUTE_LINES_SQL = """
WITH s AS (
  SELECT DISTINCT ON (route_id, recorded_at) * FROM waypoints WHERE longitude IS NOT NULL AND latitude IS NOT NULL
)
SELECT route_id, CAST(count(*) AS INTEGER) AS vertex_count,
       CASE WHEN count(*) >= 2 THEN list({'x': longitude, 'y': latitude} ORDER BY stop_seq, recorded_at) END AS path
FROM s GROUP BY route_id
"""
