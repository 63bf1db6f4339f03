"""Sightings located in countries and states.

Every job here follows one shape: type and de-duplicate the sightings (one
shuffle on ``sighting_id`` over a narrow projection), join them to the zones
on grid cells (the zone side is small and broadcast when its size is proven),
aggregate with map-side partial aggregation, and attach zone attributes to the
few result rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoloom.functions import geometry as G
from geoloom.functions import text as T
from geoloom.operators.spatial_join import points_in_polygons
from geoloom.session import work_path
from geoloom.sources import geoparquet
from geoloom.sources import sightings as S
from geoloom.sources import zones as Z


def located_in(
    spark: SparkSession,
    data_dir: str,
    subtype: str,
    *,
    boundary: bool,
    columns: tuple[str, ...] = (),
    points: DataFrame | None = None,
) -> DataFrame:
    """Valid, de-duplicated sightings paired with the zones of one subtype holding them.

    ``boundary=False`` counts a point only strictly inside (countries);
    ``boundary=True`` lets a point on a border match every zone it touches
    (states).  Output: sighting_id, longitude, latitude, ``columns``, zone_id.
    """
    pts = points if points is not None else S.valid_points(S.raw(spark, data_dir), columns)
    z = Z.zones(spark, data_dir)
    polys = Z.areal(z, subtype, polygon_only=(subtype != "country")).select("zone_id", "geometry")
    return points_in_polygons(pts, polys, keep=["zone_id"], x="longitude", y="latitude", boundary=boundary)


def _zone_attrs(spark: SparkSession, data_dir: str, *cols: str) -> DataFrame:
    return Z.zones(spark, data_dir).select("zone_id", *cols)


def country_counts(spark: SparkSession, data_dir: str, points: DataFrame | None = None) -> DataFrame:
    """zone_id, name, num, geometry_wkt for every country holding a point."""
    counts = located_in(spark, data_dir, "country", boundary=False, points=points).groupBy("zone_id").agg(
        F.count(F.lit(1)).alias("num")
    )
    return counts.join(_zone_attrs(spark, data_dir, "name", "geometry_wkt"), "zone_id").select(
        "zone_id", "name", "num", "geometry_wkt"
    )


def observations_per_country(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Rank countries by the sightings strictly inside them; the flagship job.

    A point on a border counts for no country, and a point in a hole counts for
    the country filling the hole.  The ranking, with each country's shape, is
    written as one GeoParquet file to ``out``, in place of an earlier run's, and the
    written file is what is returned, ordered by count descending, then zone_id.
    """
    out = out or work_path(spark, "observations_per_country")
    ranked = country_counts(spark, data_dir).withColumn("geometry", G.parse_wkt("geometry_wkt"))
    geoparquet.write(ranked.orderBy(F.desc("num"), "zone_id"), out, files=1)
    back = spark.read.parquet(out).select("zone_id", "name", "num", "geometry_wkt")
    return back.orderBy(F.desc("num"), "zone_id")


def sampled_country_ranking(
    spark: SparkSession, data_dir: str, fraction: float = 0.001, seed: int = 7
) -> DataFrame:
    """Country ranking on a seeded sample of the sightings.

    Each de-duplicated point is kept independently with probability
    ``fraction``; the draw is a hash of (sighting_id, seed), so the same seed
    gives the same sample whatever the partitioning.  Counts are not rescaled.
    """
    pts = S.valid_points(S.raw(spark, data_dir))
    u = (F.xxhash64(F.col("sighting_id"), F.lit(seed)).bitwiseAND(F.lit((1 << 53) - 1))).cast("double") / float(1 << 53)
    sample = pts.where(u < F.lit(fraction))
    return country_counts(spark, data_dir, points=sample).select("zone_id", "name", "num")


def country_species_richness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct species and points with a species, per country (strictly inside)."""
    pts = S.with_species(S.valid_points(S.raw(spark, data_dir), ["common_name"])).where(F.col("species").isNotNull())
    j = located_in(spark, data_dir, "country", boundary=False, points=pts.select("sighting_id", "longitude", "latitude", "species"))
    agg = j.groupBy("zone_id").agg(F.count_distinct("species").alias("num_species"), F.count(F.lit(1)).alias("num"))
    return agg.join(_zone_attrs(spark, data_dir, "name"), "zone_id").select("zone_id", "name", "num_species", "num")


def daily_sightings_per_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sightings per country and UTC day of observation (null day when unreadable)."""
    pts = S.valid_points(S.raw(spark, data_dir), ["observed_at"]).withColumn("day", T.parse_utc_date("observed_at"))
    j = located_in(spark, data_dir, "country", boundary=False, points=pts.select("sighting_id", "longitude", "latitude", "day"))
    return j.groupBy("zone_id", "day").agg(F.count(F.lit(1)).alias("num"))


def _state_pairs(spark: SparkSession, data_dir: str, columns: tuple[str, ...] = (), points: DataFrame | None = None) -> DataFrame:
    j = located_in(spark, data_dir, "state", boundary=True, columns=columns, points=points)
    codes = _zone_attrs(spark, data_dir, "iso_code")
    return j.join(codes, "zone_id").withColumnRenamed("iso_code", "state")


def state_counts_with_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Points per state, border points counting for each state they touch, with shapes."""
    counts = located_in(spark, data_dir, "state", boundary=True).groupBy("zone_id").agg(F.count(F.lit(1)).alias("num"))
    attrs = _zone_attrs(spark, data_dir, "iso_code", "geometry_wkt")
    return counts.join(attrs, "zone_id").select(F.col("iso_code").alias("state"), "num", "geometry_wkt")


def distinct_states_observed(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many states (distinct iso codes) hold at least one sighting.

    Copies of a sighting fall in the same states, so the answer needs no
    de-duplication and the job has no shuffle of the sightings.
    """
    pts = S.located(S.raw(spark, data_dir))
    hit = located_in(spark, data_dir, "state", boundary=True, points=pts).select("zone_id").distinct()
    codes = hit.join(_zone_attrs(spark, data_dir, "iso_code"), "zone_id")
    return codes.agg(F.count_distinct("iso_code").alias("num_states"))


def _species_points(spark: SparkSession, data_dir: str) -> DataFrame:
    pts = S.with_species(S.valid_points(S.raw(spark, data_dir), ["common_name"]))
    return pts.where(F.col("species").isNotNull()).select("sighting_id", "longitude", "latitude", "species")


def species_per_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sightings per state and species, border points counting for each state."""
    j = _state_pairs(spark, data_dir, points=_species_points(spark, data_dir))
    return j.groupBy("state", "species").agg(F.count(F.lit(1)).alias("num"))


def approx_distinct_species_per_state(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct species per state.

    The sketch merges map-side, so only one small sketch per state and task
    crosses the shuffle however many sightings a state holds.
    """
    pts = S.with_species(S.located(S.raw(spark, data_dir), ["common_name"]))
    pts = pts.where(F.col("species").isNotNull()).select("sighting_id", "longitude", "latitude", "species")
    # copies carry the same species, so distinct counting needs no de-duplication
    j = _state_pairs(spark, data_dir, points=pts)
    return j.groupBy("state").agg(F.approx_count_distinct("species", rsd).alias("approx_species"))


def state_partitioned_copy(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Tag sightings with every state they touch and write one folder per state.

    Returns the folders read back: sighting_id, longitude, latitude,
    common_name, state.
    """
    out = out or work_path(spark, "state_partitioned_copy")
    pairs = _state_pairs(spark, data_dir, columns=("common_name",)).select(
        "sighting_id", "longitude", "latitude", "common_name", "state"
    )
    tagged = pairs.withColumn("geometry", G.point("longitude", "latitude")).drop("longitude", "latitude")
    geoparquet.write(tagged, out, partition_by="state")
    back = geoparquet.read_points(spark, out)
    return back.select("sighting_id", "longitude", "latitude", "common_name", F.col("state").cast("string").alias("state"))


def sightings_hex_density(spark: SparkSession, data_dir: str, size: float = 3.7 / 111.32) -> DataFrame:
    """Sightings and distinct species per hexagonal cell, for density maps.

    Cells come from arithmetic on each point (nearest cell centre, ties to the
    smaller q, then r), so binning needs no join; counts aggregate map-side.
    """
    from geoloom.functions.hexgrid import HexGrid

    grid = HexGrid(size=size)
    pts = S.with_species(S.valid_points(S.raw(spark, data_dir), ["common_name"]))
    cells = grid.assign(pts, "longitude", "latitude")
    return cells.groupBy("q", "r").agg(
        F.count(F.lit(1)).alias("num"), F.count_distinct("species").alias("num_species")
    )
