"""Answers straight from delivered files, and a feature table that deliveries keep current.

The jobs on files read CSV exports, shapefile sets and GeoJSON folders as they
arrive, without tables in between.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoloom.functions import geometry as G
from geoloom.operators.point_counts import count_inside
from geoloom.operators.spatial_join import points_in_polygons
from geoloom.session import stored, table, work_path
from geoloom.sources import geojson, geoparquet, shapefile, tables
from geoloom.sources import sightings as S
from geoloom.sources import zones as Z


def country_ranking(spark: SparkSession, sightings: str, countries: str, out: str | None = None) -> DataFrame:
    """Rank countries by the sightings strictly inside them: zone_id, name, num.

    ``sightings`` holds headered CSV files and ``countries`` shapefile sets whose
    records name zone_id and name.  The ranking is written to ``out`` as one
    GeoParquet file with the countries' shapes, in place of an earlier run's.
    """
    g, a = F.col("geometry"), F.col("attributes")
    shapes = shapefile.read(spark, countries).where(G.is_areal(g) & G.is_nonempty(g))
    shapes = stored(shapes.select(a["zone_id"].try_cast("bigint").alias("zone_id"), F.rtrim(a["name"]).alias("name"), "geometry"), "countries")
    points = S.valid_points(S.exported(spark, sightings))
    counts = points_in_polygons(points, shapes.select("zone_id", "geometry"), keep=["zone_id"], x="longitude", y="latitude").groupBy("zone_id").agg(F.count("*").alias("num"))
    out = out or work_path(spark, "country_ranking")
    order = F.desc("num"), F.col("zone_id")
    geoparquet.write(shapes.join(counts, "zone_id").select("zone_id", "name", "num", "geometry").orderBy(*order), out, files=1)
    return spark.read.parquet(out).select("zone_id", "name", "num").orderBy(*order)


def watershed_species(spark: SparkSession, watersheds: str, sightings: str, rejects_out: str | None = None) -> DataFrame:
    """Sightings and species strictly inside every watershed: huc6, num, num_species.

    ``watersheds`` is a folder of GeoJSON files, nested as they come; all features
    with one huc6 code are one watershed, and a sighting counts once for it.  Paths
    of files that do not parse are written to the new folder ``rejects_out``.
    """
    docs = geojson.read_files(spark, watersheds)
    geojson.unparsed(docs).select("source_path").write.parquet(rejects_out or work_path(spark, "watershed_rejects"))
    features = geojson.features(docs, ["source_path"]).where("huc6 is not null and geometry_type is not null")
    features = stored(features.select("huc6", "geometry"), "watersheds")
    areas = features.where(G.is_areal(F.col("geometry")) & G.is_nonempty(F.col("geometry")))
    points = S.with_species(S.valid_points(S.exported(spark, sightings), ["common_name"])).drop("common_name")
    by_species = count_inside(points, areas, ["huc6"], per="species")
    counts = by_species.groupBy("huc6").agg(F.sum("num").alias("num"), F.count("species").alias("num_species"))
    return features.select("huc6").distinct().join(counts, "huc6", "left").fillna(0, ["num", "num_species"])


def map_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Places, roads and buildings in one form: layer, id, class, updated_at, geometry_wkt."""
    layers = (("places", "place_id", "categories.primary"), ("road_segments", "segment_id", "class"), ("buildings", "building_id", "class"))
    each = [
        table(spark, data_dir, name).select(F.lit(name).alias("layer"), F.col(key).alias("id"), F.col(kind).alias("class"), "updated_at", "geometry_wkt")
        for name, key, kind in layers
    ]
    return each[0].union(each[1]).union(each[2])


def load_features(spark: SparkSession, name: str, delivery: DataFrame, quarantine_out: str | None = None) -> DataFrame:
    """Bring the managed table ``name`` up to date with a delivery in the form of :func:`map_features`.

    Creates the table if it does not exist, and returns every feature's newest
    version.  Deliveries may come in any order, again, or after a stop half-way: the
    result is the same.  Rows without a readable, non-empty geometry are added to the
    folder ``quarantine_out`` instead.
    """
    tables.create(spark, name, tables.FEATURES_DDL)
    typed = stored(Z.with_geometry(delivery), "delivery")
    g = F.col("geometry")
    readable = G.is_nonempty(g) & F.exists(F.flatten(g["parts"]), lambda ring: F.size(ring) > 0)
    rejected = typed.where(~F.coalesce(readable, F.lit(False))).drop("geometry")
    rejected.write.mode("append").parquet(quarantine_out or work_path(spark, "feature_rejects"))
    rows = typed.where(readable).select("layer", "id", "class", "updated_at", F.upper(g["kind"]).alias("kind"), g["parts"].alias("geometry"))
    tables.append_newer(spark, name, rows)
    return tables.newest(spark, name)
