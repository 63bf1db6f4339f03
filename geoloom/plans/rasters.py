"""Raster catalog jobs: listing, footprints, selection by area, tiles and band math."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoloom.functions import geometry as G
from geoloom.operators.spatial_join import shapes_intersecting
from geoloom.session import stored, work_path
from geoloom.sources import geotiff
from geoloom.sources import rasters as R
from geoloom.sources import zones as Z
from geoloom.sources.files import qualified

DEFAULT_FLOOD_PERIODS = (10, 50, 100)


def raster_file_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raster files with file name, return period, band count and shape."""
    c = R.tif_only(R.catalog(spark, data_dir))
    return c.select(
        "path",
        R.file_name().alias("file_name"),
        R.return_period().alias("return_period"),
        F.size("bands").cast("int").alias("band_count"),
        "width",
        "height",
    )


def raster_footprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """The closed ground rectangle of every raster file."""
    c = R.footprint(R.tif_only(R.catalog(spark, data_dir)).select("path", "x0", "y0", "width", "height", "pixel_width", "pixel_height", "srid"))
    return c.select("path", "xmin", "ymin", "xmax", "ymax", "srid")


def _touching_area(spark: SparkSession, data_dir: str, files: DataFrame) -> DataFrame:
    """Raster files whose footprint shares a point with the study area (header only)."""
    heads = files.select("path", "x0", "y0", "width", "height", "pixel_width", "pixel_height")
    geo = R.footprint_geometry(heads)
    area = Z.study_area(Z.zones(spark, data_dir))
    hits = shapes_intersecting(geo, area, keep=[]).select("path")
    return files.join(hits, "path", "left_semi")


def rasters_touching_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paths of raster files whose footprint touches the study area."""
    return _touching_area(spark, data_dir, R.tif_only(R.catalog(spark, data_dir))).select("path")


def _tile_summary(t: DataFrame, zero_is_nodata: bool) -> DataFrame:
    valid = F.filter("pixels", lambda v: v.isNotNull() & (F.col("nodata").isNull() | (v != F.col("nodata"))) & ((v != 0) if zero_is_nodata else F.lit(True)))
    return t.withColumn("_valid", valid).select(
        "*",
        F.size("_valid").cast("bigint").alias("valid_pixels"),
        F.array_max("_valid").alias("max_class"),
    )


def flood_raster_tiles(
    spark: SparkSession, data_dir: str, periods: tuple[int, ...] = DEFAULT_FLOOD_PERIODS, size: int = R.TILE
) -> DataFrame:
    """Tiles of flood rasters for chosen return periods that touch the study area."""
    c = R.tif_only(R.catalog(spark, data_dir))
    c = c.where(F.col("path").startswith("hazard/flood/") | F.col("path").contains("/hazard/flood/"))
    c = c.withColumn("return_period", R.return_period()).where(F.col("return_period").isin(*periods))
    t = _tile_summary(R.tiles(_touching_area(spark, data_dir, c), size=size, keep=("return_period",)), False)
    return t.select(
        "path",
        F.col("tile_x").cast("int"),
        F.col("tile_y").cast("int"),
        F.col("tile_w").cast("int").alias("width"),
        F.col("tile_h").cast("int").alias("height"),
        "xmin",
        "ymin",
        "xmax",
        "ymax",
        "valid_pixels",
        "return_period",
    )


def landslide_raster_tiles(spark: SparkSession, data_dir: str, size: int = R.TILE) -> DataFrame:
    """Tiles of the landslide rasters over the study area, with valid counts and top class."""
    c = R.tif_only(R.catalog(spark, data_dir)).where(F.col("path").contains("/landslide/"))
    t = _tile_summary(R.tiles(_touching_area(spark, data_dir, c), size=size), True)
    return t.select(
        "path",
        F.col("tile_x").cast("int"),
        F.col("tile_y").cast("int"),
        F.col("tile_w").cast("int").alias("width"),
        F.col("tile_h").cast("int").alias("height"),
        "xmin",
        "ymin",
        "xmax",
        "ymax",
        "valid_pixels",
        F.col("max_class").cast("double").alias("max_class"),
    )


def raster_tiles_from_files(spark: SparkSession, data_dir: str, source: str, size: int = R.TILE, unread: str | None = None) -> DataFrame:
    """Tiles of the GeoTIFFs under the folder ``source`` that touch the study area, with the range of their values, per band.

    Files and tiles are chosen by headers; then only chosen tiles are read.  ``.tif``
    files that can't be read are listed, with the reason, in the folder ``unread``.
    """
    heads = stored(geotiff.headers(spark, source), "raster-headers")
    heads.where("error is not null").select("path", "error").write.parquet(unread or work_path(spark, "unread_rasters"))
    boxes = R.tile_boxes(heads.where("error is null"), size).withColumn("geometry", G.box_geometry("xmin", "ymin", "xmax", "ymax"))
    chosen = stored(shapes_intersecting(boxes, Z.study_area(Z.zones(spark, data_dir)), keep=[]).drop("geometry"), "raster-tiles")
    values = geotiff.tile_values(chosen.repartition("path", "tile_x", "tile_y"), size).join(chosen, ["path", "tile_x", "tile_y"]).join(heads.select("path", "nodata"), "path")
    valid = F.filter("pixels", lambda v: ~F.isnan(v) & ~v.eqNullSafe(F.col("nodata")))
    values = G.materialize(values, {"valid": valid})
    total = F.aggregate("valid", F.lit(0.0), lambda a, v: a + v)
    n = F.size("valid")
    root = qualified(spark, source).rstrip("/")
    return values.select(
        F.expr(f"substring(path, {len(root) + 2})").alias("path"), "band", "tile_x", "tile_y", "xmin", "ymin", "xmax", "ymax", n.cast("long").alias("valid_pixels"),
        F.array_min("valid").alias("min_value"), F.array_max("valid").alias("max_value"), F.when(n > 0, total / n).alias("mean_value"),
    )


def band_index(b0: str = "b0", b1: str = "b1", nodata: str = "nodata"):
    """(b1 - b0) / (b1 + b0); null for missing or no-data values or a zero sum."""
    v0, v1, nd = F.col(b0), F.col(b1), F.col(nodata)
    bad = v0.isNull() | v1.isNull() | (nd.isNotNull() & ((v0 == nd) | (v1 == nd))) | ((v0 + v1) == 0)
    return F.when(~bad, (v1 - v0) / (v1 + v0))


def ortho_band_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalized difference of bands 1 and 0 for every orthophoto pixel."""
    c = R.tif_only(R.catalog(spark, data_dir)).where(F.col("path").startswith("imagery/") & (F.size("bands") >= 2))
    t = R.tiles(c, band=0, extra_bands=(1,))
    p = t.select(
        "path", "tile_w", "col0", "row0", "nodata",
        F.posexplode(F.arrays_zip(F.col("pixels").alias("b0"), F.col("pixels1").alias("b1"))).alias("_k", "_v"),
    )
    return p.select(
        "path",
        (F.col("col0") + F.col("_k") % F.col("tile_w")).cast("int").alias("i"),
        (F.col("row0") + F.floor(F.col("_k") / F.col("tile_w"))).cast("int").alias("j"),
        F.col("_v.b0").alias("b0"),
        F.col("_v.b1").alias("b1"),
        "nodata",
    ).select("path", "i", "j", band_index().alias("index"))


# Reference SQL (DuckDB dialect) for the catalog listing and the footprints.
RASTER_FILE_LISTING_SQL = """
SELECT path, file_name,
       CASE WHEN regexp_full_match(split_part(file_name, '_', 2), 'RP[0-9]+')
            THEN CAST(substr(split_part(file_name, '_', 2), 3) AS INTEGER) END AS return_period,
       CAST(len(bands) AS INTEGER) AS band_count, width, height
FROM (SELECT *, regexp_extract(path, '([^/]*)$', 1) AS file_name FROM hazard_rasters WHERE suffix(path, '.tif'))
"""

RASTER_FOOTPRINTS_SQL = """
SELECT path, x0 AS xmin, y0 - height * pixel_height AS ymin, x0 + width * pixel_width AS xmax, y0 AS ymax, srid
FROM hazard_rasters WHERE suffix(path, '.tif')
"""
