"""Spatial layouts of the typed sightings and window queries over them.

Each layout is written by Spark tasks; the window count of each layout reads
only what its layout lets it skip to: everything for CSV, the one file for a
single GeoParquet file, the matching ``geohash=`` folders for the geohash
layout (partition pruning from keys derived from the window), and the files
whose recorded bounds meet the window for the S2 and Hilbert layouts.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoloom.functions import geometry as G
from geoloom.functions import grids
from geoloom.operators import layout as L
from geoloom.plans.sightings import WINDOW
from geoloom.session import stored, work_path
from geoloom.sources import csv as csv_io
from geoloom.sources import geoparquet
from geoloom.sources import sightings as S


def typed_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid sightings, one per sighting_id: sighting_id, longitude, latitude, common_name."""
    return S.valid_points(S.raw(spark, data_dir), ["common_name"])


def _as_geometry(df: DataFrame) -> DataFrame:
    return df.withColumn("geometry", G.point("longitude", "latitude")).drop("longitude", "latitude")


def write_geohash_layout(pts: DataFrame, out: str, length: int = 2) -> None:
    keyed = pts.withColumn("geohash", grids.geohash("longitude", "latitude", length))
    geoparquet.write(_as_geometry(keyed), out, partition_by="geohash")
    L.record_file_bounds(pts.sparkSession, out)


def write_s2_layout(pts: DataFrame, out: str, level: int = 2) -> None:
    keyed = pts.withColumn("s2_cell", grids.s2_cell_id("longitude", "latitude", level))
    geoparquet.write(_as_geometry(keyed), out, partition_by="s2_cell")
    L.record_file_bounds(pts.sparkSession, out)


def write_hilbert_layout(pts: DataFrame, out: str, order: int = 10, files: int | None = None) -> None:
    """Hilbert-ordered copy: range partitions on the curve position, sorted within files.

    Without ``files`` there are at least eight, of up to about a million rows each;
    ``pts`` is then read once more to count it.
    """
    spark = pts.sparkSession
    files = files or max(8, -(-pts.count() // 1_000_000))
    ordered = L.hilbert_order(pts, order=order).repartitionByRange(files, "hilbert").sortWithinPartitions("hilbert")
    geoparquet.write(_as_geometry(ordered.drop("hilbert")), out)
    L.record_file_bounds(spark, out)


def geohash_partitioned_copy(spark: SparkSession, data_dir: str, out: str | None = None, length: int = 2) -> DataFrame:
    """Key sightings by geohash, write one GeoParquet folder per key, read the folders back."""
    out = out or work_path(spark, "geohash_layout")
    write_geohash_layout(typed_points(spark, data_dir), out, length)
    back = geoparquet.read_points(spark, out, partition_types={"geohash": "string"})
    return back.select("sighting_id", "longitude", "latitude", "geohash")


def s2_partitioned_copy(spark: SparkSession, data_dir: str, out: str | None = None, level: int = 2) -> DataFrame:
    """Key sightings by S2 cell, write one GeoParquet folder per key, read the folders back."""
    out = out or work_path(spark, "s2_layout")
    write_s2_layout(typed_points(spark, data_dir), out, level)
    back = geoparquet.read_points(spark, out, partition_types={"s2_cell": "bigint"})
    return back.select("sighting_id", "longitude", "latitude", "s2_cell")


def hilbert_clustered_copy(spark: SparkSession, data_dir: str, out: str | None = None, order: int = 10) -> DataFrame:
    """Rewrite the typed sightings in Hilbert order to a new location and read it back."""
    out = out or work_path(spark, "hilbert_layout")
    write_hilbert_layout(stored(typed_points(spark, data_dir), "typed_points"), out, order)
    return geoparquet.read_points(spark, out).select("sighting_id", "longitude", "latitude", "common_name")


def bbox_file_skipping_read(
    spark: SparkSession, table_path: str, window: tuple[float, float, float, float] = WINDOW
) -> DataFrame:
    """Window query on a clustered table, opening only files whose bounds meet the window."""
    rows, _files, _size = L.read_window(spark, table_path, window)
    return rows.select("sighting_id", "longitude", "latitude")


def _geohash_keys(window: tuple[float, float, float, float], length: int) -> list[str]:
    """Geohash keys of every cell whose closed bounds meet a window."""
    keys = [""]
    for _ in range(length):
        nxt = []
        for k in keys:
            for ch in grids.GEOHASH_ALPHABET:
                x0, y0, x1, y1 = grids.geohash_cell_bounds(k + ch)
                if x0 <= window[2] and x1 >= window[0] and y0 <= window[3] and y1 >= window[1]:
                    nxt.append(k + ch)
        keys = nxt
    return keys


def _listing(spark: SparkSession, root: str, glob: str) -> DataFrame:
    return (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", glob)
        .option("recursiveFileLookup", "true")
        .load(root)
        .select("path", "length")
    )


def window_count_by_layout(
    spark: SparkSession,
    data_dir: str,
    window: tuple[float, float, float, float] = WINDOW,
    out: str | None = None,
) -> DataFrame:
    """Write five layouts of the typed sightings and count one window on each.

    Output: layout, num (points strictly inside; equal for every layout),
    files_read and bytes_read of that layout's query.  The seconds each count
    took are written beside the layouts in ``timings``.
    """
    root = out or work_path(spark, "layouts")
    pts = stored(typed_points(spark, data_dir), "typed_points")
    xmin, ymin, xmax, ymax = window
    inside = (F.col("longitude") > xmin) & (F.col("longitude") < xmax) & (F.col("latitude") > ymin) & (F.col("latitude") < ymax)

    csv_path, single, gh, s2, hil = (f"{root}/{n}" for n in ("csv", "geoparquet", "geohash", "s2", "hilbert"))
    csv_io.write_text_table(pts, csv_path)
    geoparquet.write(_as_geometry(pts), single, files=1)
    write_geohash_layout(pts, gh)
    write_s2_layout(pts, s2)
    write_hilbert_layout(pts, hil)

    results = []

    def timed(name, fn):
        t = time.perf_counter()
        num, files, size = fn()
        results.append((name, int(num), int(files), int(size), time.perf_counter() - t))

    def csv_count():
        text = csv_io.read_text_table(spark, csv_path, ["sighting_id", "longitude", "latitude", "common_name"])
        typed = text.select(F.col("longitude").cast("double").alias("longitude"), F.col("latitude").cast("double").alias("latitude"))
        listing = _listing(spark, csv_path, "*.csv").agg(F.count(F.lit(1)), F.sum("length")).first()
        return typed.where(inside).count(), listing[0], listing[1] or 0

    def single_count():
        listing = _listing(spark, single, "*.parquet").agg(F.count(F.lit(1)), F.sum("length")).first()
        return geoparquet.read_points(spark, single).where(inside).count(), listing[0], listing[1] or 0

    def geohash_count():
        keys = _geohash_keys(window, 2)
        back = geoparquet.read_points(spark, gh, partition_types={"geohash": "string"}).where(F.col("geohash").isin(*keys))
        files = _listing(spark, gh, "*.parquet").where(
            F.regexp_extract("path", r"geohash=([^/]+)/", 1).isin(*keys)
        ).agg(F.count(F.lit(1)), F.sum("length")).first()
        return back.where(inside).count(), files[0], files[1] or 0

    def bounded_count(root_path):
        def run():
            rows, files, size = L.read_window(spark, root_path, window)
            return rows.count(), len(files), size

        return run

    timed("csv", csv_count)
    timed("geoparquet", single_count)
    timed("geohash", geohash_count)
    timed("s2", bounded_count(s2))
    timed("hilbert", bounded_count(hil))
    spark.createDataFrame([(r[0], r[4]) for r in results], "layout string, seconds double").write.mode("overwrite").parquet(f"{root}/timings")
    return spark.createDataFrame([r[:4] for r in results], "layout string, num bigint, files_read bigint, bytes_read bigint")


def geoparquet_read_back(spark: SparkSession, single_path: str, partitioned_path: str) -> DataFrame:
    """Read the geohash-partitioned GeoParquet copy back into typed point rows.

    The single-file copy at ``single_path`` holds the same rows without the key.
    """
    back = geoparquet.read_points(spark, partitioned_path, partition_types={"geohash": "string"})
    return back.select("sighting_id", "longitude", "latitude", "common_name", "geohash")


def geoparquet_file_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Every Parquet file under a folder with the ``geo`` footer fields of its primary column."""
    return geoparquet.inventory(spark, folder)
