"""Storage layouts for point tables and reads that skip files.

A clustered copy orders rows along a Hilbert curve over the points' bounds,
range-partitions on the curve position so each file holds a compact patch of
space, and records each file's point bounds in a small table beside the data.
A window query reads that table first and opens only the files whose bounds
meet the window; the exact filter then runs on those rows alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoloom.functions import grids
from geoloom.sources import geoparquet

BOUNDS_DIR = "_file_bounds"


def hilbert_order(df: DataFrame, x: str = "longitude", y: str = "latitude", order: int = 10) -> DataFrame:
    """Add ``hilbert``: the point's position on a Hilbert curve over the data's bounds.

    The bounds come from one aggregate (four numbers); each point is quantized
    to a 2**order x 2**order grid over them.
    """
    b = df.agg(F.min(x).alias("x0"), F.max(x).alias("x1"), F.min(y).alias("y0"), F.max(y).alias("y1")).first()
    n = 1 << order
    if b["x0"] is None:
        return df.withColumn("hilbert", F.lit(0).cast("bigint"))
    wx = (b["x1"] - b["x0"]) or 1.0
    wy = (b["y1"] - b["y0"]) or 1.0
    qx = F.least(F.lit(n - 1), F.floor((F.col(x) - b["x0"]) / wx * n)).cast("int")
    qy = F.least(F.lit(n - 1), F.floor((F.col(y) - b["y0"]) / wy * n)).cast("int")
    return df.withColumn("_hx", qx).withColumn("_hy", qy).withColumn("hilbert", grids.hilbert_index("_hx", "_hy", order)).drop("_hx", "_hy")


def record_file_bounds(spark: SparkSession, root: str, x: str = "longitude", y: str = "latitude") -> str:
    """Write a table of each data file's point bounds, rows and size under ``root``.

    Reads only the point columns of the written files (decoded from WKB) and
    groups them by ``_metadata.file_path``.
    """
    pts = geoparquet.read_points(spark, root, with_file=True)
    bounds = pts.groupBy("file_path", "file_size").agg(
        F.min(x).alias("xmin"), F.min(y).alias("ymin"), F.max(x).alias("xmax"), F.max(y).alias("ymax"), F.count(F.lit(1)).alias("rows")
    )
    out = f"{root}/{BOUNDS_DIR}"
    bounds.write.mode("overwrite").parquet(out)
    return out


def files_meeting_window(spark: SparkSession, root: str, window: tuple[float, float, float, float]) -> DataFrame:
    """Rows of the bounds table whose closed bounds meet a window."""
    xmin, ymin, xmax, ymax = window
    b = spark.read.parquet(f"{root}/{BOUNDS_DIR}")
    return b.where((F.col("xmin") <= xmax) & (F.col("xmax") >= xmin) & (F.col("ymin") <= ymax) & (F.col("ymax") >= ymin))


def read_window(spark: SparkSession, root: str, window: tuple[float, float, float, float]) -> tuple[DataFrame, list[str], int]:
    """Points strictly inside a window, reading only files whose bounds meet it.

    Returns the rows, the files opened and their total size in bytes.
    """
    hit = files_meeting_window(spark, root, window).select("file_path", "file_size").collect()
    files = [r["file_path"] for r in hit]
    size = int(sum(r["file_size"] for r in hit))
    xmin, ymin, xmax, ymax = window
    if not files:
        empty = geoparquet.read_points(spark, root).limit(0)
        return empty, files, size
    pts = geoparquet.read_points(spark, files, base_path=root)
    inside = (F.col("longitude") > xmin) & (F.col("longitude") < xmax) & (F.col("latitude") > ymin) & (F.col("latitude") < ymax)
    return pts.where(inside), files, size
