"""Convex hulls per group, in three shrinking rounds.

1. ``mapInPandas``: each task keeps, per group key, the hull of the points it
   has seen so far; only hull vertices leave the task (map-side combine).
2. ``groupBy(key, bucket).applyInPandas``: partial hulls of a key are merged
   within one of ``buckets`` salt buckets, so a key holding a third of all rows
   is still spread over many tasks.
3. ``groupBy(key).applyInPandas``: the bucket hulls of a key are merged.

Each round's output per key is bounded by the hull size times the number of
inputs of the next round, never by the number of points.  Hulls use Andrew's
monotone chain on exact doubles.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geoloom.session import ship_package


def _outer(pts: np.ndarray) -> np.ndarray:
    """Points that are not clearly inside the quadrilateral of the outermost ones, in the order given."""
    x, y = pts.T
    corners = pts[[x.argmin(), y.argmin(), x.argmax(), y.argmax()]]
    margin = 1e-9 * (np.ptp(x) + np.ptp(y)) ** 2  # far above rounding, so no vertex is lost
    inside = np.ones(len(pts), bool)
    for a, b in zip(corners, np.roll(corners, -1, axis=0)):
        if (a != b).any():
            inside &= (b[0] - a[0]) * (y - a[1]) - (x - a[0]) * (b[1] - a[1]) > margin
    return pts[~inside]


def hull_vertices(xy: np.ndarray) -> np.ndarray:
    """Hull of 2-D points, counter-clockwise from the lowest (then leftmost) vertex.

    No collinear vertices and no repeated first vertex; one distinct point gives
    one vertex and collinear points give their two ends.
    """
    if len(xy) == 0:
        return xy.reshape(0, 2)
    pts = np.unique(xy + 0.0, axis=0)
    if len(pts) <= 2:
        h = pts
    else:
        def half(seq):
            out: list = []
            for p in seq:
                while len(out) >= 2:
                    o, a = out[-2], out[-1]
                    if (a[0] - o[0]) * (p[1] - o[1]) - (a[1] - o[1]) * (p[0] - o[0]) <= 0:
                        out.pop()
                    else:
                        break
                out.append(p)
            return out

        lst = [tuple(p) for p in _outer(pts)]
        lower = half(lst)
        upper = half(reversed(lst))
        h = np.array(lower[:-1] + upper[:-1])
    start = np.lexsort((h[:, 0], h[:, 1]))[0]
    return np.roll(h, -start, axis=0)


def _partial(key: str, x: str, y: str):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        import pyspark

        hulls: dict = {}
        for pdf in batches:
            for k, g in pdf.groupby(key, sort=False, dropna=False):
                pts = g[[x, y]].to_numpy(dtype="float64")
                prev = hulls.get(k)
                if prev is not None:
                    pts = np.vstack([prev, pts])
                hulls[k] = hull_vertices(pts)
        bucket = pyspark.TaskContext.get().partitionId() if pyspark.TaskContext.get() else 0
        rows = [(k, bucket, float(px), float(py)) for k, h in hulls.items() for px, py in h]
        if rows:
            yield pd.DataFrame(rows, columns=[key, "_bucket", x, y])

    return run


def _merge(key: str, x: str, y: str):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        h = hull_vertices(pdf[[x, y]].to_numpy(dtype="float64"))
        return pd.DataFrame({key: [pdf[key].iloc[0]] * len(h), x: h[:, 0], y: h[:, 1]})

    return run


def _final(key: str, x: str, y: str):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        h = hull_vertices(pdf[[x, y]].to_numpy(dtype="float64"))
        return pd.DataFrame({key: [pdf[key].iloc[0]], "hull": [[{"x": float(a), "y": float(b)} for a, b in h]]})

    return run


def convex_hulls(points: DataFrame, key: str, x: str = "x", y: str = "y", buckets: int = 64) -> DataFrame:
    """One row per key: ``hull`` array<struct<x, y>> of its points' convex hull."""
    ship_package(points.sparkSession)
    key_type = points.schema[key].dataType.simpleString()
    pts = points.select(key, F.col(x).cast("double").alias(x), F.col(y).cast("double").alias(y))
    partial_schema = f"{key} {key_type}, _bucket int, {x} double, {y} double"
    part = pts.mapInPandas(_partial(key, x, y), partial_schema)
    part = part.withColumn("_bucket", F.pmod(F.col("_bucket"), F.lit(buckets)))
    merged = part.groupBy(key, "_bucket").applyInPandas(_merge(key, x, y), f"{key} {key_type}, {x} double, {y} double")
    return merged.groupBy(key).applyInPandas(
        _final(key, x, y), f"{key} {key_type}, hull array<struct<x:double,y:double>>"
    )
