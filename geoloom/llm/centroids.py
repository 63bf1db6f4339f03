"""Cluster vectors round centroids, with exact arithmetic and early stopping.

The nearest centroid is found by the threshold algorithm.  Each dimension keeps the
centroids' values sorted.  For one vector, every dimension's list is walked outward
from the vector's own value, nearest value first, and centroids met for the first
time are measured exactly.  A centroid not met yet is at least as far away as the
last step in every dimension; once the sum of these distances exceeds the best
exact one, the search ends.

Components are integers, so sums and means come out alike however rows are dealt.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geoloom.session import ship_package, stored

#: Integer components stay below this size, so that squared distances fit into 64 bits.
LARGEST = 1 << 26
_FAR = np.iinfo(np.int64).max


def nearest(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number and squared distance of each vector's nearest centroid (the smaller number if several are)."""
    n, k = len(vectors), len(centroids)
    order = np.argsort(centroids, axis=0, kind="stable")
    lists = np.take_along_axis(centroids, order, axis=0)
    dims = np.arange(centroids.shape[1])
    distance = np.full((n, k), _FAR)  # measured so far
    active = np.arange(n)
    up = np.stack([np.searchsorted(lists[:, d], vectors[:, d]) for d in dims], axis=1)
    down = up - 1
    for _ in range(k):  # after k steps every list has been walked to its ends
        values = vectors[active]
        below = np.where(down >= 0, values - lists[np.maximum(down, 0), dims], _FAR)
        above = np.where(up < k, lists[np.minimum(up, k - 1), dims] - values, _FAR)
        lower = below <= above
        met = order[np.where(lower, down, up), dims]
        frontier = (np.minimum(below, above) ** 2).sum(axis=1)
        down, up = down - lower, up + ~lower
        new = np.zeros((len(active), k), bool)
        new[np.arange(len(active))[:, None], met] = True
        row, c = np.nonzero(new & (distance[active] == _FAR))
        distance[active[row], c] = ((values[row] - centroids[c]) ** 2).sum(axis=1)
        going = frontier <= distance[active].min(axis=1)
        active, up, down = active[going], up[going], down[going]
        if not len(active):
            break
    best = distance.argmin(axis=1)
    return best, distance[np.arange(n), best]


def _parts(batch: pa.RecordBatch, centroids: np.ndarray, cells: int = 1 << 19) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]]:
    """Ids, vectors and nearest centroids of a batch, in parts of bounded size."""
    step = max(1, cells // (centroids.shape[0] + centroids.shape[1]))
    for i in range(0, batch.num_rows, step):
        b = batch.slice(i, step)
        vectors = b.column("vector").flatten().to_numpy().astype(np.int64).reshape(b.num_rows, -1)
        yield b.column("id"), vectors, *nearest(vectors, centroids)


def _sums(rows: DataFrame, centroids: np.ndarray) -> dict[int, tuple[int, list[int]]]:
    """Number of vectors and component sums by centroid.  Tasks add up their own rows first; k rows come back."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(centroids), centroids.shape[1] + 1), np.int64)
        for b in batches:
            for _, vectors, cluster, _ in _parts(b, centroids):
                np.add.at(total, cluster, np.insert(vectors, 0, 1, axis=1))
        yield pa.RecordBatch.from_pydict({"cluster": np.arange(len(total), dtype=np.int32), "total": total.tolist()})

    each = rows.mapInArrow(run, "cluster int, total array<long>").select("cluster", F.posexplode("total").alias("at", "value"))
    sums = each.groupBy("cluster", "at").agg(F.sum("value").alias("value"))
    found = sums.groupBy("cluster").agg(F.sort_array(F.collect_list(F.struct("at", "value")))["value"].alias("total")).collect()
    return {r["cluster"]: (r["total"][0], r["total"][1:]) for r in found}


def integer_vectors(rows: DataFrame, id_col: str, vector_col: str, dims: int, scale: int) -> DataFrame:
    """id and vector of integers floor(scale * x), for vectors of ``dims`` components, none null or not finite."""
    v = F.col(vector_col)
    usable = F.coalesce((F.size(v) == dims) & F.forall(v, lambda x: F.coalesce(F.abs(x.cast("double") * scale) < LARGEST, F.lit(False))), F.lit(False))
    return rows.where(usable).select(F.col(id_col).cast("long").alias("id"), F.transform(v, lambda x: F.floor(x.cast("double") * scale).cast("int")).alias("vector"))


def clusters(rows: DataFrame, k: int, rounds: int, start_order: Column, dims: int, scale: int = 1024, id_col: str = "vec_id", vector_col: str = "embedding") -> tuple[DataFrame, DataFrame]:
    """Assign every vector to one of ``k`` centroids after ``rounds`` rounds of moving them to their vectors' mean.

    Returns (id, cluster, distance), one row per vector, and (cluster, centroid,
    inertia), one row per centroid.  Components are floor(scale * x), means are
    rounded down, distances squared.  The first centroids are the first vectors
    by ``start_order`` (an expression on ``id``; ties by components); fewer than
    ``k`` vectors give fewer centroids.  A centroid without vectors stays.
    Left out are vectors of another length, with null or non-finite components, or
    with components so large that distances overflow (``LARGEST``).  Repeated rows
    count each; an empty table gives two empty tables.
    """
    spark = rows.sparkSession
    ship_package(spark)
    vectors = stored(integer_vectors(rows, id_col, vector_col, dims, scale), "vectors")
    first = vectors.orderBy(start_order.asc_nulls_last(), "vector").limit(k).collect()
    centroids = np.array([r["vector"] for r in first], np.int64).reshape(-1, dims)
    for _ in range(rounds if len(first) else 0):
        for c, (n, total) in _sums(vectors, centroids).items():
            if n:
                centroids[c] = [t // n for t in total]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for ids, _, cluster, distance in _parts(b, centroids):
                yield pa.RecordBatch.from_arrays([ids, pa.array(cluster, pa.int32()), pa.array(distance)], ["id", "cluster", "distance"])

    assigned = stored(vectors.mapInArrow(run, "id long, cluster int, distance long"), "assigned")
    ends = spark.createDataFrame([(c, v) for c, v in enumerate(centroids.tolist())], "cluster int, centroid array<long>")
    inertia = assigned.groupBy("cluster").agg(F.sum("distance").alias("inertia"))
    return assigned, F.broadcast(ends).join(inertia, "cluster", "left").fillna(0, "inertia")
