"""Near-duplicate vectors by cosine, through a join on rotated subspaces.

Unit vectors with cosine c lie at squared distance 2 - 2c.  A fixed rotation
spreads that distance evenly over blocks of dimensions, so two linked vectors
are within their share of it in at least one block.  Each block is range-joined
on its own: a vector goes to the cell it lies in and to every cell with a smaller
number within reach, so two cells meet in one place.  What meets in a cell is
compared in the block first and exactly after that.
Pairs are counted where they meet and never written out.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geoloom.operators.components import components
from geoloom.session import ship_package, stored

BLOCK_DIMS = 8
CELL_DIMS = 6  # dimensions of a block whose signs make its cells
CELL_ROWS = 2048  # rows of a cell compared in one task; larger cells are cut into shares
_TILE = 128


@cache
def _rotation(dims: int) -> np.ndarray:
    return np.linalg.qr(np.random.default_rng(dims).normal(size=(dims, dims)))[0]


def _blocks(dims: int) -> list[slice]:
    return [slice(i, min(i + BLOCK_DIMS, dims)) for i in range(0, dims, BLOCK_DIMS)]


def _units(vectors: list[bytes], dims: int) -> np.ndarray:
    """Unit vectors from their stored components, of 4 or 8 bytes each."""
    x = np.frombuffer(b"".join(vectors), f"<f{len(vectors[0]) // dims}").astype(np.float64).reshape(len(vectors), dims)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _budgets(dims: int, least: float) -> np.ndarray:
    """Squared distance that each block may use, in proportion to its dimensions; a little over, for rounding."""
    return np.array([b.stop - b.start for b in _blocks(dims)]) / dims * (2 - 2 * least) * (1 + 1e-6) + 1e-9


def cells(units: np.ndarray, least: float) -> Iterator[tuple[int, np.ndarray, np.ndarray, bool]]:
    """For each block: (block, row numbers, cells, home): the cell a row lies in, then smaller ones within reach."""
    turned, budgets = units @ _rotation(units.shape[1]), _budgets(units.shape[1], least)
    for k, (block, budget) in enumerate(zip(_blocks(units.shape[1]), budgets, strict=True)):
        part = turned[:, block][:, :CELL_DIMS]
        powers = 1 << np.arange(part.shape[1])
        home = (part > 0) @ powers
        for flip in range(1 << part.shape[1]):  # crossing these borders costs the square of each coordinate
            crossed = (flip & powers) > 0
            rows = np.flatnonzero(((part[:, crossed] ** 2).sum(axis=1) <= budget + 1e-8) & (home ^ flip <= home))
            if len(rows):
                yield k, rows, home[rows] ^ flip, flip == 0


def _links(a: np.ndarray, b: np.ndarray, block: int, least: float) -> tuple[np.ndarray, np.ndarray]:
    """Linked rows (of a, of b) whose first block within budget is ``block``, so that each pair counts once."""
    dims, rotation = a.shape[1], _rotation(a.shape[1])
    budgets, parts = _budgets(dims, least), _blocks(dims)
    ta, tb = a @ rotation, b @ rotation
    x, y = ta[:, parts[block]], tb[:, parts[block]]
    near = (x * x).sum(1)[:, None] + (y * y).sum(1)[None] - 2 * x @ y.T <= budgets[block] + 1e-9
    rows, columns = np.flatnonzero(near.any(1)), np.flatnonzero(near.any(0))
    if not len(rows):
        return rows, rows
    i, j = np.nonzero(near[np.ix_(rows, columns)] & (a[rows] @ b[columns].T >= least))
    i, j = rows[i], columns[j]
    first = np.ones(len(i), bool)
    for k in range(block + 1):
        gap = np.square(_rounded(ta[i, parts[k]]) - _rounded(tb[j, parts[k]])).sum(axis=1) <= budgets[k]
        first &= gap if k == block else ~gap
    return i[first], j[first]


def _rounded(x: np.ndarray) -> np.ndarray:
    """Coordinates as every task gets them, whatever the order in which its products were summed."""
    return np.round(x * 2**34) / 2**34


def _joined(label: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """Merge the groups of linked rows; a row's label is the smallest row of its group."""
    while (label[i] != label[j]).any():
        np.minimum.at(label, np.maximum(label[i], label[j]), np.minimum(label[i], label[j]))
        while (label != label[label]).any():
            label = label[label]
    return label


def _compare(table: pa.Table, least: float) -> pa.Table:
    """Links within one cell, or one square of a large one: how many each row has, and edges that keep them connected.

    Pairs without a home row are left to the cells where one of them is at home.
    """
    node, copies, home, low = (table[c].to_numpy() for c in ("node", "copies", "home", "low"))
    units, block = _units(table["vector"].to_pylist(), table["dims"][0].as_py()), table["block"][0].as_py()
    if table["across"][0] == table["down"][0]:
        meetings = [(home, home), (home, ~home)]
    else:
        meetings = [(home & low, ~low), (~home & low, home & ~low)]
    links, label = np.zeros(len(node), np.int64), np.arange(len(node))
    for mine, other in meetings:
        a, b = np.flatnonzero(mine), np.flatnonzero(other)
        those = units[b]
        for at in range(0, len(a) if len(b) else 0, _TILE):
            seen = at if mine is other else 0  # within one set, each pair once
            i, j = _links(units[a[at : at + _TILE]], those[seen:], block, least)
            i, j = a[i + at], b[j + seen]
            if mine is other:
                i, j = i[i < j], j[i < j]
            np.add.at(links, i, copies[j])
            np.add.at(links, j, copies[i])
            label = _joined(label, i, j)
    told = np.flatnonzero((links > 0) | (label != np.arange(len(node))))
    return pa.table({"a": node[told], "b": node[label[told]], "links": links[told]})


def near_duplicates(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label", least: float = 0.98) -> DataFrame:
    """One row per vector: id, n_links, component_id.

    Vectors link if their labels are equal and not null and their cosine is at
    least ``least``.  ``n_links`` counts the other vectors linked directly,
    ``component_id`` is the smallest id reachable.  Null, empty and zero vectors
    and those with a null or non-finite component link with nothing, nor do
    vectors of different length.  Equal vectors are compared once, whatever
    their number; a row delivered twice is one vector.
    """
    ship_package(vectors.sparkSession)
    v = F.col(vector_col).cast("array<double>")
    odd = F.exists(v, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = F.col(label_col).isNotNull() & F.coalesce(~odd & F.exists(v, lambda x: x != 0), F.lit(False))
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).alias("label"), v.alias("v"), usable.alias("usable"))
    rows = rows.withColumn("node", F.when(F.col("usable"), F.xxhash64("label", "v")))
    classes = rows.where("usable").dropDuplicates(["id", "node"]).groupBy("node").agg(
        F.count("*").alias("copies"), F.min("id").alias("first_id"), F.first("label").alias("label"), F.first("v").alias("v")
    )
    classes = stored(classes, "vector-classes")
    component = "<f4" if vectors.schema[vector_col].dataType.elementType.typeName() == "float" else "<f8"  # as given

    def deal(batches: Iterator[pa.RecordBatch], whole: bool) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("v")
            sizes = lists.value_lengths().to_numpy()
            for n in np.unique(sizes):
                part = batch.filter(pa.array(sizes == n))
                raw = part.column("v").flatten().to_numpy().reshape(-1, n)
                bodies = pa.array([r.tobytes() for r in raw.astype(component)], pa.binary())
                for block, at, cell, home in cells(raw / np.linalg.norm(raw, axis=1, keepdims=True), least):
                    take = pa.array(at)
                    columns = {"group": part.column("group").take(take), "dims": pa.array(np.full(len(at), n, np.int32)), "block": pa.array(np.full(len(at), block, np.int32)),
                               "cell": pa.array(cell.astype(np.int32)), "home": pa.array(np.full(len(at), home))}
                    if whole:
                        columns |= {"node": part.column("node").take(take), "copies": part.column("copies").take(take), "vector": bodies.take(take)}
                    yield pa.RecordBatch.from_pydict(columns)

    keys = "group long, dims int, block int, cell int, home boolean"
    source = classes.select(F.xxhash64("label").alias("group"), "node", "copies", "v")
    cell = ["group", "dims", "block", "cell"]
    counts = source.mapInArrow(lambda b: deal(b, False), keys).groupBy(*cell).count()
    large = stored(counts.where(F.col("count") > CELL_ROWS).select(*cell, F.ceil(F.col("count") / CELL_ROWS).cast("int").alias("cuts")), "large-cells")
    dealt = source.mapInArrow(lambda b: deal(b, True), f"{keys}, node long, copies long, vector binary").join(large, cell, "left")
    # Rows of a large cell are dealt into numbered shares, and each two shares meet in one task.
    cuts = F.coalesce("cuts", F.lit(1))
    dealt = dealt.select("*", F.pmod(F.xxhash64("node"), cuts).cast("int").alias("share"), F.explode(F.sequence(F.lit(0), cuts - 1)).alias("each"))
    dealt = dealt.select(*cell, F.least("share", "each").alias("across"), F.greatest("share", "each").alias("down"), (F.col("share") <= F.col("each")).alias("low"), "home", "node", "copies", "vector")
    found = dealt.groupBy(*cell, "across", "down").applyInArrow(
        lambda t: _compare(t, least), "a long, b long, links long"
    )
    found = stored(found.groupBy("a", "b").agg(F.sum("links").alias("links")), "vector-links")

    roots = components(found.select("a", "b"))
    links = found.groupBy("a").agg(F.sum("links").alias("links")).withColumnRenamed("a", "node")
    named = classes.select("node", "copies", "first_id").join(links, "node", "left").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    named = stored(named, "vector-roots")
    smallest = named.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = named.join(smallest, "root").select("node", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "component_id")
    return rows.select("id", "node").join(stored(named, "vector-groups"), "node", "left").select(
        "id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "id").alias("component_id")
    )
