"""Best-fit packing of tokenized documents into fixed-length training sequences.

Best-fit decreasing only looks at lengths, and pieces of equal length are
interchangeable.  So the whole corpus is packed by one plan made from the counts
of its piece lengths, of which there are at most ``capacity``; tasks then look up
where each piece goes.  What passes through Spark's driver is bounded by the
sequence length, not by the number of documents.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from geoloom.llm.encoding import encoder
from geoloom.llm.work import slices
from geoloom.session import ship_package, stored

PIECES = "id long, piece int, start long, length long, ids_crc32 long"
RANKED_TOGETHER = 500_000  # pieces of one length numbered in one task, about


def pieces(docs: DataFrame, tokenizer_path: str, end_id: int, spaces: str | None = None, capacity: int = 4096,
           id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Tokenize every document, end it with ``end_id`` and cut it every ``capacity`` tokens.

    A null text counts as empty and gives the end token alone.
    """
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = encoder(tokenizer_path, spaces).encode, end_id.to_bytes(4, "little")
        for whole in batches:
            for batch in slices(whole, "text"):
                rows = []
                for key, text in zip(batch.column("id").to_pylist(), batch.column("text"), strict=True):
                    ids = encode(text.as_py() or "") + end
                    for k, at in enumerate(range(0, len(ids), 4 * capacity)):
                        part = ids[at : at + 4 * capacity]
                        rows.append((key, k, at // 4, len(part) // 4, zlib.crc32(part)))
                columns = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()), strict=True)]
                yield pa.RecordBatch.from_arrays(columns, ["id", "piece", "start", "length", "ids_crc32"])

    return docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).mapInArrow(run, PIECES)


class OpenBins:
    """Bins by remaining capacity, with a segment tree that finds the tightest fit in logarithmic time."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.tree = [False] * (2 * self.leaves)
        self.bins: dict[int, list[tuple[int, int]]] = {}  # remaining capacity -> ranges of bin numbers

    def _mark(self, remaining: int, some: bool) -> None:
        i = remaining + self.leaves
        self.tree[i] = some
        while i > 1:
            i //= 2
            self.tree[i] = self.tree[2 * i] or self.tree[2 * i + 1]

    def add(self, remaining: int, first: int, end: int) -> None:
        if first < end and remaining:
            held = self.bins.setdefault(remaining, [])
            held.append((first, end))
            if len(held) == 1:
                self._mark(remaining, True)

    def take(self, length: int) -> tuple[int, int, int] | None:
        """A range of bins with the least remaining capacity that holds ``length``: (remaining, first, end)."""
        i = length + self.leaves
        while not self.tree[i]:  # climb to the first subtree to the right that has a bin
            while i & 1:
                i //= 2
            if i == 0:
                return None
            i += 1
        while i < self.leaves:
            i = 2 * i if self.tree[2 * i] else 2 * i + 1
        remaining = i - self.leaves
        first, end = self.bins[remaining].pop()
        if not self.bins[remaining]:
            self._mark(remaining, False)
        return remaining, first, end


def best_fit_decreasing(counts: dict[int, int], capacity: int) -> np.ndarray:
    """Pack ``counts[length]`` pieces of each length into bins of ``capacity``.

    Returns runs (length, first rank, first bin, pieces per bin, offset in the
    bin): piece number r of its length, from the run's first rank on, is the
    ``(r - rank) % per``-th of the run's pieces in bin ``first + (r - rank) // per``.
    The outcome equals placing pieces one at a time, longest first, each into
    the fullest bin that still holds it.
    """
    runs, bins, used = [], OpenBins(capacity), 0
    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            remaining, first, end = bins.take(length) or (capacity, used, used + left)
            fresh = first == used
            per = min(remaining // length, left)
            full = min(end - first, left // per)  # once it has one piece, a bin stays the tightest until it is full
            runs.append((length, rank, first, per, capacity - remaining))
            bins.add(remaining - per * length, first, first + full)
            if fresh:
                used += full
            else:
                bins.add(remaining, first + full, end)
            rank, left = rank + per * full, left - per * full
    return np.array(runs, np.int64).reshape(-1, 5)


def pack(parts: DataFrame, capacity: int = 4096) -> DataFrame:
    """Add sequence_id and offset to ``parts`` (columns of ``pieces``; lengths 1 to ``capacity``).

    Repeated rows are packed as often as they occur; an empty table stays empty.
    """
    parts = stored(parts, "pieces")
    counts = {r["length"]: r["count"] for r in parts.groupBy("length").count().collect()}  # at most ``capacity`` rows
    groups = 16 + sum(counts.values()) // RANKED_TOGETHER
    plan = best_fit_decreasing(counts, capacity)

    # Number the pieces of each length: within salted groups, so that a length most pieces have is many tasks.
    order = ["id", "piece", "start", "ids_crc32"]
    salted = parts.withColumn("salt", F.pmod(F.xxhash64(*order), F.lit(groups)))
    before = Window.partitionBy("length").orderBy("salt").rowsBetween(Window.unboundedPreceding, -1)
    firsts = salted.groupBy("length", "salt").count().select("length", "salt", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("first"))
    number = F.row_number().over(Window.partitionBy("length", "salt").orderBy(*order)) - 1
    ranked = salted.withColumn("number", number).join(firsts, ["length", "salt"])
    ranked = ranked.select("id", "piece", "start", "length", "ids_crc32", (F.col("first") + F.col("number")).alias("rank"))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs = plan[np.lexsort((plan[:, 1], plan[:, 0]))]
        keys = runs[:, 0] << 44 | runs[:, 1]
        for b in batches:
            length, rank = (b.column(c).to_numpy() for c in ("length", "rank"))
            run = runs[np.searchsorted(keys, length << 44 | rank, side="right") - 1]
            at = rank - run[:, 1]
            places = [run[:, 2] + at // run[:, 3], run[:, 4] + at % run[:, 3] * length]
            yield pa.RecordBatch.from_arrays(b.columns[:5] + [pa.array(p, pa.int64()) for p in places], [*b.schema.names[:5], "sequence_id", "offset"])

    return ranked.mapInArrow(place, f"{PIECES}, sequence_id long, offset long")
