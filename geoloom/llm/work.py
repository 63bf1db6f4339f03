"""Helpers the operators share: row keys and text batches."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F


def text_key(text: Column) -> Column:
    """64-bit content key; with the document id it tells apart rows that repeat an id."""
    return F.xxhash64(F.coalesce(text, F.lit("")), text.isNull())


def slices(batch: pa.RecordBatch, column: str, max_bytes: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Cut an Arrow batch so that each part holds about ``max_bytes`` of one binary or string column.

    One row is never cut, so a part exceeds the bound only by a single long text.
    """
    sizes = pc.binary_length(batch.column(column)).fill_null(0).to_numpy(zero_copy_only=False)
    start = total = 0
    for i, n in enumerate(sizes):
        if total and total + n > max_bytes:
            yield batch.slice(start, i - start)
            start, total = i, 0
        total += int(n)
    if start < len(sizes):
        yield batch.slice(start)
