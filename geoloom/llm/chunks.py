"""Remove passages that repeat across documents, by content-defined chunks.

A gear hash rolls over the last 16 bytes; where it is small at white space, a
chunk ends.  Chunk ends depend on the text round them alone, so an insertion
moves no later end and a passage is cut alike wherever it stands.  A few common
words in a row repeat by chance in any large corpus, so each digest covers a
stretch: a chunk and those after it until they hold enough words.  The first
occurrence of a stretch stays, later ones are removed.  In scripts written without
spaces, such as Chinese, Japanese and Thai, a chunk can end after any character,
and two characters count as a word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geoloom.llm.work import slices
from geoloom.session import ship_package

ROLL = 16
CHUNK_WORDS = 2
MIN_WORDS = 20

_GEAR = np.random.default_rng(16).integers(0, 1 << 16, 256, np.uint16)
_GEAR[0] = 0  # padding between texts leaves no trace
_SPACE = np.isin(np.arange(256), list(b" \t\n\r\x0b\x0c"))
#: Scripts without spaces: Thai, Lao, Tibetan; Burmese; Khmer; kana and ideographs with their compatibility and wide forms.
_SCRIPTS = ((0xE00, 0x1000), (0x1000, 0x1080), (0x1780, 0x1800), (0x3000, 0xA000), (0xF900, 0xFB00), (0xFF00, 0xFFC0), (0x20000, 0x32000))
_UNSPACED = np.zeros(1 << 16, bool)  # by a character's first two bytes, which 64 characters in a row share
for _low, _high in _SCRIPTS:
    for _code in range(_low, _high, 64):
        _UNSPACED[int.from_bytes(chr(_code).encode()[:2], "big")] = True
_LEAD = _UNSPACED.reshape(256, 256).any(axis=1)


def unspaced_ends(data: np.ndarray) -> np.ndarray:
    """Where characters of scripts without spaces end: the places of their last bytes."""
    at = np.flatnonzero(_LEAD[data[:-1]])
    at = at[_UNSPACED[data[at].astype(np.uint16) << 8 | data[at + 1]]]
    return at + np.where(data[at] >= 0xF0, 3, 2)


def chunk_ends(bodies: list[bytes], chunk_words: int = CHUNK_WORDS) -> list[np.ndarray]:
    """Where each text's chunks end, as byte offsets; an empty text has none.

    Chunks hold ``chunk_words`` words on average and end with white space, with
    a character of a script without spaces, or with the text.
    """
    gap = bytes(ROLL)
    data = np.frombuffer(gap + gap.join(bodies), np.uint8)
    rolled, reach = _GEAR[data], 1
    while reach < ROLL:
        rolled[reach:] += rolled[:-reach] << reach
        reach *= 2
    cuts = np.flatnonzero(_SPACE[data] & (rolled < (1 << 16) // chunk_words)) + 1
    others = unspaced_ends(data)
    if len(others):
        cuts = np.union1d(cuts, others[rolled[others] < (1 << 16) // (2 * chunk_words)] + 1)
    sizes = np.array([len(b) for b in bodies], np.int64)
    starts = np.cumsum(sizes + ROLL) - sizes
    first, last = np.searchsorted(cuts, starts, "right"), np.searchsorted(cuts, starts + sizes, "left")
    return [np.append(cuts[i:j] - s, n) if n else cuts[:0] for i, j, s, n in zip(first, last, starts, sizes, strict=True)]


def stretches(body: bytes, ends: np.ndarray, min_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Chunk limits as byte offsets (from 0), and for each chunk the number of the limit that ends its stretch.

    A stretch is the shortest row of chunks with at least ``min_words`` words;
    the last chunks of a text, which have too few words after them, start none.
    """
    data = np.frombuffer(body, np.uint8)
    space = _SPACE[data]
    word_starts = np.flatnonzero(~space & np.append(True, space[:-1])[: len(space)])
    limits = np.append(0, ends)
    halves = 2 * np.searchsorted(word_starts, limits) + np.searchsorted(unspaced_ends(data), limits)
    until = np.searchsorted(halves, halves[:-1] + 2 * min_words)
    return limits, until[until < len(limits)]


def _occurrences(batches: Iterator[pa.RecordBatch], min_words: int) -> Iterator[pa.RecordBatch]:
    """A row per stretch: the number of its first chunk, and its digest.

    The number is inverted (so negative) if an earlier stretch in the same slice
    has that digest.  Only one row per digest and slice still has to be compared
    with other slices, so a passage that is everywhere gathers few rows.
    """
    digest = xxhash.xxh64_intdigest
    for whole in batches:
        for b in slices(whole, "body"):
            bodies = [x or b"" for x in b.column("body").to_pylist()]
            found = [stretches(t, e, min_words) for t, e in zip(bodies, chunk_ends(bodies), strict=True)]
            counts = np.array([len(until) for _, until in found])
            if not counts.sum():
                continue
            spans = ((t, zip(limits.tolist(), limits[until].tolist())) for t, (limits, until) in zip(bodies, found, strict=True))
            digests = np.array([digest(t[i:j].strip()) for t, span in spans for i, j in span], np.uint64).view(np.int64)
            row = np.repeat(np.arange(len(bodies), dtype=np.int32), counts)
            at = (np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)).astype(np.int32)
            no_id, ids = b.column("id").is_null().to_numpy(zero_copy_only=False)[row], b.column("id").fill_null(0).to_numpy()[row]
            order = np.lexsort([at, ids, no_id, digests])
            found = [c[order] for c in (digests, no_id, ids, at)]
            same = [c[1:] == c[:-1] for c in found]
            new = np.append(True, ~np.all(same, axis=0))  # rows that repeat a document add nothing
            digests, no_id, ids, at = (c[new] for c in found)
            at = np.where(np.append(False, same[0])[new], ~at, at)
            yield pa.RecordBatch.from_arrays([pa.array(ids, mask=no_id), pa.array(at), pa.array(digests)], ["id", "at", "digest"])


def _key(id_col: str) -> list[Column]:
    """The id as two columns without nulls, so that grouping and joining by them need one shuffle."""
    return [F.coalesce(F.col(id_col).cast("long"), F.lit(0)).alias("__id"), F.col(id_col).isNull().alias("__no_id")]


def repeated_stretches(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = MIN_WORDS) -> DataFrame:
    """Stretches that repeat an earlier one, by document: __id, __no_id (see ``_key``) and __repeats.

    A repeat is a number: the upper half of the digest, then the first chunk (from 0)
    in 32 bits.  Earlier means a smaller id (null last), then place.  Rows of one id
    count as one document here; digests tell which of their texts has the stretch.
    """
    ship_package(docs.sparkSession)
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("binary").alias("body"))
    found = rows.mapInArrow(lambda b: _occurrences(b, min_words), "id long, at int, digest long")
    # What already counts as repeated needs no company: mixing in its id and place keeps any digest from being a hot key.
    # Doing so again restores the digest.
    mixed = F.when(F.col("at") < 0, F.col("digest").bitwiseXOR(F.xxhash64("id", "at"))).otherwise(F.col("digest"))
    order = Window.partitionBy("digest").orderBy(F.col("id").asc_nulls_last(), "at")
    marked = found.withColumn("digest", mixed).withColumn("place", F.rank().over(order)).where("at < 0 or place > 1")
    first = F.when(F.col("at") < 0, F.bitwise_not("at")).otherwise(F.col("at"))
    repeat = mixed.bitwiseAND(F.lit(-1 << 32)).bitwiseOR(first.cast("long"))
    return marked.groupBy(*_key("id")).agg(F.collect_set(repeat).alias("__repeats"))


def _is_at(repeat: int, body: bytes, limits: np.ndarray, until: np.ndarray) -> bool:
    """Whether ``body`` has the stretch that a number of ``repeated_stretches`` names."""
    at = repeat & 0xFFFFFFFF
    return at < len(until) and xxhash.xxh64_intdigest(body[limits[at] : limits[until[at]]].strip()) >> 32 == repeat >> 32 & 0xFFFFFFFF


def _cleaned(batches: Iterator[pa.RecordBatch], min_words: int) -> Iterator[pa.RecordBatch]:
    """Cut repeated stretches out of ``__body``; adds the number of words removed."""
    for whole in batches:
        for b in slices(whole, "__body"):
            bodies, texts, lost = b.column("__body").to_pylist(), [], []
            ends = chunk_ends([x or b"" for x in bodies])
            for body, cuts, repeats in zip(bodies, ends, b.column("__repeats").to_pylist(), strict=True):
                parts, kept_to, words = [], 0, 0
                if repeats and body:
                    limits, until = stretches(body, cuts, min_words)
                    last = 0
                    for first in sorted(r & 0xFFFFFFFF for r in repeats if _is_at(r, body, limits, until)):  # stretches may overlap
                        i, j = int(limits[max(first, last)]), int(limits[until[first]])
                        parts.append(body[kept_to:i])
                        kept_to, last, words = j, until[first], words + len(body[i:j].split())
                texts.append(None if body is None else b"".join([*parts, body[kept_to:]]))
                lost.append(words)
            names = [n for n in b.schema.names if n not in ("__body", "__repeats")]
            columns = [b.column(n) for n in names] + [pa.array(texts, pa.binary()), pa.array(lost, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, [*names, "__body", "__words"])


def _without_repeats(docs: DataFrame, id_col: str, text_col: str, min_words: int) -> DataFrame:
    """``docs`` with its text as __body, repeats cut out, and the number of words removed as __words."""
    repeats = repeated_stretches(docs, id_col, text_col, min_words)
    same = [mine == F.col(theirs) for mine, theirs in zip(_key(id_col), ("__id", "__no_id"), strict=True)]
    others = [c for c in docs.columns if c != text_col]
    rows = docs.join(repeats, same, "left").select(*others, F.col(text_col).cast("binary").alias("__body"), "__repeats")
    return rows.mapInArrow(lambda b: _cleaned(b, min_words), docs.select(others).schema.add("__body", "binary").add("__words", "long"))


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = MIN_WORDS) -> DataFrame:
    """One row per document: id, text (without passages an earlier document has), n_removed_words.

    A passage of over 50 words (100 characters in scripts without spaces) that an
    earlier document holds loses all but a few words at its ends; removed words are
    counted by white space.  Null and empty texts stay; a text that was all
    repeats becomes empty; rows that repeat an id count as one document: they are
    cleaned alike, and what only they share stays.
    """
    cleaned = _without_repeats(docs.select(id_col, text_col), id_col, text_col, min_words)
    return cleaned.select(F.col(id_col).cast("long").alias("id"), F.col("__body").cast("string").alias("text"), F.col("__words").alias("n_removed_words"))


def drop_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = MIN_WORDS) -> DataFrame:
    """``docs`` with repeated passages cut out of the text; documents that were nothing else go.  Columns as given."""
    cleaned = _without_repeats(docs, id_col, text_col, min_words)
    left = (F.col("__words") == 0) | F.col("__body").cast("string").rlike(r"\S")
    return cleaned.where(left).withColumn(text_col, F.col("__body").cast("string")).select(docs.columns)
