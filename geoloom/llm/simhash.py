"""Near-duplicate documents by SimHash fingerprints.

A fingerprint is eight bytes.  Two that differ in at most three bits share at
least five bytes in place, so the inverted index posts each fingerprint under
sets of (position, byte) pairs chosen so that any five shared positions hold a
whole set.  Pairs that meet in a posting list are tallied by shared positional
bytes, kept from the guaranteed minimum on, and verified by their bit distance.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geoloom.operators.components import components
from geoloom.llm.work import text_key
from geoloom.session import ship_package, stored

SEED = 42

# The 14 sets of four positions whose numbers XOR to zero: any three positions lie in exactly one
# set, and the complement of a set is a set.  So whichever three bytes differ, one set matches whole.
POSITION_SETS = [p for p in combinations(range(8), 4) if p[0] ^ p[1] ^ p[2] ^ p[3] == 0]
MAX_BITS = 3

_BITS = (np.arange(256)[:, None] >> np.arange(8)) & 1


def fingerprint(text: bytes | None, words: int = 3) -> int:
    """SimHash of UTF-8 text as a signed 64-bit integer.

    Words are runs without ASCII white space, A-Z lower-cased; shingles of
    ``words`` words count as often as they occur.  A bit is set if over half of
    the shingles' XXH64 values have it.  Shorter texts are one shingle; null,
    empty and blank texts give zero.
    """
    tokens = (text or b"").lower().split()
    if not tokens:
        return 0
    runs = zip(*(tokens[i:] for i in range(words))) if len(tokens) >= words else [tokens]
    digest, n = xxhash.xxh64_intdigest, max(1, len(tokens) - words + 1)
    hashes = np.fromiter((digest(b" ".join(r), SEED) for r in runs), "<u8", n).view(np.uint8).reshape(n, 8)
    ones = np.concatenate([np.bincount(hashes[:, j], minlength=256) @ _BITS for j in range(8)])
    return int(np.packbits(2 * ones > n, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 3) -> DataFrame:
    """One row per document: id, text_key, fingerprint (signed bigint)."""
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            values = [fingerprint(t.as_py(), words) for t in b.column("body")]
            yield pa.RecordBatch.from_arrays([b.column("id"), b.column("text_key"), pa.array(values, pa.int64())], ["id", "text_key", "fingerprint"])

    rows = docs.select(F.col(id_col).cast("long").alias("id"), text_key(F.col(text_col)).alias("text_key"), F.col(text_col).cast("binary").alias("body"))
    return rows.mapInArrow(run, "id long, text_key long, fingerprint long")


def shared_bytes(x: Column, y: Column) -> Column:
    """How many of the eight positional bytes two fingerprints share."""
    same = [F.shiftrightunsigned(x.bitwiseXOR(y), 8 * j).bitwiseAND(F.lit(255)) == 0 for j in range(8)]
    return reduce(lambda a, b: a + b, [s.cast("int") for s in same])


def links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Pairs (a, b), a < b, of distinct values of ``fingerprint`` at most ``max_bits`` (0 to 3) bits apart."""
    if not 0 <= max_bits <= MAX_BITS:
        raise ValueError(f"max_bits must be 0 to {MAX_BITS}")
    masks = [int(np.array([255 if j in p else 0 for j in range(8)], np.uint8).view("<i8")[0]) for p in POSITION_SETS]
    distinct = prints.select("fingerprint").distinct()
    postings = distinct.select(
        F.posexplode(F.array(*[F.col("fingerprint").bitwiseAND(F.lit(m)) for m in masks])).alias("positions", "bytes"), "fingerprint"
    )
    a, b = F.col("x.fingerprint"), F.col("y.fingerprint")
    met = postings.alias("x").join(postings.alias("y"), ["positions", "bytes"]).where(a < b)
    met = met.where(shared_bytes(a, b) >= 8 - max_bits).where(F.bit_count(a.bitwiseXOR(b)) <= max_bits)
    return met.select(a.alias("a"), b.alias("b")).distinct()


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 3, max_bits: int = MAX_BITS) -> DataFrame:
    """One row per document: id, text_key, fingerprint, root, component_id.

    ``component_id`` is the smallest id reachable by links, ``root`` the
    component's smallest fingerprint.  Copies collapse to one fingerprint before
    anything is joined, so a group of copies of any size is one entry.
    Repeated rows and ids stay as rows; a null id never names a component
    unless all its ids are null; an empty table gives an empty result.
    """
    rows = stored(fingerprints(docs, id_col, text_col, words), "fingerprints")
    prints = rows.groupBy("fingerprint").agg(F.min("id").alias("first_id"))
    roots = components(links(rows, max_bits)).withColumnRenamed("node", "fingerprint")
    prints = prints.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    prints = stored(prints, "fingerprint-roots")
    smallest = prints.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = stored(prints.join(smallest, "root").select("fingerprint", "root", "component_id"), "fingerprint-groups")
    return rows.join(named, "fingerprint").select("id", "text_key", "fingerprint", "root", "component_id")


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 3, max_bits: int = MAX_BITS) -> DataFrame:
    """``docs`` with one document of each group, the one with the smallest id; columns as given."""
    groups = near_duplicates(docs, id_col, text_col, words, max_bits)
    kept = groups.where(F.col("id").eqNullSafe(F.col("component_id"))).dropDuplicates(["root"])
    kept = kept.select(F.col("id").alias("__id"), F.col("text_key").alias("__key"))
    same = F.col(id_col).cast("long").eqNullSafe(F.col("__id")) & (text_key(F.col(text_col)) == F.col("__key"))
    rows = docs.join(kept, same, "left_semi")
    return one_of_each(rows, id_col, text_col)


def one_of_each(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Drop rows that repeat both id and text; rows are shuffled whole."""
    keyed = docs.withColumn("__key", text_key(F.col(text_col)))
    return keyed.dropDuplicates([id_col, "__key"]).drop("__key")
