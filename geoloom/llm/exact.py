"""Find documents with the same text by exchanging compressed fingerprints.

1. Every task writes its texts as one block to the shared folder.
2. Each block sends its sorted fingerprints, Golomb-coded, to the owners of their
   ranges.  An owner sees which ones several blocks hold, and answers each block
   with one bit per fingerprint.
3. Only texts whose bit is set, or that repeat within their block, are shuffled and
   compared byte by byte.  Equal ones are joined within a slice of a block first, so
   a text that a third of all documents share sends few rows.

Upper and lower case of A to Z count as equal.
"""

from __future__ import annotations

import hashlib
import uuid
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geoloom.llm.work import slices
from geoloom.session import ship_package, stored, work_path
from geoloom.sources.files import opened, qualified

#: Fingerprints that one owner compares at once, on average.
KEYS_PER_OWNER = 8_000_000
#: Size of the fingerprints' range for each document; one unique text in about this many is compared for nothing.
ROOM = 128

_ROWS = pa.schema([("slice", pa.int64()), ("ids", pa.list_(pa.int64())), ("digest", pa.binary()), ("text", pa.binary())])


def remainder_bits(room: int, n: int) -> int:
    """Bits of a Golomb remainder for ``n`` sorted numbers below ``room``; the best divisor is 0.69 of the mean gap."""
    return max(0, int(0.69 * room / n).bit_length() - 1)


def golomb_coded(numbers: np.ndarray, room: int) -> tuple[bytes, bytes]:
    """Code sorted numbers below ``room`` by their gaps: quotients in unary and remainders in binary, as two bit rows."""
    gaps, bits = np.diff(numbers, prepend=0), remainder_bits(room, len(numbers))
    ends = np.cumsum((gaps >> bits) + 1)
    unary = np.zeros(ends[-1], np.uint8)
    unary[ends - 1] = 1
    return np.packbits(unary).tobytes(), np.packbits((gaps[:, None] >> np.arange(bits) & 1).astype(np.uint8)).tobytes()


def golomb_decoded(quotients: bytes, remainders: bytes, room: int, n: int) -> np.ndarray:
    bits = remainder_bits(room, n)
    ends = np.flatnonzero(np.unpackbits(np.frombuffer(quotients, np.uint8)))
    low = np.unpackbits(np.frombuffer(remainders, np.uint8), count=n * bits).reshape(n, bits)
    return np.cumsum((np.diff(ends, prepend=-1) - 1 << bits) + low @ (1 << np.arange(bits)))


def _blocks(docs: DataFrame, folder: str) -> DataFrame:
    """Write each task's ids, lower-cased texts and 64-bit fingerprints as a file; returns block, file, n."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, at = opened(folder)
        system.create_dir(at)
        schema = pa.schema([("id", pa.int64()), ("text", pa.binary()), ("fingerprint", pa.uint64())])
        name, n = f"{uuid.uuid4().hex}.parquet", 0
        with system.open_output_stream(f"{at}/{name}") as out, pq.ParquetWriter(out, schema, use_dictionary=False) as writer:
            for whole in batches:
                for b in slices(whole, "text", 16 << 20):
                    texts = [t.as_py().lower() for t in b.column("text")]
                    prints = pa.array([xxhash.xxh64_intdigest(t) for t in texts], pa.uint64())
                    writer.write_batch(pa.RecordBatch.from_arrays([b.column("id"), pa.array(texts, pa.binary()), prints], schema=schema))
                    n += len(texts)
        yield pa.RecordBatch.from_pydict({"block": [TaskContext.get().partitionId()], "file": [name], "n": [n]})

    return stored(docs.mapInArrow(run, "block long, file string, n long").where("n > 0"), "blocks")


def _keys(file: pq.ParquetFile, room: int) -> np.ndarray:
    return (file.read(columns=["fingerprint"]).column(0).to_numpy() % np.uint64(room)).astype(np.int64)


def _answers(blocks: DataFrame, folder: str, n_blocks: int, room: int, owners: int) -> DataFrame:
    """For each block, its owners' answers in the order of their ranges: how many fingerprints, and a bit for each."""
    width = -(-room // owners)

    def sent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, at = opened(folder)
        for b in batches:
            for block, name in zip(b.column("block").to_pylist(), b.column("file").to_pylist(), strict=True):
                keys = np.unique(_keys(pq.ParquetFile(system.open_input_file(f"{at}/{name}")), room))
                parts = np.split(keys, np.flatnonzero(np.diff(keys // width)) + 1)
                rows = [(block, int(p[0] // width), len(p), *golomb_coded(p % width, width)) for p in parts]
                yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*rows, strict=True))), ["block", "owner", "n", "quotients", "remainders"])

    def compared(messages: pa.Table) -> pa.Table:
        coded = zip(*(messages.column(c).to_pylist() for c in ("quotients", "remainders", "n")), strict=True)
        keys = [golomb_decoded(q, r, width, n) for q, r, n in coded]
        every = np.sort(np.concatenate(keys))
        shared = np.unique(every[1:][every[1:] == every[:-1]])
        bits = [np.packbits(np.isin(k, shared, assume_unique=True)).tobytes() for k in keys]
        return messages.select(["block", "owner", "n"]).append_column("bits", pa.array(bits, pa.binary()))

    # Messages are small, so their number of tasks is set here and not by their size.
    messages = blocks.repartition(n_blocks, "block").mapInArrow(sent, "block long, owner long, n long, quotients binary, remainders binary")
    answers = messages.repartition(owners, "owner").groupBy("owner").applyInArrow(compared, "block long, owner long, n long, bits binary")
    return answers.repartition(n_blocks, "block").groupBy("block").agg(F.sort_array(F.collect_list(F.struct("owner", "n", "bits"))).alias("answers"))


def _sorted_out(blocks: DataFrame, folder: str, room: int) -> DataFrame:
    """A row per text and slice: ids that have it (largest first, null last), digest, and the text itself where it may repeat."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, at = opened(folder)
        number = TaskContext.get().partitionId() << 32
        for b in batches:
            for name, answers in zip(b.column("file").to_pylist(), b.column("answers").to_pylist(), strict=True):
                file = pq.ParquetFile(system.open_input_file(f"{at}/{name}"))
                keys, counts = np.unique(_keys(file, room), return_counts=True)
                bits = [np.unpackbits(np.frombuffer(a["bits"], np.uint8), count=a["n"]) for a in answers]
                suspect = (np.concatenate(bits) == 1) | (counts > 1)
                for group in range(file.num_row_groups):
                    part = file.read_row_group(group)
                    key = (part.column("fingerprint").to_numpy() % np.uint64(room)).astype(np.int64)
                    ids, single = defaultdict(list), []
                    for i, text, again in zip(part.column("id").to_pylist(), part.column("text"), suspect[np.searchsorted(keys, key)], strict=True):
                        if again:
                            ids[text.as_py()].append(i)
                        else:
                            single.append((number, [i], hashlib.sha256(text.as_buffer()).digest(), None))
                    held = [(number, sorted(i, key=lambda v: (v is not None, v), reverse=True), hashlib.sha256(t).digest(), t) for t, i in ids.items()]
                    number += 1
                    columns = zip(*single, *held, strict=True)
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, _ROWS.types, strict=True)], schema=_ROWS)

    return blocks.mapInArrow(run, "slice long, ids array<long>, digest binary, text binary")


def duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id, keep_id, group_size, kept, digest (SHA-256 of the lower-cased text).

    Of documents with equal text the one with the largest id stays, and keep_id is
    its id.  Null texts count as empty, a null id as smaller than all others.  Of
    rows that repeat id and text exactly one is kept.  An empty table gives no
    rows; columns other than the two named are not read.
    """
    spark = docs.sparkSession
    ship_package(spark)
    folder = qualified(spark, work_path(spark, "llm", "texts"))
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text"))
    blocks = _blocks(rows, folder)
    n_blocks, n = blocks.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    owners = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-n // KEYS_PER_OWNER))
    room = ROOM * max(n, owners)
    answered = _answers(blocks, folder, max(n_blocks, 1), room, owners).join(blocks, "block")
    found = stored(_sorted_out(answered.repartition(max(n_blocks, 1), "block"), folder, room), "found")

    alone = found.where(F.col("text").isNull()).select(F.col("ids")[0].alias("id"), F.col("ids")[0].alias("keep_id"), F.lit(1).cast("long").alias("group_size"), F.lit(True).alias("kept"), "digest")
    suspects = found.where(F.col("text").isNotNull())
    best = F.max(F.struct(F.col("ids")[0].alias("id"), "slice"))
    groups = suspects.groupBy("digest", "text").agg(best.alias("best"), F.sum(F.size("ids")).alias("group_size")).drop("text")
    members = suspects.select("digest", "slice", "ids").join(groups, "digest").select("*", F.posexplode("ids").alias("place", "id"))
    kept = (F.col("slice") == F.col("best.slice")) & (F.col("place") == 0)
    return alone.union(members.select("id", F.col("best.id").alias("keep_id"), "group_size", kept.alias("kept"), "digest"))
