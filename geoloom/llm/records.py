"""Token ids as length-delimited binary records with checksums and an offset index.

A ``.rec`` file is a row of records, each framed as: payload length (uint64),
masked CRC-32 of those eight bytes (uint32), payload, masked CRC-32 of the payload.
The payload holds whether the document has an id, the id (int64), the bytes per
token (2 or 4) and the tokens.  All numbers are little-endian.  The ``.idx`` file
beside it lists where each record starts (uint64), for reads in any order.
A Parquet manifest names the files that count: a task that is run again writes
new ones, and those of the lost attempt stay unnamed.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from geoloom.llm.encoding import encoder
from geoloom.llm.work import slices, text_key
from geoloom.session import ship_package
from geoloom.sources.files import opened, qualified

_FRAME, _HEAD, _CHECK = struct.Struct("<QI"), struct.Struct("<?qB"), struct.Struct("<I")


def masked(data: bytes) -> int:
    """CRC-32, rotated and shifted so that a checksum of data that holds checksums stays telling."""
    crc = zlib.crc32(data)
    return ((crc >> 15 | crc << 17) + 0xA282EAD8) & 0xFFFFFFFF


def framed(key: int | None, ids: bytes, width: int) -> bytes:
    """One record; ``ids`` are uint32 values, stored in ``width`` bytes each."""
    tokens = np.frombuffer(ids, "<u4").astype("<u2").tobytes() if width == 2 else ids
    payload = _HEAD.pack(key is not None, key or 0, width) + tokens
    size = struct.pack("<Q", len(payload))
    return size + _CHECK.pack(masked(size)) + payload + _CHECK.pack(masked(payload))


def next_record(stream) -> tuple[int | None, bytes] | None:
    """Read one record: (id, uint32 token ids), or None at the end; a damaged record raises ValueError."""
    if not (head := stream.read(_FRAME.size)):
        return None
    if len(head) < _FRAME.size or masked(head[:8]) != (frame := _FRAME.unpack(head))[1]:
        raise ValueError("record length is damaged")
    payload, check = stream.read(frame[0]), stream.read(_CHECK.size)
    if len(check) < _CHECK.size or masked(payload) != _CHECK.unpack(check)[0]:
        raise ValueError("record is damaged")
    known, key, width = _HEAD.unpack_from(payload)
    tokens = payload[_HEAD.size :]
    return key if known else None, np.frombuffer(tokens, "<u2").astype("<u4").tobytes() if width == 2 else tokens


def write(docs: DataFrame, path: str, tokenizer_path: str, end_id: int, spaces: str | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Tokenize ``docs`` and write them under ``path`` in ascending id order (null first, equal ids by text).

    Null texts count as empty; every document ends with ``end_id``.  Returns the
    manifest: part (order of the files), file, n_records, n_tokens.
    """
    spark = docs.sparkSession
    ship_package(spark)
    folder = qualified(spark, path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec, end, part = encoder(tokenizer_path, spaces), end_id.to_bytes(4, "little"), TaskContext.get().partitionId()
        width = 2 if max(codec.tokenizer.get_vocab_size(), end_id + 1) <= 1 << 16 else 4
        system, at = opened(folder)
        system.create_dir(at)
        name, places, position, tokens = f"part-{part:06}-{uuid.uuid4().hex}", [], 0, 0
        with system.open_output_stream(f"{at}/{name}.rec") as out:
            for whole in batches:
                for b in slices(whole, "text"):
                    for key, text in zip(b.column("id").to_pylist(), b.column("text"), strict=True):
                        ids = codec.encode(text.as_py() or "") + end
                        record = framed(key, ids, width)
                        out.write(record)
                        places.append(position)
                        position, tokens = position + len(record), tokens + len(ids) // 4
        with system.open_output_stream(f"{at}/{name}.idx") as out:
            out.write(np.array(places, "<u8").tobytes())
        yield pa.RecordBatch.from_pydict({"part": [part], "file": [f"{name}.rec"], "n_records": [len(places)], "n_tokens": [tokens]})

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"), text_key(F.col(text_col)).alias("text_key"))
    ordered = rows.repartitionByRange("id", "text_key").sortWithinPartitions("id", "text_key").select("id", "text")
    manifest = ordered.mapInArrow(run, "part long, file string, n_records long, n_tokens long").where("n_records > 0")
    manifest.write.parquet(f"{folder}/manifest")
    return spark.read.parquet(f"{folder}/manifest")


def read(spark: SparkSession, path: str) -> DataFrame:
    """Every record under ``path``: id, start (tokens in all records before it), ids (binary, uint32).

    Checksums are verified; tasks stream whole files.
    """
    ship_package(spark)
    folder = qualified(spark, path)
    manifest = spark.read.parquet(f"{folder}/manifest")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row for each file
    files = manifest.select("file", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("start"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("id", pa.int64()), ("start", pa.int64()), ("ids", pa.binary())])
        system, at = opened(folder)
        for b in batches:
            for file, start in zip(*(c.to_pylist() for c in b.columns), strict=True):
                with system.open_input_stream(f"{at}/{file}", buffer_size=1 << 20) as stream:
                    rows, held = [], 0
                    while record := next_record(stream):
                        rows.append((record[0], start, record[1]))
                        start, held = start + len(record[1]) // 4, held + len(record[1])
                        if held > 4 << 20:
                            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), schema.types, strict=True)], schema=schema)
                            rows, held = [], 0
                    if rows:
                        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), schema.types, strict=True)], schema=schema)

    return files.repartition(max(1, manifest.count()), "file").mapInArrow(run, "id long, start long, ids binary")


def fetch(folder: str, file: str, numbers: list[int]) -> list[tuple[int | None, bytes]]:
    """Records of one file by number, in the order asked for, found through its index."""
    system, at = opened(folder)
    with system.open_input_file(f"{at}/{file.removesuffix('.rec')}.idx") as index:
        places = np.frombuffer(index.read(), "<u8")
    with system.open_input_file(f"{at}/{file}") as stream:
        found = []
        for n in numbers:
            stream.seek(int(places[n]))
            found.append(next_record(stream))
        return found
