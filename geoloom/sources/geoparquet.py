"""GeoParquet: write with WKB geometry and a ``geo`` footer; read back; list files.

Writing uses a Python data source (``format("geoparquet")``).  Each Spark task
receives Arrow batches, encodes geometry struct columns to WKB and writes its
own Parquet file(s) with the ``geo`` key in the footer, giving the encoding,
geometry types and bounding box of that file.  Files are written under a
staging folder and moved into place when the job commits, so a lost
executor's retried task leaves no partial file behind.  Paths may be local
or any URI ``pyarrow.fs`` opens (HDFS, S3, GCS).  A ``partition_by``
column splits a task's rows into ``key=value`` folders, which Spark's own
Parquet reader turns back into a column.  Output of a single file is written by
many tasks too, where the file system lets them write at their own place in it.

Beside each geometry a ``<name>_bbox`` column holds its bounds, so that Spark's
Parquet scan skips row groups outside a window.

Reading is Spark's Parquet scan.  Points come from their bounds; only files
without them, and other shapes, have their WKB decoded in Arrow batches.
"""

from __future__ import annotations

import io
import json
import os
import tempfile
import uuid
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import partial
from itertools import accumulate, chain, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.fs as pafs
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.datasource import DataSource, DataSourceArrowWriter, WriterCommitMessage
from pyspark.sql.pandas.types import to_arrow_schema

from geoloom.functions import wkb
from geoloom.session import ship_package
from geoloom.sources.files import opened, qualified

GEO_VERSION = "1.1.0"
FORMAT = "geoparquet"
ROW_GROUP = 100_000  # rows


def _is_geometry(dt: T.DataType) -> bool:
    return isinstance(dt, T.StructType) and {"kind", "parts", "xmin", "ymin", "xmax", "ymax"} <= set(dt.fieldNames())


BOX = ("xmin", "ymin", "xmax", "ymax")


def _box(geometry: str) -> str:
    """Name of the column with a geometry's bounds."""
    return f"{geometry}_bbox"


@dataclass
class _FileStats:
    types: set = field(default_factory=set)
    bbox: list | None = None

    def update(self, col: pa.StructArray) -> None:
        kinds = col.field("kind").drop_null().unique().to_pylist()
        self.types.update(wkb.GEOPARQUET_NAMES[k] for k in kinds if k in wkb.GEOPARQUET_NAMES)
        vals = [col.field(f).drop_null() for f in ("xmin", "ymin", "xmax", "ymax")]
        if len(vals[0]) == 0:
            return
        b = [float(np.min(vals[0])), float(np.min(vals[1])), float(np.max(vals[2])), float(np.max(vals[3]))]
        if self.bbox is None:
            self.bbox = b
        else:
            self.bbox = [min(self.bbox[0], b[0]), min(self.bbox[1], b[1]), max(self.bbox[2], b[2]), max(self.bbox[3], b[3])]


@dataclass
class _Written(WriterCommitMessage):
    files: list  # (temporary path, final relative path)


def filesystem(path: str):
    """(pyarrow filesystem, path within it) for a local path or a URI (hdfs://, s3a://, ...)."""
    return opened(path) if ":" in path else (pafs.LocalFileSystem(), os.path.abspath(path))


def _exists_dir(fs, path: str) -> bool:
    return fs.get_file_info(path).type == pafs.FileType.Directory


#: Name of the file in folders that hold one.
SINGLE_FILE = "data.parquet"

#: What Spark escapes in the names of partition folders, beside control characters.
_ESCAPED = "\"#%'*/:=?\\\x7f{[]^"


def _escape(v) -> str:
    if v is None:
        return "__HIVE_DEFAULT_PARTITION__"
    return "".join(f"%{ord(c):02X}" if c < " " or c in _ESCAPED else c for c in str(v))


class GeoParquetWriter(DataSourceArrowWriter):
    def __init__(self, options: dict, schema: T.StructType):
        self.root = options["path"].rstrip("/")
        self.partition_by = options.get("partition_by") or None
        self.primary = options.get("primary_column")
        self.geometry_columns = [f.name for f in schema.fields if _is_geometry(f.dataType)]
        if not self.geometry_columns:
            raise ValueError("GeoParquet output needs at least one geometry struct column")
        if self.primary is None:
            self.primary = self.geometry_columns[0]
        self.job = options.get("job_id") or uuid.uuid4().hex
        self.file_name = options.get("file_name")
        self.schema = schema

    def _metadata(self, stats: dict[str, _FileStats]) -> bytes:
        cols = {}
        for name, st in stats.items():
            covering = {"bbox": {side: [_box(name), side] for side in BOX}}
            meta = {"encoding": "WKB", "geometry_types": sorted(st.types), "covering": covering}
            if st.bbox is not None:
                meta["bbox"] = st.bbox
            cols[name] = meta
        return json.dumps({"version": GEO_VERSION, "primary_column": self.primary, "columns": cols}).encode()

    def write(self, iterator: Iterator[pa.RecordBatch]) -> _Written:
        fs, root = filesystem(self.root)
        attempt = uuid.uuid4().hex
        tmp_root = f"{root}/_temporary-{self.job}/{attempt}"
        streams: dict = {}
        writers: dict = {}
        stats: dict = {}
        paths: dict = {}
        held: dict = {}
        batches = list(islice(iterator, 1))
        if not batches and self.file_name:  # no rows: a file without rows takes the earlier one's place
            batches = [pa.RecordBatch.from_pylist([], to_arrow_schema(self.schema))]
        for batch in chain(batches, iterator):
            groups = self._split(batch)
            for key, part in groups:
                table = self._encode(part, stats.setdefault(key, {c: _FileStats() for c in self.geometry_columns}))
                if key not in writers:
                    rel = (f"{self.partition_by}={_escape(key)}/" if self.partition_by else "") + (self.file_name or f"part-{attempt}.parquet")
                    tmp = f"{tmp_root}/{rel}"
                    fs.create_dir(tmp.rsplit("/", 1)[0], recursive=True)
                    streams[key] = fs.open_output_stream(tmp)
                    writers[key] = pq.ParquetWriter(streams[key], table.schema)
                    paths[key] = (tmp, rel)
                held.setdefault(key, []).append(table)
                if sum(t.num_rows for t in held[key]) >= ROW_GROUP:
                    writers[key].write_table(pa.concat_tables(held.pop(key)).combine_chunks())
        for key, w in writers.items():
            if key in held:
                w.write_table(pa.concat_tables(held[key]).combine_chunks())
            w.add_key_value_metadata({"geo": self._metadata(stats[key])})
            w.close()
            streams[key].close()
        return _Written(files=list(paths.values()))

    def _split(self, batch: pa.RecordBatch):
        if not self.partition_by:
            yield None, batch
            return
        col = batch.column(self.partition_by)
        rest = batch.drop_columns([self.partition_by])
        for v in col.unique().to_pylist():
            mask = pc.is_null(col) if v is None else pc.equal(col, pa.scalar(v, col.type))
            mask = pc.fill_null(mask, False)
            yield v, rest.filter(mask)

    def _encode(self, batch: pa.RecordBatch, stats: dict[str, _FileStats]) -> pa.Table:
        arrays, names = [], []
        for name, arr in zip(batch.schema.names, batch.columns):
            if name in self.geometry_columns:
                stats[name].update(arr)
                arrays.append(pa.StructArray.from_arrays([pc.struct_field(arr, side) for side in BOX], BOX))
                names.append(_box(name))
                arr = wkb.encode_array(arr)
            arrays.append(arr)
            names.append(name)
        return pa.Table.from_arrays(arrays, names=names)

    def commit(self, messages: list[_Written]) -> None:
        fs, root = filesystem(self.root)
        for m in messages:
            if m is None:
                continue
            for tmp, rel in m.files:
                final = f"{root}/{rel}"
                fs.create_dir(final.rsplit("/", 1)[0], recursive=True)
                fs.move(tmp, final)
        _remove_staging(fs, root, self.job)

    def abort(self, messages: list[_Written]) -> None:
        fs, root = filesystem(self.root)
        _remove_staging(fs, root, self.job)


def _remove_staging(fs, root: str, job: str) -> None:
    """Remove the staging folder this job created."""
    staging = f"{root}/_temporary-{job}"
    if _exists_dir(fs, staging):
        fs.delete_dir(staging)


class GeoParquetDataSource(DataSource):
    """``df.write.format("geoparquet")``: WKB geometry with a ``geo`` footer per file."""

    @classmethod
    def name(cls) -> str:
        return FORMAT

    def writer(self, schema: T.StructType, overwrite: bool) -> GeoParquetWriter:
        return GeoParquetWriter(self.options, schema)


def register(spark: SparkSession) -> None:
    """Make the format known to this session."""
    ship_package(spark)
    spark.createDataFrame([], "id int")  # makes this the thread's active session, where Spark looks formats up
    spark.dataSource.register(GeoParquetDataSource)


def write(
    df: DataFrame,
    path: str,
    *,
    partition_by: str | None = None,
    files: int | None = None,
    mode: str = "overwrite",
) -> None:
    """Write a DataFrame with geometry struct columns as GeoParquet.

    ``files=1`` writes one file, and a rerun replaces it.  All other output needs a new
    or empty folder, as files of an earlier run are not deleted.  ``partition_by`` gathers each
    key's rows and writes ``key=value`` folders; a key with many rows fills several
    tasks and files.  Without either, every task writes its own file.
    """
    spark = df.sparkSession
    register(spark)
    path = qualified(spark, path)
    fs, root = filesystem(path)
    single = files == 1 and not partition_by and mode == "overwrite"
    if mode == "overwrite" and _exists_dir(fs, root):
        if {f.base_name for f in fs.get_file_info(pafs.FileSelector(root))} - ({SINGLE_FILE} if single else set()):
            raise FileExistsError(f"{path} holds other files; they are never deleted, name a new folder")
    if single and isinstance(fs, pafs.LocalFileSystem):
        if _write_joined(df, path):
            return
        df = spark.createDataFrame([], df.schema)
    if partition_by:
        df = df.repartition(files, partition_by) if files else df.hint("rebalance", partition_by)
    elif files:
        df = df.repartition(files)
    w = df.write.format(FORMAT).mode(mode).option("path", path).option("job_id", uuid.uuid4().hex)
    if partition_by:
        w = w.option("partition_by", partition_by)
    if single:
        w = w.option("file_name", SINGLE_FILE)
    w.save()


def _write_joined(df: DataFrame, path: str) -> bool:
    """Write one file from parts that tasks write and then put in their places; False if there are no rows."""
    fs, root = filesystem(path)
    job = uuid.uuid4().hex
    staging = f"{root}/_temporary-{job}"
    try:
        write(df.hint("rebalance"), f"{path}/_temporary-{job}")
        parts = [f for f in fs.get_file_info(pafs.FileSelector(staging, allow_not_found=True)) if f.is_file]
        if not parts:
            return False
        whole = parts[0].path
        if len(parts) > 1:
            whole = f"{staging}/{SINGLE_FILE}"
            _join(df.sparkSession, [(f.path, f.size) for f in parts], whole)
        fs.move(whole, f"{root}/{SINGLE_FILE}")
        return True
    finally:
        _remove_staging(fs, root, job)


def _join(spark: SparkSession, parts: list[tuple[str, int]], target: str) -> None:
    """Make one file of several: a task for each part, and here only the footer."""
    *starts, end = accumulate((size for _, size in parts), initial=len(b"PAR1"))
    places = [(path, start, size) for (path, size), start in zip(parts, starts)]
    with open(target, "wb") as out:
        footers = spark.sparkContext.parallelize(places, len(places)).map(partial(_put_in_place, target)).collect()
        geo = _joined_geo([json.loads(f.metadata[b"geo"]) for f in footers])
        collected: list[pq.FileMetaData] = []
        pq.ParquetWriter(io.BytesIO(), pq.read_schema(parts[0][0]).with_metadata({"geo": json.dumps(geo)}), metadata_collector=collected).close()
        for footer in footers:
            collected[0].append_row_groups(footer)
        rowless = io.BytesIO()
        collected[0].write_metadata_file(rowless)
        out.write(rowless.getvalue()[:4])
        out.seek(end)
        out.write(rowless.getvalue()[4:])


def _put_in_place(target: str, part: tuple[str, int, int]) -> pq.FileMetaData:
    """Write a part's row groups into ``target`` from byte ``start`` on, and return their footer.

    They are first written at the same place of a sparse scratch file, so that the
    footer's positions hold in the target.
    """
    path, start, size = part
    footer: list[pq.FileMetaData] = []
    with pq.ParquetFile(path) as source, tempfile.TemporaryDirectory() as scratch:
        with pa.create_memory_map(f"{scratch}/rows", start + 2 * size + (1 << 20)) as rows:
            writer = pq.ParquetWriter(rows, source.schema_arrow, metadata_collector=footer)
            rows.seek(start)
            for i in range(source.num_row_groups):
                writer.write_table(source.read_row_group(i).combine_chunks())  # as when the part was written, so as long
            writer.add_key_value_metadata({"geo": source.metadata.metadata[b"geo"]})
            writer.close()
            groups = map(footer[0].row_group, range(footer[0].num_row_groups))
            length = sum(g.column(i).total_compressed_size for g in groups for i in range(g.num_columns))
            if length > size:
                raise OSError(f"the rows of {path} take {length} bytes, more than their place of {size}")
            rows.seek(start)
            with open(target, "r+b") as out:
                out.seek(start)
                out.write(rows.read(length))
    return footer[0]


def _joined_geo(parts: list[dict]) -> dict:
    """The ``geo`` footer of a file that holds the rows of several."""
    for name, column in parts[0]["columns"].items():
        columns = [p["columns"][name] for p in parts]
        column["geometry_types"] = sorted({t for c in columns for t in c["geometry_types"]})
        boxes = [c["bbox"] for c in columns if "bbox" in c]
        if boxes:
            xmin, ymin, xmax, ymax = zip(*boxes)
            column["bbox"] = [min(xmin), min(ymin), max(xmax), max(ymax)]
    return parts[0]


@F.pandas_udf(T.StructType([T.StructField("x", T.DoubleType()), T.StructField("y", T.DoubleType())]))
def _wkb_point_xy(b):
    import pandas as pd

    xs, ys = wkb.decode_points(b.to_numpy())
    return pd.DataFrame({"x": xs, "y": ys})


def point_xy(col: str | Column) -> Column:
    """struct<x, y> decoded from a WKB point column (Arrow-batched)."""
    return _wkb_point_xy(F.col(col) if isinstance(col, str) else col)


def read_points(
    spark: SparkSession,
    path,
    geometry: str = "geometry",
    *,
    with_file: bool = False,
    base_path: str | None = None,
    partition_types: dict[str, str] | None = None,
) -> DataFrame:
    """Read GeoParquet point files (plain or ``key=value`` partitioned).

    ``path`` is a folder or a list of files.  The WKB column is replaced by
    ``longitude`` and ``latitude``; partition folders come back as columns
    through Spark's partition discovery, typed as ``partition_types`` says
    (text by default, so keys such as geohashes never turn into numbers).
    ``with_file`` adds ``file_path`` and ``file_size`` from the scan's metadata.
    """
    ship_package(spark)
    paths = [path] if isinstance(path, str) else list(path)
    reader = spark.read
    if base_path:
        reader = reader.option("basePath", base_path)
    probe = reader.parquet(*paths)
    in_files = _file_columns(probe)
    if partition_types is not None or any(f.name not in in_files for f in probe.schema.fields):
        fields = []
        for f in probe.schema.fields:
            t = (partition_types or {}).get(f.name)
            if t is None and f.name not in in_files:
                t = "string"
            fields.append(f"`{f.name}` {t or f.dataType.simpleString()}")
        probe = reader.schema(", ".join(fields)).parquet(*paths)
    df = probe
    extra = [F.col("_metadata.file_path").alias("file_path"), F.col("_metadata.file_size").alias("file_size")] if with_file else []
    cols = [c for c in df.columns if c not in (geometry, _box(geometry))]
    if _has_box(df, geometry):
        box = F.col(_box(geometry))
        return df.select(*cols, *extra, box["xmin"].alias("longitude"), box["ymin"].alias("latitude"))
    xy = point_xy(geometry)
    return df.select(*cols, *extra, xy.alias("_xy")).select(
        *cols, *(["file_path", "file_size"] if with_file else []), F.col("_xy.x").alias("longitude"), F.col("_xy.y").alias("latitude")
    )


def _has_box(df: DataFrame, geometry: str) -> bool:
    """Whether a table has the exact bounds that this writer adds."""
    box = dict(df.dtypes).get(_box(geometry))
    return box == f"struct<{','.join(f'{side}:double' for side in BOX)}>"


def _file_columns(df: DataFrame) -> set[str]:
    """Columns stored in the files themselves (not partition folders)."""
    files = df.inputFiles()[:1]
    if not files:
        return set(df.columns)
    try:
        fs, inner = filesystem(files[0])
        with fs.open_input_file(inner) as f:
            return set(pq.read_schema(f).names)
    except OSError:
        return set(df.columns)


_GEOMETRY_ARROW = pa.struct(
    [
        ("kind", pa.string()),
        ("parts", pa.list_(pa.list_(pa.list_(pa.struct([("x", pa.float64()), ("y", pa.float64())]))))),
        ("xmin", pa.float64()),
        ("ymin", pa.float64()),
        ("xmax", pa.float64()),
        ("ymax", pa.float64()),
    ]
)
_GEOMETRY_DDL = (
    "struct<kind:string,parts:array<array<array<struct<x:double,y:double>>>>,"
    "xmin:double,ymin:double,xmax:double,ymax:double>"
)


def _decode_geometries(column: str):
    def run(batches):
        for b in batches:
            out = []
            for data in b.column(column).to_pylist():
                if data is None:
                    out.append(None)
                    continue
                kind, parts, _ = wkb.decode_one(data)
                xs = [v["x"] for p in parts for r in p for v in r]
                ys = [v["y"] for p in parts for r in p for v in r]
                out.append(
                    {
                        "kind": kind,
                        "parts": parts,
                        "xmin": min(xs) if xs else None,
                        "ymin": min(ys) if ys else None,
                        "xmax": max(xs) if xs else None,
                        "ymax": max(ys) if ys else None,
                    }
                )
            cols = [b.column(i) for i, n in enumerate(b.schema.names) if n != column]
            names = [n for n in b.schema.names if n != column]
            yield pa.RecordBatch.from_arrays(cols + [pa.array(out, _GEOMETRY_ARROW)], names=names + [column])

    return run


def read(spark: SparkSession, path, geometry: str = "geometry", window: tuple[float, float, float, float] | None = None) -> DataFrame:
    """Read GeoParquet with any geometry kind, decoding WKB back into the geometry struct.

    Decoding runs per Arrow batch in the tasks that scan the files.  With a
    ``window`` (xmin, ymin, xmax, ymax) only shapes whose bounds meet it come
    back; where files hold bounds, the scan skips what lies outside.
    """
    ship_package(spark)
    paths = [path] if isinstance(path, str) else list(path)
    df = spark.read.parquet(*paths)
    boxed = _has_box(df, geometry)
    if window and boxed:
        df = df.where(_meets(F.col(_box(geometry)), window))
    others = [f for f in df.schema.fields if f.name != geometry and not (boxed and f.name == _box(geometry))]
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in others) + (", " if others else "") + f"`{geometry}` {_GEOMETRY_DDL}"
    shapes = df.select(*[f.name for f in others], geometry).mapInArrow(_decode_geometries(geometry), schema)
    return shapes.where(_meets(F.col(geometry), window)) if window and not boxed else shapes


def _meets(bounds: Column, window: tuple[float, float, float, float]) -> Column:
    xmin, ymin, xmax, ymax = window
    return (bounds["xmin"] <= xmax) & (bounds["xmax"] >= xmin) & (bounds["ymin"] <= ymax) & (bounds["ymax"] >= ymin)


# ------------------------------------------------------------------- inventory

INVENTORY_SCHEMA = (
    "path string, version string, primary_column string, encoding string, "
    "geometry_types array<string>, bbox array<double>"
)


def _footer_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out = {k: [] for k in ("path", "version", "primary_column", "encoding", "geometry_types", "bbox")}
        for p in batch.column("path").to_pylist():
            geo = None
            try:
                fs, inner = filesystem(p)
                with fs.open_input_file(inner) as f:
                    md = pq.read_metadata(f).metadata or {}
                raw = md.get(b"geo")
                geo = json.loads(raw) if raw else None
            except (OSError, ValueError):
                geo = None
            out["path"].append(p)
            prim = geo.get("primary_column") if isinstance(geo, dict) else None
            colmeta = (geo.get("columns") or {}).get(prim) if isinstance(geo, dict) and prim else None
            out["version"].append(geo.get("version") if isinstance(geo, dict) else None)
            out["primary_column"].append(prim)
            out["encoding"].append(colmeta.get("encoding") if isinstance(colmeta, dict) else None)
            gt = colmeta.get("geometry_types") if isinstance(colmeta, dict) else None
            out["geometry_types"].append(sorted(gt) if gt is not None else None)
            bb = colmeta.get("bbox") if isinstance(colmeta, dict) else None
            out["bbox"].append([float(v) for v in bb] if bb is not None else None)
        yield pa.RecordBatch.from_pydict(
            out,
            schema=pa.schema(
                [
                    ("path", pa.string()),
                    ("version", pa.string()),
                    ("primary_column", pa.string()),
                    ("encoding", pa.string()),
                    ("geometry_types", pa.list_(pa.string())),
                    ("bbox", pa.list_(pa.float64())),
                ]
            ),
        )


def inventory(spark: SparkSession, folder: str) -> DataFrame:
    """One row per Parquet file under a folder with its ``geo`` footer fields.

    File paths come from Spark's ``binaryFile`` listing (content is never
    read); footers are read by the tasks, a file per row, in ``mapInArrow``.
    """
    ship_package(spark)
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.parquet")
        .option("recursiveFileLookup", "true")
        .load(folder)
        .select("path")
    )
    return files.mapInArrow(_footer_rows, INVENTORY_SCHEMA)
