"""Shapefile sets (.shp + .dbf) read into geometry and attribute rows.

Files are listed with Spark's ``binaryFile`` source; each ``.shp`` and each
``.dbf`` is decoded by the task that holds it (``mapInArrow``) into one row per
record, and the two are joined on (folder, stem, record number) in Spark, so
many shapefile sets are read in parallel and no file passes through the
driver.  Only 2-D polygon shapes are accepted; other shape types, and 3-D or
measured polygons, stop the job with a clear error.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoloom.session import ship_package

_VERTEX = pa.struct([("x", pa.float64()), ("y", pa.float64())])
_PARTS = pa.list_(pa.list_(pa.list_(_VERTEX)))
_GEOM = pa.struct(
    [("kind", pa.string()), ("parts", _PARTS), ("xmin", pa.float64()), ("ymin", pa.float64()), ("xmax", pa.float64()), ("ymax", pa.float64())]
)
SHAPE_SCHEMA = (
    "path string, record_no int, geometry struct<kind:string,parts:array<array<array<struct<x:double,y:double>>>>,"
    "xmin:double,ymin:double,xmax:double,ymax:double>"
)
DBF_SCHEMA = "path string, record_no int, attributes map<string,string>"

_POLYGON = 5
_TYPE_NAMES = {0: "null", 1: "Point", 3: "PolyLine", 5: "Polygon", 8: "MultiPoint", 11: "PointZ", 13: "PolyLineZ", 15: "PolygonZ", 18: "MultiPointZ", 21: "PointM", 23: "PolyLineM", 25: "PolygonM", 28: "MultiPointM", 31: "MultiPatch"}


def _signed_area(r: np.ndarray) -> float:
    x, y = r[:, 0], r[:, 1]
    return 0.5 * float(np.sum(x[:-1] * y[1:] - x[1:] * y[:-1]))


def _inside(pt, ring: np.ndarray) -> bool:
    x, y = pt
    inside = False
    for (ax, ay), (bx, by) in zip(ring[:-1], ring[1:]):
        if (ay > y) != (by > y) and x < ax + (y - ay) * (bx - ax) / (by - ay):
            inside = not inside
    return inside


def _polygon_parts(rings: list[np.ndarray]) -> list[list[np.ndarray]]:
    """Group shapefile rings into polygons: clockwise rings are shells, the rest holes."""
    shells = [r for r in rings if _signed_area(r) <= 0]
    holes = [r for r in rings if _signed_area(r) > 0]
    parts = [[s] for s in shells]
    for h in holes:
        home = next((p for p in parts if _inside(tuple(h[0]), p[0])), None)
        if home is None:
            parts.append([h])
        else:
            home.append(h)
    return parts


def decode_shp(data: bytes, path: str) -> list[tuple[int, dict | None]]:
    """(record_no, geometry) of every record of a polygon .shp file."""
    if len(data) < 100 or struct.unpack_from(">i", data, 0)[0] != 9994:
        raise ValueError(f"{path}: not a shapefile")
    (file_type,) = struct.unpack_from("<i", data, 32)
    if file_type not in (0, _POLYGON):
        raise ValueError(f"{path}: shape type {_TYPE_NAMES.get(file_type, file_type)} is not supported; only 2-D polygons are")
    out = []
    off = 100
    end = struct.unpack_from(">i", data, 24)[0] * 2
    while off + 8 <= min(end, len(data)):
        rec_no, words = struct.unpack_from(">ii", data, off)
        body = off + 8
        (stype,) = struct.unpack_from("<i", data, body)
        if stype == 0:
            out.append((rec_no, None))
        elif stype != _POLYGON:
            raise ValueError(f"{path}: record {rec_no} has shape type {_TYPE_NAMES.get(stype, stype)}; only 2-D polygons are supported")
        else:
            xmin, ymin, xmax, ymax = struct.unpack_from("<4d", data, body + 4)
            nparts, npoints = struct.unpack_from("<ii", data, body + 36)
            starts = list(struct.unpack_from(f"<{nparts}i", data, body + 44)) + [npoints]
            pts = np.frombuffer(data, dtype="<f8", count=2 * npoints, offset=body + 44 + 4 * nparts).reshape(-1, 2)
            rings = [pts[starts[k]:starts[k + 1]] for k in range(nparts)]
            parts = _polygon_parts(rings)
            kind = "POLYGON" if len(parts) == 1 else "MULTIPOLYGON"
            out.append(
                (
                    rec_no,
                    {
                        "kind": kind,
                        "parts": [[[{"x": float(a), "y": float(b)} for a, b in r] for r in p] for p in parts],
                        "xmin": xmin,
                        "ymin": ymin,
                        "xmax": xmax,
                        "ymax": ymax,
                    },
                )
            )
        off = body + 2 * words
    return out


def decode_dbf(data: bytes, encoding: str = "utf-8") -> list[tuple[int, dict]]:
    """(record_no, {field: text}) of every live record of a .dbf file; blank fields are null."""
    nrec, hlen, rlen = struct.unpack_from("<IHH", data, 4)
    fields = []
    off = 32
    while off < hlen - 1 and data[off] != 0x0D:
        name = data[off:off + 11].split(b"\x00", 1)[0].decode("ascii")
        flen = data[off + 16]
        fields.append((name, flen))
        off += 32
    out = []
    pos = hlen
    for k in range(nrec):
        rec = data[pos:pos + rlen]
        pos += rlen
        if not rec or rec[0:1] == b"*":
            continue
        vals = {}
        p = 1
        for name, flen in fields:
            text = rec[p:p + flen].decode(encoding).strip()
            vals[name] = text if text != "" else None
            p += flen
        out.append((k + 1, vals))
    return out


def _shp_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for b in batches:
        paths, recs, geoms = [], [], []
        for path, content in zip(b.column("path").to_pylist(), b.column("content").to_pylist()):
            for rec_no, g in decode_shp(content, path):
                paths.append(path)
                recs.append(rec_no)
                geoms.append(g)
        yield pa.RecordBatch.from_arrays(
            [pa.array(paths, pa.string()), pa.array(recs, pa.int32()), pa.array(geoms, _GEOM)], names=["path", "record_no", "geometry"]
        )


def _dbf_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for b in batches:
        paths, recs, attrs = [], [], []
        for path, content in zip(b.column("path").to_pylist(), b.column("content").to_pylist()):
            for rec_no, vals in decode_dbf(content):
                paths.append(path)
                recs.append(rec_no)
                attrs.append(list(vals.items()))
        yield pa.RecordBatch.from_arrays(
            [pa.array(paths, pa.string()), pa.array(recs, pa.int32()), pa.array(attrs, pa.map_(pa.string(), pa.string()))],
            names=["path", "record_no", "attributes"],
        )


def _set_key(path_col: str = "path"):
    """(folder, stem) of a shapefile member path, case of the extension ignored."""
    return F.regexp_replace(F.col(path_col), r"\.[A-Za-z]+$", "")


def read(spark: SparkSession, folder: str) -> DataFrame:
    """One row per record of every shapefile set under a folder.

    Columns: set (folder and stem), record_no, geometry (struct), attributes
    (map of the .dbf fields, blank fields null).  A shape without a record, or a
    record without a shape, is an error that names the set.
    """
    ship_package(spark)

    def listing(glob: str) -> DataFrame:
        return spark.read.format("binaryFile").option("pathGlobFilter", glob).option("recursiveFileLookup", "true").load(folder)

    shp = listing("*.[sS][hH][pP]").select("path", "content").mapInArrow(_shp_rows, SHAPE_SCHEMA).withColumn("set", _set_key())
    dbf = listing("*.[dD][bB][fF]").select("path", "content").mapInArrow(_dbf_rows, DBF_SCHEMA).withColumn("set", _set_key())
    whole = shp.drop("path").withColumn("_shape", F.lit(True)).join(dbf.drop("path").withColumn("_record", F.lit(True)), ["set", "record_no"], "full_outer")
    torn = F.concat(F.lit("shapefile set without a matching shape or record: "), "set", F.lit(", record "), F.col("record_no").cast("string"))
    paired = F.when(F.col("_shape") & F.col("_record"), True).otherwise(F.raise_error(torn).cast("boolean"))
    return whole.where(paired).drop("_shape", "_record")
