"""Well-Known Binary for the geometry struct, used only at the file boundary.

Encoding and decoding run on Arrow data inside tasks (GeoParquet writer,
reader UDF); points, by far the most common rows, take a vectorized numpy path.
"""

from __future__ import annotations

import struct

import numpy as np
import pyarrow as pa

WKB_TYPES = {
    "POINT": 1,
    "LINESTRING": 2,
    "POLYGON": 3,
    "MULTIPOINT": 4,
    "MULTILINESTRING": 5,
    "MULTIPOLYGON": 6,
}
TYPE_NAMES = {v: k for k, v in WKB_TYPES.items()}

# GeoParquet spells geometry types in mixed case.
GEOPARQUET_NAMES = {
    "POINT": "Point",
    "LINESTRING": "LineString",
    "POLYGON": "Polygon",
    "MULTIPOINT": "MultiPoint",
    "MULTILINESTRING": "MultiLineString",
    "MULTIPOLYGON": "MultiPolygon",
}

_POINT_DTYPE = np.dtype([("order", "u1"), ("type", "<u4"), ("x", "<f8"), ("y", "<f8")])


def _ring(buf: list, ring) -> None:
    buf.append(struct.pack("<I", len(ring)))
    buf.append(np.asarray([(v["x"], v["y"]) for v in ring], dtype="<f8").tobytes())


def encode_one(kind: str, parts) -> bytes:
    """WKB (little-endian, 2-D) of one geometry in the normalized nesting."""
    t = WKB_TYPES[kind]
    out: list = [struct.pack("<BI", 1, t)]
    if kind == "POINT":
        if not parts:
            out.append(struct.pack("<dd", float("nan"), float("nan")))
        else:
            v = parts[0][0][0]
            out.append(struct.pack("<dd", v["x"], v["y"]))
    elif kind == "LINESTRING":
        _ring(out, parts[0][0] if parts else [])
    elif kind == "POLYGON":
        rings = parts[0] if parts else []
        out.append(struct.pack("<I", len(rings)))
        for r in rings:
            _ring(out, r)
    else:
        out.append(struct.pack("<I", len(parts)))
        sub = {"MULTIPOINT": "POINT", "MULTILINESTRING": "LINESTRING", "MULTIPOLYGON": "POLYGON"}[kind]
        for p in parts:
            out.append(encode_one(sub, [p]))
    return b"".join(out)


def encode_array(geoms: pa.Array) -> pa.Array:
    """WKB binary array from an Arrow array of geometry structs."""
    n = len(geoms)
    if n == 0:
        return pa.array([], type=pa.binary())
    kinds = geoms.field("kind").to_numpy(zero_copy_only=False)
    valid = np.asarray(geoms.is_valid())
    if valid.all() and (kinds == "POINT").all():
        xs = geoms.field("xmin").to_numpy(zero_copy_only=False).astype("<f8")
        ys = geoms.field("ymin").to_numpy(zero_copy_only=False).astype("<f8")
        rec = np.empty(n, dtype=_POINT_DTYPE)
        rec["order"], rec["type"], rec["x"], rec["y"] = 1, 1, xs, ys
        raw = rec.tobytes()
        offsets = np.arange(0, 21 * (n + 1), 21, dtype=np.int32)
        return pa.BinaryArray.from_buffers(pa.binary(), n, [None, pa.py_buffer(offsets), pa.py_buffer(raw)])
    items = geoms.to_pylist()
    return pa.array([None if g is None else encode_one(g["kind"], g["parts"]) for g in items], type=pa.binary())


def _read_ring(buf: memoryview, off: int) -> tuple[list, int]:
    (n,) = struct.unpack_from("<I", buf, off)
    off += 4
    xy = np.frombuffer(buf, dtype="<f8", count=2 * n, offset=off).reshape(-1, 2)
    return [{"x": float(x), "y": float(y)} for x, y in xy], off + 16 * n


def decode_one(data: bytes, off: int = 0) -> tuple[str, list, int]:
    """(kind, parts, next offset) of one WKB geometry (little-endian, 2-D)."""
    buf = memoryview(data)
    order, t = struct.unpack_from("<BI", buf, off)
    if order != 1:
        raise ValueError("only little-endian WKB is supported")
    off += 5
    kind = TYPE_NAMES.get(t)
    if kind is None:
        raise ValueError(f"unsupported WKB geometry type {t}")
    if kind == "POINT":
        x, y = struct.unpack_from("<dd", buf, off)
        off += 16
        parts = [] if (x != x and y != y) else [[[{"x": x, "y": y}]]]
        return kind, parts, off
    if kind == "LINESTRING":
        ring, off = _read_ring(buf, off)
        return kind, [[ring]] if ring else [], off
    if kind == "POLYGON":
        (nr,) = struct.unpack_from("<I", buf, off)
        off += 4
        rings = []
        for _ in range(nr):
            r, off = _read_ring(buf, off)
            rings.append(r)
        return kind, [rings] if rings else [], off
    (np_,) = struct.unpack_from("<I", buf, off)
    off += 4
    parts = []
    for _ in range(np_):
        _k, sub, off = decode_one(data, off)
        parts.extend(sub)
    return kind, parts, off


def decode_points(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """x and y of a column of 21-byte little-endian WKB points (NaN when not a point)."""
    xs = np.full(len(values), np.nan)
    ys = np.full(len(values), np.nan)
    for i, b in enumerate(values):
        if b is not None and len(b) == 21 and b[0] == 1 and b[1] == 1:
            xs[i], ys[i] = struct.unpack_from("<dd", b, 5)
    return xs, ys
