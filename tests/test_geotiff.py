"""Windows of GeoTIFFs in several layouts; the files are made up for the tests."""

from __future__ import annotations

import struct
import zlib

import numpy as np
import pyarrow as pa
import pytest

from geoloom.sources import geotiff


def written(bands: np.ndarray, order: str, big: bool, tile: int | None, deflated: bool, chunky: bool) -> bytes:
    """A file of ``bands`` (band, row, column) in the byte order, size class and layout asked for."""
    n, height, width = bands.shape
    bands = bands.astype(bands.dtype.newbyteorder(order))
    th, tw = (tile, tile) if tile else (7, width)
    planes = [bands.transpose(1, 2, 0)] if chunky else [b[:, :, None] for b in bands]
    blocks = []
    for p in planes:
        if tile:
            p = np.pad(p, ((0, -height % th), (0, -width % tw), (0, 0)))
        blocks += [np.ascontiguousarray(p[y : y + th, x : x + tw]).tobytes() for y in range(0, height, th) for x in range(0, width, tw)]
    blocks = [zlib.compress(b) for b in blocks] if deflated else blocks
    sizes, first = [len(b) for b in blocks], 16 if big else 8
    places = (first + np.cumsum([0, *sizes[:-1]])).tolist()
    kind = {"u": 1, "i": 2, "f": 3}[bands.dtype.kind]
    tags = [(256, "H", [width]), (257, "H", [height]), (258, "H", [8 * bands.dtype.itemsize] * n), (259, "H", [8 if deflated else 1]), (277, "H", [n]), (284, "H", [1 if chunky else 2]), (339, "H", [kind] * n)]
    tags += [(322, "H", [tw]), (323, "H", [th]), (324, "I", places), (325, "I", sizes)] if tile else [(273, "I", places), (278, "H", [th]), (279, "I", sizes)]
    tags += [(33550, "d", [0.5, 0.25, 0]), (33922, "d", [2, 4, 0, 11, 49, 0]), (42113, "s", b"-9999\0")]
    room, count = (8, "Q") if big else (4, "I")
    start, entries, extra = first + sum(sizes), b"", b""
    after = start + (8 if big else 2) + len(tags) * (20 if big else 12) + room
    for tag, code, values in sorted(tags):
        data = values if code == "s" else struct.pack(f"{order}{len(values)}{code}", *values)
        if len(data) > room:
            data, extra = struct.pack(order + count, after + len(extra)), extra + data
        entries += struct.pack(f"{order}HH{count}{room}s", tag, {"s": 2, "H": 3, "I": 4, "d": 12}[code], len(values), data)
    mark = b"II" if order == "<" else b"MM"
    head = mark + (struct.pack(order + "HHHQ", 43, 8, 0, start) if big else struct.pack(order + "HI", 42, start))
    return head + b"".join(blocks) + struct.pack(order + ("Q" if big else "H"), len(tags)) + entries + bytes(room) + extra


@pytest.mark.parametrize("order, big, tile, deflated, chunky, dtype", [("<", False, None, False, False, "f8"), (">", False, 16, True, True, "i2"), ("<", True, 16, False, False, "u1"), (">", True, None, True, True, "f4")])
def test_windows(order, big, tile, deflated, chunky, dtype):
    bands = np.random.default_rng(2).integers(0, 200, (3, 37, 41)).astype(dtype)
    with pa.BufferReader(written(bands, order, big, tile, deflated, chunky)) as stream:
        r = geotiff.header(stream)
        assert (r.position(), r.nodata(), r.bands) == ((10.0, 50.0, 0.5, 0.25), -9999.0, 3)
        for left, top, width, height in ((0, 0, 41, 37), (15, 6, 3, 9), (40, 36, 1, 1)):
            assert (geotiff.window(stream, r, left, top, width, height) == bands[:, top : top + height, left : left + width]).all()


def test_unreadable_files_are_reported(spark, tmp_path):
    whole = written(np.zeros((1, 9, 9)), "<", False, None, False, True)
    (tmp_path / "a" / "b").mkdir(parents=True)
    for name, data in {"good.tif": whole, "a/cut.tif": b"II" + whole[2:60], "a/b/text.tif": b"no raster", "a/note.txt": b"x"}.items():
        (tmp_path / name).write_bytes(data)
    rows = {r["path"].split("/")[-1]: r for r in geotiff.headers(spark, str(tmp_path)).collect()}
    assert {name for name, r in rows.items() if r["error"]} == {"cut.tif", "text.tif"} and rows["good.tif"]["width"] == 9
