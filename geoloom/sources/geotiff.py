"""GeoTIFF files, read in tasks by byte ranges: headers first, then the blocks of single tiles.

Files may be classic or BigTIFF, in either byte order, in strips or tiles, plain or
deflated, with north-up pixels.  What else a file may use, such as LZW, is reported.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from geoloom.session import ship_package
from geoloom.sources.files import opened

#: Tags of the format, by what they hold.
WIDTH, HEIGHT, BITS, COMPRESSION, SAMPLES, PLANAR, PREDICTOR, FORMAT = 256, 257, 258, 259, 277, 284, 317, 339
STRIPS, STRIP_ROWS, STRIP_SIZES, TILE_WIDTH, TILE_HEIGHT, TILES, TILE_SIZES = 273, 278, 279, 322, 323, 324, 325
PIXEL_SCALE, TIE_POINT, NODATA = 33550, 33922, 42113
#: Field types as numpy types; rationals and others are not needed.
FIELDS = {1: "u1", 2: "S1", 3: "u2", 4: "u4", 11: "f4", 12: "f8", 16: "u8"}
DEFLATED = (8, 32946)

_BROKEN = (ValueError, KeyError, IndexError, OSError, struct.error, zlib.error)
_HEADS = "path string, width int, height int, num_bands int, x0 double, y0 double, pixel_width double, pixel_height double, nodata double, error string"


@dataclass(frozen=True)
class Raster:
    """What a file's header says about its pixels and where they stand."""

    tags: dict[int, np.ndarray]
    order: str

    def one(self, tag: int, default: int | None = None) -> int:
        return int(self.tags[tag][0]) if default is None or tag in self.tags else default

    @property
    def bands(self) -> int:
        return self.one(SAMPLES, 1)

    @property
    def dtype(self) -> np.dtype:
        return np.dtype(f"{self.order}{ {1: 'u', 2: 'i', 3: 'f'}[self.one(FORMAT, 1)]}{self.one(BITS, 1) // 8}")

    @property
    def block(self) -> tuple[int, int]:
        """Height and width of a stored block; a strip is as wide as the raster."""
        if TILES in self.tags:
            return self.one(TILE_HEIGHT), self.one(TILE_WIDTH)
        return min(self.one(STRIP_ROWS, 1 << 31), self.one(HEIGHT)), self.one(WIDTH)

    def blocks(self) -> tuple[np.ndarray, np.ndarray]:
        return (self.tags[TILES], self.tags[TILE_SIZES]) if TILES in self.tags else (self.tags[STRIPS], self.tags[STRIP_SIZES])

    def position(self) -> tuple[float, float, float, float]:
        """x0, y0, pixel_width, pixel_height."""
        scale, tie = self.tags[PIXEL_SCALE], self.tags[TIE_POINT]
        return float(tie[3] - tie[0] * scale[0]), float(tie[4] + tie[1] * scale[1]), float(scale[0]), float(scale[1])

    def nodata(self) -> float | None:
        return float(b"".join(self.tags[NODATA]).strip(b"\0 ")) if NODATA in self.tags else None


def header(stream: pa.NativeFile) -> Raster:
    """Read the first image's header; ValueError and others tell that the file is none, or uses what isn't supported."""
    start = stream.read(16)
    order = {b"II": "<", b"MM": ">"}[start[:2]]
    big = {42: False, 43: True}[struct.unpack_from(order + "H", start, 2)[0]]
    offset, number, room = struct.unpack_from(order + ("Q" if big else "I"), start, 8 if big else 4)[0], "Q" if big else "I", 8 if big else 4
    stream.seek(offset)
    n = struct.unpack(order + ("Q" if big else "H"), stream.read(8 if big else 2))[0]
    entry, tags = struct.Struct(f"{order}HH{number}{room}s"), {}
    for tag, kind, count, value in entry.iter_unpack(stream.read(n * entry.size)):
        if kind in FIELDS:
            dtype = np.dtype(FIELDS[kind]).newbyteorder(order)
            if count * dtype.itemsize > room:
                stream.seek(struct.unpack(order + number, value)[0])
                value = stream.read(count * dtype.itemsize)
            tags[tag] = np.frombuffer(value, dtype, count)
    raster = Raster(tags, order)
    if raster.one(COMPRESSION, 1) not in (1, *DEFLATED) or raster.one(PREDICTOR, 1) != 1:
        raise ValueError("its compression is not supported")
    offsets, sizes = raster.blocks()
    if (offsets.astype(np.uint64) + sizes.astype(np.uint64)).max() > stream.size():
        raise ValueError("it is cut off")
    raster.dtype, raster.position(), raster.nodata()  # must all be readable
    return raster


def window(stream: pa.NativeFile, raster: Raster, left: int, top: int, width: int, height: int) -> np.ndarray:
    """Pixels (band, row, column) of a window as doubles; only blocks that meet it are read."""
    rows, columns = raster.block
    across, down = -(-raster.one(WIDTH) // columns), -(-raster.one(HEIGHT) // rows)
    planes = raster.bands if raster.one(PLANAR, 1) == 2 else 1  # bands stored apart
    out, (offsets, sizes) = np.empty((raster.bands, height, width)), raster.blocks()
    for plane in range(planes):
        for y in range(top // rows, (top + height - 1) // rows + 1):
            for x in range(left // columns, (left + width - 1) // columns + 1):
                k = (plane * down + y) * across + x
                stream.seek(int(offsets[k]))
                data = stream.read(int(sizes[k]))
                if raster.one(COMPRESSION, 1) in DEFLATED:
                    data = zlib.decompress(data)
                pixels = np.frombuffer(data, raster.dtype).reshape(-1, columns, raster.bands // planes)  # the last strip may be lower
                y0, y1, x0, x1 = max(top, y * rows), min(top + height, (y + 1) * rows), max(left, x * columns), min(left + width, (x + 1) * columns)
                part = pixels[y0 - y * rows : y1 - y * rows, x0 - x * columns : x1 - x * columns].transpose(2, 0, 1)
                out[plane : plane + len(part), y0 - top : y1 - top, x0 - left : x1 - left] = part
    return out


def headers(spark: SparkSession, folder: str) -> DataFrame:
    """One row per ``.tif`` file under ``folder``, nested ones too: path, size, position, nodata, and ``error`` for files that can't be read.

    Files of no bytes are left out.
    """
    ship_package(spark)
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", "*.tif").load(folder).select("path")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [f.split()[0] for f in _HEADS.split(", ")]
        for b in batches:
            rows = []
            for path in b.column("path").to_pylist():
                system, at = opened(path)
                try:
                    with system.open_input_file(at) as stream:
                        r = header(stream)
                        rows.append((path, r.one(WIDTH), r.one(HEIGHT), r.bands, *r.position(), r.nodata(), None))
                except _BROKEN as e:
                    rows.append((path, *[None] * 8, f"{type(e).__name__}: {e}"))
            types = [pa.string(), *[pa.int32()] * 3, *[pa.float64()] * 5, pa.string()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names)

    return files.mapInArrow(run, _HEADS)


def tile_values(tiles: DataFrame, size: int) -> DataFrame:
    """Read the tiles (path, tile_x, tile_y) of ``size`` pixels: adds band (from 0) and pixels (row-major), a row per band."""
    ship_package(tiles.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for path, x, y in zip(*(b.column(c).to_pylist() for c in ("path", "tile_x", "tile_y")), strict=True):
                system, at = opened(path)
                with system.open_input_file(at) as stream:
                    r = header(stream)
                    bands = window(stream, r, x * size, y * size, min(size, r.one(WIDTH) - x * size), min(size, r.one(HEIGHT) - y * size))
                n = len(bands)
                columns = [pa.array([path] * n), pa.array([x] * n, pa.int32()), pa.array([y] * n, pa.int32()), pa.array(range(n), pa.int32())]
                yield pa.RecordBatch.from_arrays([*columns, pa.array([v.ravel() for v in bands], pa.list_(pa.float64()))], ["path", "tile_x", "tile_y", "band", "pixels"])

    return tiles.select("path", "tile_x", "tile_y").mapInArrow(run, "path string, tile_x int, tile_y int, band int, pixels array<double>")
