"""Raster files as catalog rows, tiles and pixels.

A raster row holds its header fields (origin, pixel size, shape, no-data) and
its pixels as one row-major array per band.  Jobs filter on the header and the
footprint first, split surviving files into tiles (each tile a row with its own
pixel slice), spread the tiles over tasks, and only then explode pixels, so
the work per task is bounded by the tile size rather than the file size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geoloom.functions import geometry as G
from geoloom.operators.spatial_join import plan_grid, points_in_polygons, shape_cells
from geoloom.session import table

TILE = 256


def catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "hazard_rasters")


def tif_only(df: DataFrame) -> DataFrame:
    """Raster files proper (``.tif``); sidecar files are skipped."""
    return df.where(F.col("path").endswith(".tif"))


def file_name(path: str = "path") -> Column:
    return F.regexp_extract(F.col(path), r"([^/]*)$", 1)


def return_period(path: str = "path") -> Column:
    """Years of the ``RP<n>`` second ``_``-field of the file name, else null."""
    field = F.try_element_at(F.split(file_name(path), "_"), F.lit(2))
    return F.when(field.rlike(r"^RP[0-9]+$"), F.substring(field, 3, 20).try_cast("int"))


def footprint(df: DataFrame) -> DataFrame:
    """Add the closed ground rectangle xmin, ymin, xmax, ymax of each raster."""
    return (
        df.withColumn("xmin", F.col("x0"))
        .withColumn("xmax", F.col("x0") + F.col("width") * F.col("pixel_width"))
        .withColumn("ymin", F.col("y0") - F.col("height") * F.col("pixel_height"))
        .withColumn("ymax", F.col("y0"))
    )


def footprint_geometry(df: DataFrame, out: str = "geometry") -> DataFrame:
    return footprint(df).withColumn(out, G.box_geometry("xmin", "ymin", "xmax", "ymax"))


def tiles(df: DataFrame, size: int = TILE, band: int = 0, keep: tuple[str, ...] = (), extra_bands: tuple[int, ...] = (), only: str | None = None) -> DataFrame:
    """Split rasters into ``size`` x ``size`` tiles counted from the top-left pixel.

    ``only`` names a column with the tiles to cut, an array of tile_x and tile_y; by default all are.

    Edge tiles are smaller.  Output: path, ``keep``, tile_x, tile_y, tile_w,
    tile_h, col0, row0 (offset of the tile in the file), the file's width and
    header fields, the tile footprint and ``pixels`` (the tile's pixels of one
    band, row-major; ``pixels<n>`` for each extra band).  The generator emits
    each tile with its own slice of pixels only, so a file's band arrays are
    never copied once per tile; tiles are then redistributed by (path, tile)
    so one large file is worked on by many tasks.
    """
    bands = [band, *extra_bands]
    chosen = [only] if only else []
    base = df.select(
        "path", *keep, *chosen, "width", "height", "x0", "y0", "pixel_width", "pixel_height", "nodata",
        *[F.col("bands")[b].alias(f"_band{b}") for b in bands],
    )

    def cut(src: str) -> str:
        return f"flatten(transform(sequence(t.row0, t.row0 + t.tile_h - 1), j -> slice({src}, j * width + t.col0 + 1, t.tile_w)))"

    grid = only or (
        f"transform(sequence(0, CAST(ceil(width / {size}D) * ceil(height / {size}D) AS INT) - 1), k -> named_struct("
        f"'tile_x', CAST(k % CAST(ceil(width / {size}D) AS INT) AS INT), "
        f"'tile_y', CAST(k DIV CAST(ceil(width / {size}D) AS INT) AS INT)))"
    )
    shape = (
        f"named_struct('tile_x', g.tile_x, 'tile_y', g.tile_y, 'col0', g.tile_x * {size}, 'row0', g.tile_y * {size}, "
        f"'tile_w', least(width, g.tile_x * {size} + {size}) - g.tile_x * {size}, "
        f"'tile_h', least(height, g.tile_y * {size} + {size}) - g.tile_y * {size})"
    )
    fields = ", ".join(
        ["'tile_x', t.tile_x", "'tile_y', t.tile_y", "'col0', t.col0", "'row0', t.row0", "'tile_w', t.tile_w", "'tile_h', t.tile_h"]
        + [f"'pixels{'' if i == 0 else b}', {cut(f'_band{b}')}" for i, b in enumerate(bands)]
    )
    per_tile = f"transform({grid}, g -> element_at(transform(array({shape}), t -> named_struct({fields})), 1))"
    t = base.select(
        "path", *keep, "width", "height", "x0", "y0", "pixel_width", "pixel_height", "nodata",
        F.inline(F.expr(per_tile)),
    )
    t = t.repartition("path", "tile_x", "tile_y")
    return (
        t.withColumn("xmin", F.col("x0") + F.col("col0") * F.col("pixel_width"))
        .withColumn("xmax", F.col("x0") + (F.col("col0") + F.col("tile_w")) * F.col("pixel_width"))
        .withColumn("ymax", F.col("y0") - F.col("row0") * F.col("pixel_height"))
        .withColumn("ymin", F.col("y0") - (F.col("row0") + F.col("tile_h")) * F.col("pixel_height"))
    )


def tile_boxes(heads: DataFrame, size: int = TILE) -> DataFrame:
    """The tiles of :func:`tiles` by header alone: path, tile_x, tile_y and footprint, without pixels."""
    for axis, cells in (("tile_x", "width"), ("tile_y", "height")):
        heads = heads.where(F.col(cells) > 0).withColumn(axis, F.explode(F.sequence(F.lit(0), F.floor((F.col(cells) - 1) / size).cast("int"))))
    left, top = F.col("tile_x") * size, F.col("tile_y") * size
    return heads.select(
        "path", "tile_x", "tile_y",
        (F.col("x0") + left * F.col("pixel_width")).alias("xmin"), (F.col("y0") - F.least(top + size, "height") * F.col("pixel_height")).alias("ymin"),
        (F.col("x0") + F.least(left + size, "width") * F.col("pixel_width")).alias("xmax"), (F.col("y0") - top * F.col("pixel_height")).alias("ymax"),
    )


def _pixel_at(offset: Column, size: Column) -> Column:
    """Number of the pixel that holds an offset from the raster's edge; a pixel has its near edge and not its far one."""
    n = F.floor(offset / size)  # may round to a neighbour
    return n + F.when(offset < n * size, -1).when(offset >= (n + 1) * size, 1).otherwise(0)


def values_at(points: DataFrame, files: DataFrame, at: tuple[str, str] = ("longitude", "latitude"), keep: tuple[str, ...] = (), size: int = TILE) -> DataFrame:
    """Inner join of points with the pixels that hold them: adds path, ``keep``, nodata and value (of band 0).

    A point is matched with the rasters whose ground rectangle holds it, its pixel
    follows by arithmetic, and an equi-join on the tile picks the value, so no
    pixel becomes a row.  Pixels include their west and north edges.
    """
    heads = footprint_geometry(files.select("path", *keep, "width", "height", "x0", "y0", "pixel_width", "pixel_height"))
    header = ["path", *keep, "width", "height", "x0", "y0", "pixel_width", "pixel_height"]
    hits = points_in_polygons(points, heads, keep=header, x=at[0], y=at[1], boundary=True)
    hits = hits.withColumn("_i", _pixel_at(F.col(at[0]) - F.col("x0"), F.col("pixel_width"))).withColumn("_j", _pixel_at(F.col("y0") - F.col(at[1]), F.col("pixel_height")))
    hits = hits.where((F.col("_i") >= 0) & (F.col("_j") >= 0) & (F.col("_i") < F.col("width")) & (F.col("_j") < F.col("height")))
    hits = hits.select(*points.columns, "path", *keep, "_i", "_j", F.floor(F.col("_i") / size).cast("int").alias("tile_x"), F.floor(F.col("_j") / size).cast("int").alias("tile_y"))
    pixels = tiles(files, size=size).select("path", "tile_x", "tile_y", "tile_w", "nodata", "pixels")
    place = (F.col("_j") - F.col("tile_y") * size) * F.col("tile_w") + F.col("_i") - F.col("tile_x") * size
    found = hits.join(pixels, ["path", "tile_x", "tile_y"])
    return found.select(*points.columns, "path", *keep, "nodata", F.get("pixels", place.cast("int")).alias("value"))


def _crossings(start: Column, end: Column, size: Column, count: Column) -> Column:
    """How far along, from 0 to 1, an edge passes the borders of ``count`` pixels; it runs from one offset to another."""
    first = F.greatest(F.ceil(F.least(start, end) / size), F.lit(0))
    last = F.least(F.floor(F.greatest(start, end) / size), count)
    borders = F.when(first <= last, F.sequence(first, last)).otherwise(F.array().cast("array<bigint>"))
    along = F.transform(borders, lambda k: (k * size - start) / F.nullif(end - start, F.lit(0.0)))
    return F.filter(along, lambda t: (t > 0) & (t < 1))


def stretches(lines: DataFrame, files: DataFrame, key: str, geom: str = "geometry") -> DataFrame:
    """Edges of lines, cut wherever they pass from one pixel of a raster to the next.

    Returns ``key``, ``edge`` and ``stretch`` (numbers), the edge's ends ax, ay, bx, by
    (smaller one first, so a line's direction doesn't matter), ``part`` (the share of the
    edge) and its middle x, y.  The middle lies in the same pixels as the whole stretch,
    also where rasters of different pixels overlap.  Edges away from all rasters are
    left out.  Rasters alike in position and shape are cut by once.
    """
    header = ["width", "height", "x0", "y0", "pixel_width", "pixel_height"]
    heads = footprint_geometry(files.select(*header).distinct(), "_ground").select(*header, "_ground")
    cell = plan_grid(heads, "_ground").cell
    pairs = shape_cells(lines.select(key, F.col(geom).alias("_line")), "_line", cell).join(shape_cells(heads, "_ground", cell), ["gx", "gy"])
    for g, low, high in (("gx", "xmin", "xmax"), ("gy", "ymin", "ymax")):
        corner = F.greatest(F.col(f"_line.{low}"), F.col(f"_ground.{low}"))  # a pair meets in the one cell that holds it
        pairs = pairs.where((F.floor(corner / cell) == F.col(g)) & (corner <= F.least(F.col(f"_line.{high}"), F.col(f"_ground.{high}"))))
    edges = pairs.select(key, *header, F.posexplode(F.expr(G.edges_sql("_line.parts", closed=False))).alias("edge", "e"))
    a, b = F.struct("e.ax", "e.ay"), F.struct("e.bx", "e.by")
    ends = [F.when(a <= b, F.col(f"e.{p}")).otherwise(F.col(f"e.{q}")).alias(p) for p, q in (("ax", "bx"), ("ay", "by"), ("bx", "ax"), ("by", "ay"))]
    edges = edges.select(key, "edge", *header, *ends)
    across = _crossings(F.col("ax") - F.col("x0"), F.col("bx") - F.col("x0"), F.col("pixel_width"), F.col("width"))
    down = _crossings(F.col("y0") - F.col("ay"), F.col("y0") - F.col("by"), F.col("pixel_height"), F.col("height"))
    names = [key, "edge", "ax", "ay", "bx", "by"]
    cuts = edges.groupBy(*names).agg(F.flatten(F.collect_set(F.concat(across, down))).alias("cuts"))
    cuts = cuts.select(*names, F.array_sort(F.array_distinct(F.concat("cuts", F.array(F.lit(0.0), F.lit(1.0))))).alias("cuts"))
    ranges = F.arrays_zip(F.expr("slice(cuts, 1, size(cuts) - 1)").alias("start"), F.expr("slice(cuts, 2, size(cuts) - 1)").alias("end"))
    parts = cuts.select(*names, F.posexplode(ranges).alias("stretch", "s")).withColumn("part", F.col("s.end") - F.col("s.start"))
    middle = (F.col("s.start") + F.col("s.end")) / 2
    span = F.greatest(F.col("bx") - F.col("ax"), F.abs(F.col("by") - F.col("ay")))
    parts = parts.where(F.col("part") * span > 1e-11)  # degrees; shorter ones come from rounding, as at the corners of pixels
    return parts.select(*names, "stretch", "part", *[(F.col(f"a{v}") + (F.col(f"b{v}") - F.col(f"a{v}")) * middle).alias(v) for v in "xy"])


def valid_pixel(v: Column, nodata: Column, zero_is_nodata: bool = False) -> Column:
    """A pixel value is valid when not null, not the declared no-data value (and not 0)."""
    ok = v.isNotNull() & (nodata.isNull() | (v != nodata))
    if zero_is_nodata:
        ok = ok & (v != 0)
    return ok


def tile_pixels(t: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per pixel of each tile: i, j (column and row in the file), value, lon, lat of its centre."""
    p = t.select(
        "path", *keep, "tile_x", "tile_y", "tile_w", "col0", "row0", "x0", "y0", "pixel_width", "pixel_height", "nodata",
        F.posexplode("pixels").alias("_k", "value"),
    )
    p = p.withColumn("i", F.col("col0") + F.col("_k") % F.col("tile_w")).withColumn(
        "j", F.col("row0") + (F.col("_k") / F.col("tile_w")).cast("int")
    )
    return p.withColumn("lon", F.col("x0") + (F.col("i") + 0.5) * F.col("pixel_width")).withColumn(
        "lat", F.col("y0") - (F.col("j") + 0.5) * F.col("pixel_height")
    ).drop("_k")
