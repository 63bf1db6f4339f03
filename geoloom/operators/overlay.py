"""Areas that shapes have in common, as sums over their edges.

Common area of two shapes
    A vertical line is inside a shape below each edge that bounds it from above, and
    no longer inside below each edge that bounds it from below.  So the common area is
    a signed sum, over pairs of edges, of the area under the lower one of both.  Edges
    are cut into columns, dealt to the rows that their shape's bounds meet, and
    joined there: no shape is copied whole, and no polygon has to be clipped or rebuilt.

Shares of hexagons
    An edge covers what lies to its right: part of the cells it crosses, and all
    cells further along the row.  A running sum over a row adds both up.  The rows
    grow with a shape's boundary, and cells within it are filled in between.

Holes and parts count by their edges; ring direction and starting vertex don't matter.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geoloom.functions import geometry as G
from geoloom.functions.hexgrid import HexGrid


def _edges(shapes: DataFrame, keep: list[str], geom: str) -> DataFrame:
    g = F.col(geom)
    rows = shapes.where(G.is_areal(g) & G.is_nonempty(g))
    return rows.select(*keep, *[g[b].alias(b) for b in ("xmin", "ymin", "xmax", "ymax")], F.inline(F.expr(G.turned_edges_sql(f"{geom}.parts"))))


def _columns(edges: DataFrame, width: float) -> DataFrame:
    """Edges from left to right (x0, y0, x1, y1) with ``up``: 1 if they bound their shape from above; a row per column met."""
    right = F.col("bx") > F.col("ax")
    ends = [F.when(right, F.col(a)).otherwise(F.col(b)).alias(n) for n, a, b in (("x0", "ax", "bx"), ("y0", "ay", "by"), ("x1", "bx", "ax"), ("y1", "by", "ay"))]
    names = [c for c in edges.columns if c not in ("ax", "ay", "bx", "by", "side")]
    turned = edges.where("ax <> bx").select(*names, *ends, F.when(right, F.col("side")).otherwise(-F.col("side")).alias("up"))
    return turned.withColumn("column", F.explode(F.sequence(F.floor(F.col("x0") / width), F.floor(F.col("x1") / width))))


def _height(edge: str, x: Column) -> Column:
    x0, y0, x1, y1 = (F.col(f"{edge}.{c}") for c in ("x0", "y0", "x1", "y1"))
    return y0 + (y1 - y0) * (x - x0) / (x1 - x0)


def _positive(a: Column, b: Column) -> Column:
    """Mean of the positive part of a function that runs straight from ``a`` to ``b``."""
    top, low = F.greatest(a, b), F.least(a, b)
    return F.when(low >= 0, (a + b) / 2).when(top <= 0, F.lit(0.0)).otherwise(top * top / (2 * (top - low)))


def common_areas(left: DataFrame, right: DataFrame, left_key: str, right_key: str, geom: str = "geometry", least: float = 0.0, size: str = "size") -> DataFrame:
    """``left_key``, ``right_key`` and ``area`` (planar) for pairs of areal shapes whose bounds meet.

    Keys must be unique on their side and differ in name.  Areas carry rounding
    errors near 1e-13 times the squared size of the shapes.  With ``least``, pairs are
    left out early if their bounds show that they share less than this part of what they
    cover together; both sides then need their area as ``size``.
    """
    sized = [size] if least else []
    a, b = _edges(left, [left_key, *sized], geom), _edges(right, [right_key, *sized], geom)
    sizes = [e.select(F.abs(F.col("bx") - F.col("ax")).alias("w"), (F.col("ymax") - F.col("ymin")).alias("h")) for e in (a, b)]
    means = sizes[0].union(sizes[1]).agg(F.avg("w"), F.avg("h")).first()
    width, height = (2.0 ** math.ceil(math.log2(m)) if m else 1.0 for m in means)  # about one more cell each way for each edge
    rows = F.explode(F.sequence(F.floor(F.col("ymin") / height), F.floor(F.col("ymax") / height)))
    a, b = (_columns(e, width).withColumn("row", rows).alias(name) for e, name in ((a, "a"), (b, "b")))
    meet = " and ".join(f"a.{v}min <= b.{v}max and b.{v}min <= a.{v}max" for v in "xy")
    if least:
        w, h = (f"(least(a.{v}max, b.{v}max) - greatest(a.{v}min, b.{v}min))" for v in "xy")
        meet += f" and {w} * {h} >= {least / (1 + least) * (1 - 1e-6)!r}D * (a.`{size}` + b.`{size}`)"
    start = F.greatest("a.x0", "b.x0", F.col("a.column") * width)
    end = F.least("a.x1", "b.x1", (F.col("a.column") + 1) * width)
    floor = F.greatest("a.ymin", "b.ymin")  # any height gives the same sum; a near one loses no digits
    same = (F.col("a.column") == F.col("b.column")) & (F.col("a.row") == F.col("b.row"))
    pairs = a.join(b, same & F.expr(meet)).where((start < end) & (F.col("a.row") == F.floor(floor / height)))  # two shapes meet in one row
    mine = [_height("a", x) - floor for x in (start, end)]
    above = [m - (_height("b", x) - floor) for m, x in zip(mine, (start, end), strict=True)]
    under = (mine[0] + mine[1]) / 2 - _positive(*above)
    part = F.col("a.up") * F.col("b.up") * (end - start) * under
    return pairs.groupBy(left_key, right_key).agg(F.sum(part).alias("area"))


def hexagon_shares(shapes: DataFrame, key: str, grid: HexGrid, geom: str = "geometry", least: float = 1e-9) -> DataFrame:
    """``key``, q, r and ``share``: the part of each hexagon that a shape covers, where above ``least``.

    Areas are measured in the grid's plane.
    """
    s = grid.size
    half, step = math.sqrt(3) / 2 * s, 1.5 * s
    edges = _edges(shapes, [key], geom).where("ay <> by")
    up = F.col("by") > F.col("ay")
    ends = [(F.when(up, F.col(a)).otherwise(F.col(b)) * k).alias(n) for n, a, b, k in (("u0", "ax", "bx", grid.k), ("v0", "ay", "by", 1.0), ("u1", "bx", "ax", grid.k), ("v1", "by", "ay", 1.0))]
    # Going up with the shape on the right, an edge opens the shape; else it closes it.
    rows = edges.select(key, *ends, F.when(up, F.col("side")).otherwise(-F.col("side")).alias("opens"))
    rows = rows.withColumn("r", F.explode(F.sequence(F.floor((F.col("v0") - s) / step), F.ceil((F.col("v1") + s) / step))))
    # A hexagon's outline bends at a quarter and three quarters of its height; between bends all sides run straight.
    rows = rows.withColumn("band", F.explode(F.array(F.lit(0), F.lit(1), F.lit(2))))
    centre = F.col("r") * step
    low = F.greatest("v0", centre + F.when(F.col("band") == 0, -s).when(F.col("band") == 1, -s / 2).otherwise(s / 2))
    high = F.least("v1", centre + F.when(F.col("band") == 0, -s / 2).when(F.col("band") == 1, s / 2).otherwise(s))
    rows = rows.withColumn("low", low).withColumn("high", high).where("low < high")
    for name, v in (("a", F.col("low")), ("b", F.col("high"))):
        rows = rows.withColumn(f"u_{name}", F.col("u0") + (F.col("u1") - F.col("u0")) * (v - F.col("v0")) / (F.col("v1") - F.col("v0")))
        rows = rows.withColumn(f"half_{name}", F.greatest(F.least(math.sqrt(3) * (s - F.abs(v - centre)), F.lit(half)), F.lit(0.0)))
    first = F.floor((F.least("u_a", "u_b") - half) / (2 * half) - F.col("r") / 2)
    last = F.ceil((F.greatest("u_a", "u_b") + half) / (2 * half) - F.col("r") / 2)
    rows = rows.withColumn("last", last).withColumn("q", F.explode(F.sequence(first, last)))
    middle, weight = 2 * half * (F.col("q") + F.col("r") / 2), F.col("opens") * (F.col("high") - F.col("low")) / (2 * half * step)
    right, left = ([middle + sign * F.col(f"half_{e}") - F.col(f"u_{e}") for e in "ab"] for sign in (1, -1))
    part = weight * (_positive(*right) - _positive(*left))
    beyond = F.when(F.col("q") == F.col("last"), weight * (F.col("half_a") + F.col("half_b"))).otherwise(0.0)
    cells = rows.groupBy(key, "r", "q").agg(F.sum(part).alias("part"), F.sum(beyond).alias("beyond"))
    along = Window.partitionBy(key, "r").orderBy("q")
    cells = cells.withColumn("filled", F.sum("beyond").over(along)).withColumn("next", F.lead("q").over(along))
    met = cells.select(key, "q", "r", (F.col("part") + F.col("filled") - F.col("beyond")).alias("share"))
    between = cells.where((F.col("filled") > least) & (F.col("next") > F.col("q") + 1))
    between = between.select(key, F.explode(F.sequence(F.col("q") + 1, F.col("next") - 1)).alias("q"), "r", F.col("filled").alias("share"))
    whole = F.when(F.abs(F.col("share") - 1) < 1e-9, 1.0).otherwise(F.col("share"))
    return met.union(between).where(F.col("share") > least).select(key, F.col("q").cast("int"), F.col("r").cast("int"), whole.alias("share"))
