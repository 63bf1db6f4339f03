"""Spatial joins as equi-joins on a regular grid.

Spark has no spatial join strategy: a join on a geometric predicate alone plans
as a nested loop.  Every join here instead gives both sides integer grid keys,
lets Catalyst plan an ordinary hash join on them, and runs the exact predicate
only on the candidates that share a cell.

Areas are exploded into cells.  A cell keeps only the edges near it, and the
heights at which the boundary further right turns: with both, a crossing count
from any point in the cell comes out as it would over the whole boundary.  A cell
that no edge is near lies wholly inside or outside; outside cells are dropped.

Points in polygons
    A point has exactly one cell, so a (point, polygon) pair is produced at most
    once and no ``distinct`` is needed.

Shapes against areas
    Both sides are exploded into the cells their bounds cover.  A pair is tested
    only in the cell holding the lower-left corner of the intersection of the
    two bounds, so each pair is produced once.

Cell sizes are powers of two, so cell edges fall on exact binary fractions.  One
aggregate over the areas gives an upper bound for the cells and edges that the
exploded side will hold.  It is broadcast only within a fixed limit; beyond it both
sides shuffle on the cell key.  Then a sample of the points shows which cells are
crowded, and those are halved each way as often as it takes, so that a city is worked
on by many tasks and each of its points meets fewer edges.  Points that share one
place stay in one cell, which adaptive execution splits.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geoloom.functions import geometry as G
from geoloom.session import stored

# Largest exploded side that is broadcast: cells, and edges over all cells.
BROADCAST_MAX_CELLS = 200_000
BROADCAST_MAX_EDGES = 2_000_000
# A cell with more than this share of the points is crowded; so there are fewer than 1000.
CROWDED_SHARE = 0.001
# How often a crowded cell is halved at most.
HALVINGS = 5


@dataclass(frozen=True)
class GridPlan:
    """Cell size, whether the areas' cells are broadcast, and else the share of points sampled to find crowded cells."""

    cell: float
    broadcast: bool
    sample: float = 0.01


@dataclass(frozen=True)
class _Boxes:
    """Number of boxes and the sums of their w * h and w + h."""

    n: int
    wh: float
    wph: float

    def cells(self, sizes: list[float], reach: int) -> float:
        """Upper bound for the cells, ``reach`` cells wide, that the boxes meet: (w/c + reach + 1)(h/c + reach + 1) each."""
        k = reach + 1
        return sum(self.wh / (c * c) + k * self.wph / c + k * k * self.n for c in sizes)


@dataclass(frozen=True)
class _Extent:
    """What one pass over the areas tells: their boxes, their edges' boxes, the bounds of all."""

    shapes: _Boxes
    edges: _Boxes
    bounds: tuple[float, float, float, float]

    def cell(self, per_shape: int = 32) -> float:
        """The smallest power of two that keeps the cells within ``per_shape`` for each shape, plus slack."""
        sizes = (2.0**k for k in range(-12, 9))
        return next((c for c in sizes if self.shapes.cells([c], 1) <= per_shape * self.shapes.n + 1024), 2.0**8)

    def fits(self, sizes: list[float], reach: int) -> bool:
        return self.shapes.cells(sizes, reach) <= BROADCAST_MAX_CELLS and self.edges.cells(sizes, reach) <= BROADCAST_MAX_EDGES


def _extent(areas: DataFrame, geom: str) -> _Extent:
    g = F.col(geom)
    edges = G.materialize(areas.where(g["xmin"].isNotNull()).select(geom), {"_edges": F.expr(G.edges_sql(f"{geom}.parts"))})

    def total(size: str) -> Column:
        return F.sum(F.expr(f"aggregate(_edges, 0D, (a, e) -> a + {size})"))

    w, h, dx, dy = g["xmax"] - g["xmin"], g["ymax"] - g["ymin"], "abs(e.bx - e.ax)", "abs(e.by - e.ay)"
    row = edges.agg(
        F.count(F.lit(1)), F.sum(w * h), F.sum(w + h), F.sum(F.size("_edges")), total(f"{dx} * {dy}"), total(f"({dx} + {dy})"),
        F.min(g["xmin"]), F.min(g["ymin"]), F.max(g["xmax"]), F.max(g["ymax"]),
    ).first()
    v = [x or 0 for x in row]
    return _Extent(_Boxes(*v[:3]), _Boxes(*v[3:6]), tuple(v[6:]))


def plan_grid(polys: DataFrame, geom: str = "geometry") -> GridPlan:
    """Choose the cell size and the join strategy for points from one pass over the shapes."""
    extent = _extent(polys, geom)
    cell = extent.cell()
    return GridPlan(cell, extent.fits([cell], 1))


def _area_cells(areas: DataFrame, geom: str, keep: list[str], sizes: list[float], reach: int) -> DataFrame:
    """Explode areal shapes into boxes ``reach`` cells wide, at every size.

    Output columns: ``keep``; ``level``, ``gx``, ``gy``: the box; ``_x0`` to
    ``_y1``: its bounds; ``full``: it lies wholly inside the shape; ``edges``: those
    whose bounds meet it; ``turns``: see below; ``firsts``: first vertices of the
    shape's parts in it.  Boxes wholly outside are dropped.

    A chain of edges right of the box crosses a ray to the right an odd number of
    times exactly if one of its two ends is above the ray.  So of all edges there
    only those heights count that occur an odd number of times (``turns``), and
    those above the box are alike.
    """
    g = F.col(geom)
    df = areas.where(G.is_areal(g) & G.is_nonempty(g)).select(*keep, *[g[b].alias(f"_{b}") for b in ("xmin", "ymin", "xmax", "ymax")], g["parts"].alias("_parts"))
    df = G.materialize(df, {"_edges": F.expr(G.edges_sql("_parts")), "_firsts": F.expr(G.part_firsts_sql("_parts"))}).drop("_parts")
    df = df.select("*", F.posexplode(F.array(*map(F.lit, sizes))).alias("level", "_c"))
    for key, lo, hi in (("gx", "_xmin", "_xmax"), ("gy", "_ymin", "_ymax")):
        df = df.withColumn(key, F.explode(F.sequence(F.floor(F.col(lo) / F.col("_c")) - (reach - 1), F.floor(F.col(hi) / F.col("_c")))))
    df = G.materialize(df, {"_x0": F.expr("gx * _c"), "_y0": F.expr("gy * _c"), "_x1": F.expr(f"(gx + {reach}) * _c"), "_y1": F.expr(f"(gy + {reach}) * _c")})
    return _local(df, "array()").select(*keep, "level", "gx", "gy", "_x0", "_y0", "_x1", "_y1", "full", "edges", "turns", "firsts")


def _local(df: DataFrame, beyond: str) -> DataFrame:
    """Add what the box _x0 to _y1 needs of ``_edges`` and ``_firsts``, as :func:`_area_cells` tells, and drop boxes outside.

    ``beyond``: turns known already, of edges further right that ``_edges`` leaves out.
    """
    right = "filter(_edges, e -> least(e.ax, e.bx) > _x1 AND greatest(e.ay, e.by) >= _y0 AND least(e.ay, e.by) <= _y1)"
    heights = f"filter(concat({beyond}, flatten(transform({right}, e -> array(e.ay, e.by)))), y -> y > _y0)"
    heights = f"array_sort(transform({heights}, y -> IF(y > _y1, double('Infinity'), y)))"
    odd = f"aggregate({heights}, cast(array() AS array<double>), (a, y) -> IF(get(a, size(a) - 1) <=> y, slice(a, 1, size(a) - 1), concat(a, array(y))))"
    df = G.materialize(
        df,
        {
            "edges": F.expr(f"filter(_edges, e -> {G.edges_touch_box_sql('e', '_x0', '_y0', '_x1', '_y1')})"),
            "turns": F.expr(odd),
            "firsts": F.expr("filter(_firsts, v -> v.x BETWEEN _x0 AND _x1 AND v.y BETWEEN _y0 AND _y1)"),
        },
    )
    df = df.withColumn("full", F.expr("size(edges) = 0 AND size(filter(turns, y -> y > (_y0 + _y1) / 2)) % 2 = 1"))
    return df.where(F.col("full") | (F.size("edges") > 0))


def _location_sql(x: str, y: str) -> str:
    """SQL text: where a point in a cell lies; 1 inside, 0 on the boundary, -1 outside the cell's shape."""
    return G.point_location_sql(x, y, "edges", crossed=f"size(filter(turns, _turn -> _turn > {y}))")


def polygon_cells(polys: DataFrame, geom: str, cell: float, keep: list[str]) -> DataFrame:
    """Areal shapes by grid cell, for joins with points on ``gx``, ``gy``; :func:`in_polygon` tests the pairs."""
    return _area_cells(polys, geom, keep, [float(cell)], 1).select(*keep, "gx", "gy", "full", "edges", "turns")


def in_polygon(x: str, y: str, boundary: bool = False) -> Column:
    """Whether a point joined with a row of :func:`polygon_cells` lies inside the shape (or on its boundary)."""
    return F.col("full") | (F.expr(_location_sql(f"`{x}`", f"`{y}`")) >= (0 if boundary else 1))


def crowded_cells(points: DataFrame, x: str, y: str, plan: GridPlan) -> DataFrame:
    """gx, gy of each cell that holds more than ``CROWDED_SHARE`` of the points, and ``_depth``: how often to halve it.

    That is until no part is crowded, or until halving no longer helps, as most points share one place.
    """
    least = plan.cell / 2**HALVINGS
    spots = points.sample(plan.sample, seed=0).select(F.floor(F.col(x) / least).alias("gx"), F.floor(F.col(y) / least).alias("gy")).dropna()
    spots = stored(spots.groupBy("gx", "gy").agg(F.count("*").alias("n")), "crowds")
    limit = CROWDED_SHARE * (spots.agg(F.sum("n")).first()[0] or 0)
    whole = [F.shiftright(g, HALVINGS).alias(g) for g in ("gx", "gy")]
    parts = spots.select("n", *whole, F.posexplode(F.array(*[F.struct(*[F.shiftright(g, HALVINGS - d).alias(g) for g in ("gx", "gy")]) for d in range(HALVINGS + 1)])).alias("_depth", "part"))
    most = parts.groupBy("gx", "gy", "_depth", "part").agg(F.sum("n").alias("n")).groupBy("gx", "gy", "_depth").agg(F.max("n").alias("n"))
    cells = most.groupBy("gx", "gy").agg(F.array_sort(F.collect_list(F.struct("_depth", "n"))).alias("most"))
    enough = F.greatest(F.lit(limit), F.element_at("most", -1)["n"])
    return cells.where(F.col("most")[0]["n"] > limit).select("gx", "gy", F.filter("most", lambda m: m["n"] <= enough)[0]["_depth"].alias("_depth"))


def _to_parts(points: DataFrame, cells: DataFrame, crowded: DataFrame, cell: float, keep: list[str], x: str, y: str) -> tuple[DataFrame, DataFrame]:
    """Points and the areas' cells, both with _depth, gx and gy of the part of a crowded cell they are in; other cells stay whole."""
    crowded = F.broadcast(crowded)  # fewer than 1 / CROWDED_SHARE rows
    points, cells = (side.join(crowded, ["gx", "gy"], "left").withColumn("_depth", F.coalesce("_depth", F.lit(0))) for side in (points, cells))
    size = F.expr(f"{cell!r}D / shiftleft(1, _depth)")
    points = points.withColumns({"gx": F.floor(F.col(x) / size), "gy": F.floor(F.col(y) / size)})
    cells = cells.select(*keep, "_depth", size.alias("_size"), F.col("edges").alias("_edges"), F.col("turns").alias("_turns"), "gx", "gy")
    for g in ("gx", "gy"):
        cells = cells.withColumn(g, F.explode(F.expr(f"sequence(shiftleft({g}, _depth), shiftleft({g} + 1, _depth) - 1)")))
    box = {"_x0": "gx * _size", "_y0": "gy * _size", "_x1": "(gx + 1) * _size", "_y1": "(gy + 1) * _size", "_firsts": "cast(array() AS array<struct<x: double, y: double>>)"}
    cells = _local(G.materialize(cells, {name: F.expr(v) for name, v in box.items()}), "_turns")
    return points, cells.select(*keep, "_depth", "gx", "gy", "full", "edges", "turns")


def points_in_polygons(
    points: DataFrame,
    polys: DataFrame,
    *,
    keep: list[str],
    x: str = "x",
    y: str = "y",
    geom: str = "geometry",
    boundary: bool = False,
    plan: GridPlan | None = None,
) -> DataFrame:
    """Inner join of points with the areal shapes that hold them.

    ``boundary=False`` keeps a pair only when the point is strictly inside
    (contains / within); ``boundary=True`` also keeps points on the boundary
    (intersects).  Points in holes are outside; a point on a shared border
    matches every shape whose closure holds it.  Returns the point columns plus
    ``keep`` from the shapes.
    """
    plan = plan or plan_grid(polys, geom)
    c = float(plan.cell)
    cells = polygon_cells(polys, geom, c, keep)
    pts = points.where(F.col(x).isNotNull() & F.col(y).isNotNull()).withColumn(
        "gx", F.floor(F.col(x) / c)
    ).withColumn("gy", F.floor(F.col(y) / c))
    on = ["gx", "gy"]
    if plan.broadcast:
        cells = F.broadcast(cells)
    else:
        pts, cells = _to_parts(pts, cells, crowded_cells(points, x, y, plan), c, keep, x, y)
        on = ["_depth", *on]
    j = pts.join(cells, on, "inner")
    return j.where(in_polygon(x, y, boundary)).drop(*on, "full", "edges", "turns")


def shape_cells(df: DataFrame, geom: str, cell: float) -> DataFrame:
    """Explode shapes into the grid cells their bounds cover (columns gx, gy)."""
    c = float(cell)
    g = F.col(geom)
    return (
        df.where(G.is_nonempty(g))
        .withColumn("gx", F.explode(F.sequence(F.floor(g["xmin"] / c), F.floor(g["xmax"] / c))))
        .withColumn("gy", F.explode(F.sequence(F.floor(g["ymin"] / c), F.floor(g["ymax"] / c))))
    )


def shapes_intersecting(
    shapes: DataFrame,
    areas: DataFrame,
    *,
    keep: list[str],
    geom: str = "geometry",
    area_geom: str = "area_geometry",
    plan: GridPlan | None = None,
) -> DataFrame:
    """Inner join of shapes (points, lines or polygons) with the areas they touch.

    A pair is kept when the two closed shapes share at least one point, so a
    line crossing an area with no vertex inside it still matches, and a shape
    wholly inside an area's hole does not.  Returns the shape columns plus
    ``keep`` from the areas.

    Each area cell carries the area's edges that touch it and those in its row
    band, and a flag for cells wholly inside the area.  A shape whose bounds
    fit in its reference cell is decided from that cell alone (no edge test at
    all in an inside cell), so the work per pair does not grow with the length
    of the area's boundary; larger shapes use all of the area's edges.
    """
    if plan is None:
        extent = _extent(areas, area_geom)
        cell = extent.cell()
        # every cell of an area carries all of its edges
        plan = GridPlan(cell, extent.shapes.cells([cell], 1) * extent.edges.n <= BROADCAST_MAX_EDGES)
    c = float(plan.cell)
    a = areas.where(G.is_nonempty(F.col(area_geom))).select(*keep, F.col(area_geom))
    a = G.materialize(
        a,
        {
            "_a_edges": F.expr(G.edges_sql(f"{area_geom}.parts", closed=True)),
            "_a_firsts": F.expr(G.part_firsts_sql(f"{area_geom}.parts")),
        },
    )
    a = shape_cells(a, area_geom, c)
    box = dict(xmin=f"(gx * {c!r}D)", xmax=f"((gx + 1) * {c!r}D)", ymin=f"(gy * {c!r}D)", ymax=f"((gy + 1) * {c!r}D)")
    local = f"filter(_a_edges, e -> {G.edges_touch_box_sql('e', **box)})"
    band = (
        f"filter(_a_edges, e -> greatest(e.ay, e.by) >= {box['ymin']} AND least(e.ay, e.by) <= {box['ymax']}"
        f" AND greatest(e.ax, e.bx) >= {box['xmin']})"
    )
    centre = G.point_location_sql(f"((gx + 0.5D) * {c!r}D)", f"((gy + 0.5D) * {c!r}D)", "_a_edges")
    a = G.materialize(a, {"_local": F.expr(local), "_band": F.expr(band)})
    a = G.materialize(a, {"_inside": F.when(F.size("_local") > 0, F.lit(False)).otherwise(F.expr(centre) == 1)})
    if plan.broadcast:
        a = F.broadcast(a)
    s = shape_cells(shapes, geom, c)
    j = s.join(a, ["gx", "gy"], "inner")
    sg, ag = F.col(geom), F.col(area_geom)
    overlap = (sg["xmin"] <= ag["xmax"]) & (sg["xmax"] >= ag["xmin"]) & (sg["ymin"] <= ag["ymax"]) & (sg["ymax"] >= ag["ymin"])
    ref_x = F.greatest(sg["xmin"], ag["xmin"])
    ref_y = F.greatest(sg["ymin"], ag["ymin"])
    in_ref_cell = (F.floor(ref_x / c) == F.col("gx")) & (F.floor(ref_y / c) == F.col("gy"))
    j = j.where(overlap & in_ref_cell)
    # a shape inside the closed cell box can only meet area edges touching the
    # box, and its vertices only need the cell's row-band edges
    in_cell = (
        (sg["xmin"] >= F.col("gx") * c) & (sg["xmax"] <= (F.col("gx") + 1) * c)
        & (sg["ymin"] >= F.col("gy") * c) & (sg["ymax"] <= (F.col("gy") + 1) * c)
    )
    closed = G.is_areal(sg)
    s_edges = F.when(closed, F.expr(G.edges_sql(f"`{geom}`.parts", closed=True))).otherwise(
        F.expr(G.edges_sql(f"`{geom}`.parts", closed=False))
    )
    j = G.materialize(
        j,
        {
            "_s_edges": s_edges,
            "_s_firsts": F.expr(G.part_firsts_sql(f"`{geom}`.parts")),
            "_in_cell": in_cell,
            "_closed": closed,
        },
    )
    j = G.materialize(
        j,
        {
            "_touch_e": F.when(F.col("_in_cell"), F.col("_local")).otherwise(F.col("_a_edges")),
            "_pip_e": F.when(F.col("_in_cell"), F.col("_band")).otherwise(F.col("_a_edges")),
        },
    )
    test = (
        (F.col("_in_cell") & F.col("_inside"))
        | F.expr(
            f"""exists(_s_edges, s -> exists(_touch_e, e -> {G.segments_touch_sql('s', 'e')}))
            OR exists(_s_firsts, v -> {G.point_location_sql('v.x', 'v.y', '_pip_e')} >= 0)"""
        )
        | (F.col("_closed") & F.expr(f"exists(_a_firsts, v -> {G.point_location_sql('v.x', 'v.y', '_s_edges')} >= 0)"))
    )
    drop = ["gx", "gy", "_s_edges", "_s_firsts", "_a_edges", "_a_firsts", "_local", "_band", "_inside", "_in_cell", "_closed", "_touch_e", "_pip_e", area_geom]
    return j.where(test).drop(*drop)
