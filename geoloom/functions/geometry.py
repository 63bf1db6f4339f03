"""Geometry as plain Spark structs, and the expressions that work on it.

A geometry column is a struct::

    kind  string                                  -- POINT, LINESTRING, POLYGON, MULTI...
    parts array<array<array<struct<x, y>>>>       -- part -> ring (or line) -> vertex
    xmin, ymin, xmax, ymax double                 -- bounds, null when empty

Every kind is normalized to the same three-level nesting, so one set of
expressions serves points, lines and polygons.  Bounds sit beside the vertices,
so Catalyst can prune the vertex arrays away from jobs that only need bounds,
and comparisons on the bounds reach the Parquet scan as pushed filters.

All predicates use one orientation formula and no tolerance::

    orient(a, b, p) = (b.x - a.x) * (p.y - a.y) - (p.x - a.x) * (b.y - a.y)

The functions below build SQL text for higher-order functions (``aggregate``,
``exists``, ``transform``); they take column names or SQL expressions and return
either SQL text (``*_sql``) or a ``Column``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

VERTEX = "struct<x:double,y:double>"
PARTS = f"array<array<array<{VERTEX}>>>"
EDGE = "struct<ax:double,ay:double,bx:double,by:double>"

KINDS = ("POINT", "LINESTRING", "POLYGON", "MULTIPOINT", "MULTILINESTRING", "MULTIPOLYGON")

# One WKT number, in the forms JSON also accepts.
_NUM = r"-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][-+]?[0-9]+)?"
_PAIR = rf"({_NUM})\s+({_NUM})"


def _q(name: str) -> str:
    """Quote a column name for use inside SQL text (dotted names stay paths)."""
    if name.startswith("(") or "`" in name:
        return name
    return ".".join(f"`{p}`" for p in name.split("."))


def materialize(df, cols: dict):
    """Add columns computed once per row, behind a barrier the optimizer keeps.

    The columns are produced by a generator (``inline`` of a one-element
    array), so later filters on them are not pushed below it and the
    expressions are never copied into other predicates: large geometry
    expressions are evaluated exactly once per row.
    """
    s = F.struct(*[c.alias(n) for n, c in cols.items()])
    return df.select("*", F.inline(F.array(s)))


# --------------------------------------------------------------------------- WKT


def _let(value: str, var: str, body: str) -> str:
    """SQL text evaluating ``value`` once and binding it to ``var`` inside ``body``."""
    return f"element_at(transform(array({value}), {var} -> {body}), 1)"


def _word_sql(w: str) -> str:
    return f"upper(regexp_extract(trim({w}), '^([A-Za-z]+)', 1))"


# A number that WKT allows and JSON doesn't: a plus sign, or no digit on one side of the point.
_LOOSE = r"(^|[\\s(,])[+]|(^|[^0-9])[.]|[.]([^0-9]|$)"


def _json_numbers(text: str) -> str:
    """SQL text that rewrites ``+5``, ``.5`` and ``5.`` as ``5``, ``0.5`` and ``5.0``."""
    unsigned = rf"regexp_replace({text}, '(^|[\\s(,])[+]', '$1')"
    return f"regexp_replace(regexp_replace({unsigned}, '(^|[^0-9])[.]([0-9])', '$10.$2'), '[.]([^0-9]|$)', '.0$1')"


def _parts_sql(wkt: str) -> str:
    """SQL text of the normalized parts array; null when the text is malformed.

    Coordinate pairs become JSON objects, parentheses become brackets, and the
    result is wrapped in one more array so that trailing text after the
    geometry makes the JSON invalid; ``from_json`` then reads the nesting the
    type word calls for.
    """
    w = _q(wkt)
    v = VERTEX
    pair = _PAIR.replace("\\", "\\\\")
    body = _let(f"trim(regexp_replace(trim({w}), '^[A-Za-z]+', ''))", "raw", f"IF(raw RLIKE '{_LOOSE}', {_json_numbers('raw')}, raw)")
    json = (
        "concat('[', translate(regexp_replace(t.b, '" + pair + "', '{\"x\":$1,\"y\":$2}'), '()', '[]'), ']')"
    )

    def parsed(schema: str, var: str, test: str, result: str) -> str:
        return _let(f"element_at(from_json(t.j, 'array<{schema}>'), 1)", var, f"IF({test}, {result}, NULL)")

    rings_ok = "(size({a}) > 0 AND forall({a}, r -> size(r) > 0))"
    kinds = ", ".join(repr(k) for k in KINDS)
    case = f"""CASE
      WHEN t.w NOT IN ({kinds}) THEN NULL
      WHEN upper(t.b) = 'EMPTY' THEN array()
      WHEN NOT (t.b RLIKE '^[-+0-9.eE\\\\s,()]*$') THEN NULL
      WHEN t.w = 'POINT' THEN {parsed(f"array<{v}>", "a", "size(a) = 1", "array(array(a))")}
      WHEN t.w = 'LINESTRING' THEN {parsed(f"array<{v}>", "a", "size(a) > 0", "array(array(a))")}
      WHEN t.w = 'POLYGON' THEN {parsed(f"array<array<{v}>>", "a", rings_ok.format(a="a"), "array(a)")}
      WHEN t.w = 'MULTILINESTRING' THEN
        {parsed(f"array<array<{v}>>", "a", rings_ok.format(a="a"), "transform(a, l -> array(l))")}
      WHEN t.w = 'MULTIPOINT' THEN coalesce(
        {parsed(f"array<array<{v}>>", "a", "size(a) > 0 AND forall(a, q -> size(q) = 1)", "transform(a, q -> array(q))")},
        {parsed(f"array<{v}>", "a", "size(a) > 0", "transform(a, q -> array(array(q)))")})
      WHEN t.w = 'MULTIPOLYGON' THEN
        {parsed(f"array<array<array<{v}>>>", "a", "size(a) > 0 AND forall(a, q -> " + rings_ok.format(a="q") + ")", "a")}
    END"""
    bound = _let(
        f"named_struct('w', {_word_sql(w)}, 'b', {body})",
        "t0",
        _let(f"named_struct('w', t0.w, 'b', t0.b, 'j', {json.replace('t.b', 't0.b')})", "t", case),
    )
    return f"IF({w} IS NULL, NULL, {bound})"


def _all_vertices_sql(parts: str) -> str:
    return f"flatten(flatten({parts}))"


def _vertices_ok_sql(parts: str) -> str:
    return f"forall({_all_vertices_sql(parts)}, v -> v IS NOT NULL AND v.x IS NOT NULL AND v.y IS NOT NULL)"


def parse_wkt(wkt: str) -> Column:
    """Geometry struct from a WKT text column; null for null or malformed text.

    ``EMPTY`` geometries parse to a struct with no parts and null bounds.  The
    text is rewritten into JSON with ``regexp_replace`` and read with
    ``from_json``, so parsing is linear in the text and stays in the JVM.
    """
    parts = _parts_sql(wkt)
    word = _word_sql(_q(wkt))
    p = "_p"
    verts = _all_vertices_sql(p)
    body = f"""
    named_struct(
      'kind', {word},
      'parts', {p},
      'xmin', array_min(transform({verts}, v -> v.x)),
      'ymin', array_min(transform({verts}, v -> v.y)),
      'xmax', array_max(transform({verts}, v -> v.x)),
      'ymax', array_max(transform({verts}, v -> v.y)))"""
    # bind the parsed parts once through a one-element transform
    sql = f"""element_at(transform(array({parts}), {p} ->
        IF({p} IS NULL OR NOT {_vertices_ok_sql(p)}, NULL, {body})), 1)"""
    return F.expr(sql)


def wkt_report(wkt: str) -> Column:
    """struct<parsed, kind, is_empty, vertex_count> describing a WKT text.

    parsed is null for null text, false for malformed text; the other fields
    are null unless the text parsed.
    """
    def report(g: Column) -> Column:
        known = F.struct(
            F.lit(True).alias("parsed"),
            g["kind"].alias("kind"),
            (F.size(g["parts"]) == 0).alias("is_empty"),
            vertex_count(g).alias("vertex_count"),
        )
        malformed = F.struct(
            F.lit(False).alias("parsed"),
            F.lit(None).cast("string").alias("kind"),
            F.lit(None).cast("boolean").alias("is_empty"),
            F.lit(None).cast("int").alias("vertex_count"),
        )
        return F.when(g.isNotNull(), known).otherwise(malformed)

    # the text is parsed once: a one-element transform binds its geometry
    return F.when(F.col(wkt).isNotNull(), F.transform(F.array(parse_wkt(wkt)), report)[0])


def point(x, y) -> Column:
    """Point geometry from two coordinate columns."""
    xc = F.col(x) if isinstance(x, str) else x
    yc = F.col(y) if isinstance(y, str) else y
    v = F.struct(xc.alias("x"), yc.alias("y"))
    return F.struct(
        F.lit("POINT").alias("kind"),
        F.array(F.array(F.array(v))).alias("parts"),
        xc.alias("xmin"),
        yc.alias("ymin"),
        xc.alias("xmax"),
        yc.alias("ymax"),
    )


def vertex_count(g: Column) -> Column:
    """Number of coordinate positions, closing vertices included."""
    return F.aggregate(F.flatten(g["parts"]), F.lit(0), lambda acc, ring: acc + F.size(ring))


def is_areal(g: Column) -> Column:
    return g["kind"].isin("POLYGON", "MULTIPOLYGON")


def is_nonempty(g: Column) -> Column:
    return g.isNotNull() & (F.size(g["parts"]) > 0)


def box_ring(xmin, ymin, xmax, ymax) -> Column:
    """Closed counter-clockwise ring of a rectangle."""
    c = [F.col(v) if isinstance(v, str) else v for v in (xmin, ymin, xmax, ymax)]
    x0, y0, x1, y1 = c

    def v(x, y):
        return F.struct(x.alias("x"), y.alias("y"))

    return F.array(v(x0, y0), v(x1, y0), v(x1, y1), v(x0, y1), v(x0, y0))


def box_geometry(xmin, ymin, xmax, ymax) -> Column:
    """Polygon geometry of a rectangle given by its bounds."""
    c = [F.col(v) if isinstance(v, str) else v for v in (xmin, ymin, xmax, ymax)]
    return F.struct(
        F.lit("POLYGON").alias("kind"),
        F.array(F.array(box_ring(*c))).alias("parts"),
        c[0].alias("xmin"),
        c[1].alias("ymin"),
        c[2].alias("xmax"),
        c[3].alias("ymax"),
    )


# ------------------------------------------------------------------------- edges


def edges_sql(parts: str, closed: bool = True) -> str:
    """SQL text: array of edges (ax, ay, bx, by) of all rings or lines.

    closed=True adds the edge from the last vertex back to the first, which is
    zero-length for a properly closed ring; closed=False gives line segments.
    A one-vertex line gives one zero-length segment.
    """
    rings = f"filter(flatten({_q(parts)}), r -> size(r) > 0)"
    if closed:
        idx = "sequence(0, size(r) - 1)"
        nxt = "r[(i + 1) % size(r)]"
    else:
        idx = "sequence(0, greatest(size(r) - 2, 0))"
        nxt = "r[least(i + 1, size(r) - 1)]"
    return (
        f"flatten(transform({rings}, r -> transform({idx}, i -> "
        f"named_struct('ax', r[i].x, 'ay', r[i].y, 'bx', {nxt}.x, 'by', {nxt}.y))))"
    )


def _orient(ax, ay, bx, by, px, py) -> str:
    return f"(({bx} - {ax}) * ({py} - {ay}) - ({px} - {ax}) * ({by} - {ay}))"


def point_location_sql(px: str, py: str, edges: str, crossed: str = "0") -> str:
    """SQL text: 1 inside, 0 on the boundary, -1 outside (even-odd over all rings).

    Holes and multiple parts come out right because every ring's edges take
    part in one crossing count, which starts at ``crossed``.  An edges expression
    that is not a plain column is evaluated once and bound.
    """
    if not edges.replace("_", "").replace("`", "").replace(".", "").isalnum():
        return _let(edges, "_es", point_location_sql(px, py, "_es", crossed))
    o = _orient("e.ax", "e.ay", "e.bx", "e.by", px, py)
    on_edge = (
        f"exists({edges}, e -> {o} = 0 AND {px} BETWEEN least(e.ax, e.bx) AND greatest(e.ax, e.bx) "
        f"AND {py} BETWEEN least(e.ay, e.by) AND greatest(e.ay, e.by))"
    )
    crossings = (
        f"aggregate({edges}, {crossed}, (acc, e) -> acc + IF(((e.ay > {py}) <> (e.by > {py})) "
        f"AND ((e.by > e.ay) = ({o} > 0)), 1, 0))"
    )
    return f"(CASE WHEN {on_edge} THEN 0 WHEN {crossings} % 2 = 1 THEN 1 ELSE -1 END)"


def segments_touch_sql(s: str, e: str) -> str:
    """SQL text: closed segments s=(ax,ay,bx,by) and e=(ax,ay,bx,by) share a point."""
    d1 = _orient(f"{e}.ax", f"{e}.ay", f"{e}.bx", f"{e}.by", f"{s}.ax", f"{s}.ay")
    d2 = _orient(f"{e}.ax", f"{e}.ay", f"{e}.bx", f"{e}.by", f"{s}.bx", f"{s}.by")
    d3 = _orient(f"{s}.ax", f"{s}.ay", f"{s}.bx", f"{s}.by", f"{e}.ax", f"{e}.ay")
    d4 = _orient(f"{s}.ax", f"{s}.ay", f"{s}.bx", f"{s}.by", f"{e}.bx", f"{e}.by")

    def within(seg, px, py):
        return (
            f"({px} BETWEEN least({seg}.ax, {seg}.bx) AND greatest({seg}.ax, {seg}.bx) "
            f"AND {py} BETWEEN least({seg}.ay, {seg}.by) AND greatest({seg}.ay, {seg}.by))"
        )

    return (
        f"((signum({d1}) * signum({d2}) < 0 AND signum({d3}) * signum({d4}) < 0)"
        f" OR ({d1} = 0 AND {within(e, f'{s}.ax', f'{s}.ay')})"
        f" OR ({d2} = 0 AND {within(e, f'{s}.bx', f'{s}.by')})"
        f" OR ({d3} = 0 AND {within(s, f'{e}.ax', f'{e}.ay')})"
        f" OR ({d4} = 0 AND {within(s, f'{e}.bx', f'{e}.by')}))"
    )


def edges_touch_box_sql(e: str, xmin: str, ymin: str, xmax: str, ymax: str) -> str:
    """SQL text: the bounding box of edge e overlaps a closed box."""
    return (
        f"(least({e}.ax, {e}.bx) <= {xmax} AND greatest({e}.ax, {e}.bx) >= {xmin} "
        f"AND least({e}.ay, {e}.by) <= {ymax} AND greatest({e}.ay, {e}.by) >= {ymin})"
    )


def turned_edges_sql(parts: str) -> str:
    """SQL text: ring edges (ax, ay, bx, by) and ``side``: 1 with the shape on their right, going from a to b, -1 on their left.

    Ring direction does not matter: a part's first ring bounds it from outside, the others are holes.
    """
    p = _q(parts)
    nxt = "r[(i + 1) % size(r)]"
    cross = f"(r[i].x - r[0].x) * ({nxt}.y - r[0].y) - ({nxt}.x - r[0].x) * (r[i].y - r[0].y)"
    side = f"-signum(aggregate(sequence(0, size(r) - 1), 0D, (s, i) -> s + {cross})) * IF(k = 0, 1D, -1D)"
    edges = f"transform(sequence(0, size(r) - 1), i -> named_struct('ax', r[i].x, 'ay', r[i].y, 'bx', {nxt}.x, 'by', {nxt}.y, 'side', _side))"
    ring = _let("part[k]", "r", _let(side, "_side", edges))
    return f"flatten(flatten(transform(filter({p}, part -> size(part) > 0), part -> transform(filter(sequence(0, size(part) - 1), k -> size(part[k]) > 0), k -> {ring}))))"


def part_firsts_sql(parts: str) -> str:
    """SQL text: first vertex of every part's first ring or line."""
    return f"transform(filter({_q(parts)}, p -> size(p) > 0 AND size(p[0]) > 0), p -> p[0][0])"


def areal_wkt(geom: str) -> Column:
    """A geometry of polygons as MULTIPOLYGON text; null for null and other kinds."""
    ring = "concat('(', array_join(transform(r, v -> concat(v.x, ' ', v.y)), ', '), ')')"
    part = f"concat('(', array_join(transform(p, r -> {ring}), ', '), ')')"
    g = F.col(geom)
    text = F.expr(f"concat('MULTIPOLYGON (', array_join(transform({_q(geom)}.parts, p -> {part}), ', '), ')')")
    return F.when(is_areal(g), F.when(is_nonempty(g), text).otherwise("MULTIPOLYGON EMPTY"))


# ---------------------------------------------------------------- area, centroid


def area_centroid(geom: str) -> Column:
    """struct<area, cx, cy>: planar area and area-weighted centre of a polygon.

    Holes subtract, parts add, ring direction does not matter.  Sums run
    relative to the first vertex, which keeps precision for small shapes far
    from the origin.  A shape without area has area 0 and the
    middle of its bounds.  Null for empty or non-areal geometries.
    """
    g = _q(geom)
    ox, oy = f"{g}.parts[0][0][0].x", f"{g}.parts[0][0][0].y"
    cross = (
        f"((r[i].x - {ox}) * (r[(i + 1) % size(r)].y - {oy}) - (r[(i + 1) % size(r)].x - {ox}) * (r[i].y - {oy}))"
    )
    idx = "sequence(0, size(r) - 1)"
    ring_stats = (
        f"named_struct("
        f"'c2', aggregate({idx}, 0D, (acc, i) -> acc + {cross}),"
        f"'sx', aggregate({idx}, 0D, (acc, i) -> acc + ((r[i].x - {ox}) + (r[(i + 1) % size(r)].x - {ox})) * {cross}),"
        f"'sy', aggregate({idx}, 0D, (acc, i) -> acc + ((r[i].y - {oy}) + (r[(i + 1) % size(r)].y - {oy})) * {cross}))"
    )
    rings = (
        f"flatten(transform({g}.parts, p -> transform(filter(sequence(0, size(p) - 1), k -> size(p[k]) > 0), "
        f"k -> struct(IF(k = 0, 1D, -1D) AS s, transform(array(p[k]), r -> {ring_stats})[0] AS st))))"
    )
    sql = f"""transform(array({rings}), rs -> named_struct(
        'area', aggregate(rs, 0D, (a, q) -> a + q.s * abs(q.st.c2) / 2),
        'nx', aggregate(rs, 0D, (a, q) -> a + q.s * signum(q.st.c2) * q.st.sx / 6),
        'ny', aggregate(rs, 0D, (a, q) -> a + q.s * signum(q.st.c2) * q.st.sy / 6)))[0]"""
    centre = f"""IF(s.area = 0,
        named_struct('area', 0D, 'cx', ({g}.xmin + {g}.xmax) / 2, 'cy', ({g}.ymin + {g}.ymax) / 2),
        named_struct('area', s.area, 'cx', s.nx / s.area + {ox}, 'cy', s.ny / s.area + {oy}))"""
    g = F.col(geom)
    return F.when(is_nonempty(g) & is_areal(g), F.expr(_let(sql, "s", centre)))
