"""Spatial keys for layouts: geohash, S2 cell ids and Hilbert indexes.

Each key is one Spark expression.  Bit-by-bit steps are folded with
``aggregate`` over the bit index, so the expression size does not grow with
the key length or level.
"""

from __future__ import annotations


from pyspark.sql import Column
from pyspark.sql import functions as F

# Base-32 alphabet of geohash, in digit order.
GEOHASH_ALPHABET = "0123456789bcdefghjkmnpqrstuvwxyz"


def geohash(lon: str, lat: str, length: int = 2) -> Column:
    """Standard geohash of a point.

    Bits alternate, longitude first; each bit halves the current interval
    (starting from [-180, 180] and [-90, 90]) and a value equal to the midpoint
    takes the upper half.  Midpoints are exact binary fractions, so the
    comparisons are exact.  Five bits make one character.
    """
    nbits = 5 * length
    step = (
        "IF(k % 2 = 0, "
        f"IF(`{lon}` >= (s.x0 + s.x1) / 2, named_struct('x0', (s.x0 + s.x1) / 2, 'x1', s.x1, 'y0', s.y0, 'y1', s.y1, 'code', s.code * 2 + 1), "
        f"named_struct('x0', s.x0, 'x1', (s.x0 + s.x1) / 2, 'y0', s.y0, 'y1', s.y1, 'code', s.code * 2)), "
        f"IF(`{lat}` >= (s.y0 + s.y1) / 2, named_struct('x0', s.x0, 'x1', s.x1, 'y0', (s.y0 + s.y1) / 2, 'y1', s.y1, 'code', s.code * 2 + 1), "
        f"named_struct('x0', s.x0, 'x1', s.x1, 'y0', s.y0, 'y1', (s.y0 + s.y1) / 2, 'code', s.code * 2)))"
    )
    code = (
        f"aggregate(sequence(0, {nbits - 1}), named_struct('x0', -180D, 'x1', 180D, 'y0', -90D, 'y1', 90D, 'code', 0L), "
        f"(s, k) -> {step}).code"
    )
    chars = (
        f"concat_ws('', transform(sequence({length - 1}, 0, -1), i -> "
        f"substr('{GEOHASH_ALPHABET}', CAST(shiftright(c, 5 * i) & 31 AS INT) + 1, 1)))"
    )
    return F.expr(f"IF(`{lon}` IS NULL OR `{lat}` IS NULL, NULL, element_at(transform(array({code}), c -> {chars}), 1))")


def geohash_cell_bounds(code: str) -> tuple[float, float, float, float]:
    """Bounds (lon0, lat0, lon1, lat1) of a geohash string."""
    x0, x1, y0, y1 = -180.0, 180.0, -90.0, 90.0
    k = 0
    for ch in code:
        v = GEOHASH_ALPHABET.index(ch)
        for b in range(4, -1, -1):
            bit = (v >> b) & 1
            if k % 2 == 0:
                m = (x0 + x1) / 2
                x0, x1 = (m, x1) if bit else (x0, m)
            else:
                m = (y0 + y1) / 2
                y0, y1 = (m, y1) if bit else (y0, m)
            k += 1
    return x0, y0, x1, y1


# S2: Hilbert position of the (i, j) child for each orientation, and the
# orientation change after each position (swap = 1, invert = 2).
_S2_IJ_TO_POS = ((0, 1, 3, 2), (0, 3, 1, 2), (2, 3, 1, 0), (2, 1, 3, 0))
_S2_POS_TO_ORIENTATION = (1, 0, 0, 3)
_S2_MAX_LEVEL = 30


def _array2(values) -> str:
    return "array(" + ", ".join("array(" + ", ".join(str(v) for v in row) + ")" for row in values) + ")"


def s2_cell_id(lon: str, lat: str, level: int = 2) -> Column:
    """Id of the S2 cell of ``level`` holding a point, as a signed 64-bit integer.

    Unit-sphere point from latitude and longitude; cube face of the largest
    absolute component; face (u, v) through the quadratic projection to (s, t);
    leaf (i, j) by flooring; then the Hilbert position of the first ``level``
    bit pairs, with the standard orientation rules.
    """
    max_size = 1 << _S2_MAX_LEVEL
    p = (
        f"named_struct('x', cos(radians(`{lat}`)) * cos(radians(`{lon}`)), "
        f"'y', cos(radians(`{lat}`)) * sin(radians(`{lon}`)), 'z', sin(radians(`{lat}`)))"
    )
    face = (
        "named_struct('p', p, 'f', "
        "IF(abs(p.x) > abs(p.y), IF(abs(p.x) > abs(p.z), IF(p.x < 0, 3, 0), IF(p.z < 0, 5, 2)), "
        "IF(abs(p.y) > abs(p.z), IF(p.y < 0, 4, 1), IF(p.z < 0, 5, 2))))"
    )
    uv = (
        "named_struct('f', a.f, "
        "'u', CASE a.f WHEN 0 THEN a.p.y / a.p.x WHEN 1 THEN -a.p.x / a.p.y WHEN 2 THEN -a.p.x / a.p.z "
        "WHEN 3 THEN a.p.z / a.p.x WHEN 4 THEN a.p.z / a.p.y ELSE -a.p.y / a.p.z END, "
        "'v', CASE a.f WHEN 0 THEN a.p.z / a.p.x WHEN 1 THEN a.p.z / a.p.y WHEN 2 THEN -a.p.y / a.p.z "
        "WHEN 3 THEN a.p.y / a.p.x WHEN 4 THEN -a.p.x / a.p.y ELSE -a.p.x / a.p.z END)"
    )

    def st(x: str) -> str:
        return f"IF({x} >= 0, 0.5D * sqrt(1 + 3 * {x}), 1 - 0.5D * sqrt(1 - 3 * {x}))"

    def ij(x: str) -> str:
        return f"CAST(greatest(0, least({max_size - 1}, floor({max_size}D * {st(x)}))) AS BIGINT)"

    leaf = f"named_struct('f', b.f, 'i', {ij('b.u')}, 'j', {ij('b.v')})"
    shift = _S2_MAX_LEVEL - 1
    step = (
        f"named_struct('o', s.o ^ {_array2([_S2_POS_TO_ORIENTATION])}[0][pos], 'pos', s.pos * 4 + pos)"
    )
    bitpair = (
        f"CAST(((shiftright(c.i, {shift} - k) & 1) * 2 + (shiftright(c.j, {shift} - k) & 1)) AS INT)"
    )
    walk = (
        f"aggregate(sequence(0, {level - 1}), named_struct('o', c.f & 1, 'pos', 0L), "
        f"(s, k) -> element_at(transform(array({_array2(_S2_IJ_TO_POS)}[s.o][{bitpair}]), pos -> {step}), 1)).pos"
    )
    lsb = 1 << (2 * (_S2_MAX_LEVEL - level))
    cid = f"(shiftleft(CAST(c.f AS BIGINT), 61) | shiftleft({walk}, {61 - 2 * level}) | {lsb}L)"

    def let(value: str, var: str, body: str) -> str:
        return f"element_at(transform(array({value}), {var} -> {body}), 1)"

    sql = let(p, "p", let(face, "a", let(uv, "b", let(leaf, "c", cid))))
    return F.expr(f"IF(`{lon}` IS NULL OR `{lat}` IS NULL, NULL, {sql})")


def hilbert_index(x: str, y: str, order: int = 10) -> Column:
    """Distance along a Hilbert curve of ``order`` for integer cells 0 <= x, y < 2**order."""
    return F.expr(hilbert_index_sql(f"`{x}`", f"`{y}`", order))


def hilbert_index_sql(x: str, y: str, order: int) -> str:
    """SQL text of the Hilbert distance of integer cell (x, y) on a 2**order grid."""
    n = 1 << order
    # standard xy -> d: for s = n/2, n/4, ..., 1: rx = (x & s) > 0, ry = (y & s) > 0,
    # d += s*s*((3*rx) ^ ry), then rotate the quadrant.
    body = (
        "element_at(transform(array(named_struct('rx', IF((t.x & sz) > 0, 1, 0), 'ry', IF((t.y & sz) > 0, 1, 0))), b -> "
        "named_struct("
        "'x', IF(b.ry = 0, IF(b.rx = 1, " + str(n - 1) + " - t.y, t.y), t.x), "
        "'y', IF(b.ry = 0, IF(b.rx = 1, " + str(n - 1) + " - t.x, t.x), t.y), "
        "'d', t.d + CAST(sz AS BIGINT) * sz * ((3 * b.rx) ^ b.ry))), 1)"
    )
    sizes = f"transform(sequence({order - 1}, 0, -1), e -> CAST(shiftleft(1, e) AS INT))"
    return f"aggregate({sizes}, named_struct('x', CAST({x} AS INT), 'y', CAST({y} AS INT), 'd', 0L), (t, sz) -> {body}).d"
