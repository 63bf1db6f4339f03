"""A pointy-top hexagonal grid on an equirectangular plane.

Coordinates are mapped to the plane ``u = longitude * cos(ref_lat)``,
``v = latitude``.  Cell (q, r) (axial coordinates) is centred at
``u = s*sqrt(3)*(q + r/2)``, ``v = 1.5*s*r`` for circumradius ``s`` and holds
the points nearer its centre than any other; ties go to the smaller q, then r.
Its outline has six vertices at angles 90 + 60k degrees, distance s from the
centre in the plane, mapped back to longitude and latitude.

These cells are not H3 cells: they are a plain hexagonal lattice set by edge
length and reference latitude, so cell area drifts away from that latitude.
All functions are Spark expressions.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geoloom.functions import geometry as G


@dataclass(frozen=True)
class HexGrid:
    """Grid parameters: circumradius ``size`` in degrees of latitude, reference latitude."""

    size: float = 3.7 / 111.32
    ref_lat: float = 52.0

    @property
    def k(self) -> float:
        return math.cos(math.radians(self.ref_lat))

    def _lit(self, v: float) -> str:
        return f"{v!r}D"

    # ---------------------------------------------------------------- points

    def cell_of_sql(self, lon: str, lat: str) -> str:
        """SQL text: struct<q int, r int> of the cell holding a point.

        The plane coordinates and the lattice cell below the point are bound
        once; the nearest of its four corner centres wins, ties by (q, r).
        """
        s, k = self.size, self.k
        sq3 = math.sqrt(3.0)
        base = (
            f"named_struct('u', {lon} * {self._lit(k)}, 'v', {lat}, "
            f"'q0', CAST(floor({lon} * {self._lit(k)} / {self._lit(s * sq3)} - {lat} / {self._lit(3.0 * s)}) AS INT), "
            f"'r0', CAST(floor({lat} / {self._lit(1.5 * s)}) AS INT))"
        )
        cand = []
        for dq in (0, 1):
            for dr in (0, 1):
                q, r = f"(t.q0 + {dq})", f"(t.r0 + {dr})"
                cu = f"({self._lit(s * sq3)} * ({q} + {r} / 2.0D))"
                cv = f"({self._lit(1.5 * s)} * {r})"
                d2 = f"((t.u - {cu}) * (t.u - {cu}) + (t.v - {cv}) * (t.v - {cv}))"
                cand.append(f"named_struct('d2', {d2}, 'q', {q}, 'r', {r})")
        best = f"array_min(array({', '.join(cand)}))"
        pick = G._let(best, "b", "named_struct('q', b.q, 'r', b.r)")
        return f"IF({lon} IS NULL OR {lat} IS NULL, NULL, {G._let(base, 't', pick)})"

    def cell_of(self, lon: str, lat: str) -> Column:
        return F.expr(self.cell_of_sql(f"`{lon}`", f"`{lat}`"))

    def assign(self, df, lon: str, lat: str, with_location: bool = False):
        """Add ``q``, ``r`` (and ``loc``) to a DataFrame of points with plain arithmetic.

        The four corner centres of the point's lattice cell are ranked by
        squared distance (ties by q, then r); the nearest is its cell.  ``loc``
        is 1 when the point is strictly nearer to it than to the runner-up,
        i.e. strictly inside the cell, and 0 on its outline: a point on an edge
        is equidistant from the two centres the edge separates, and both are
        among the four corners.  Intermediates are computed once behind
        generator barriers, so the expressions stay small and code-generated.
        """
        s, k = self.size, self.k
        sq3 = math.sqrt(3.0)
        x, y = F.col(lon), F.col(lat)
        u = x * k
        base = G.materialize(
            df,
            {
                "_hu": u,
                "_hv": y,
                "_hq0": F.floor(u / (s * sq3) - y / (3.0 * s)).cast("int"),
                "_hr0": F.floor(y / (1.5 * s)).cast("int"),
            },
        )
        cands = []
        for dq in (0, 1):
            for dr in (0, 1):
                q = F.col("_hq0") + dq
                r = F.col("_hr0") + dr
                cu = (q + r / 2.0) * (s * sq3)
                cv = r * (1.5 * s)
                d2 = (F.col("_hu") - cu) * (F.col("_hu") - cu) + (F.col("_hv") - cv) * (F.col("_hv") - cv)
                cands.append(F.struct(d2.alias("d2"), q.alias("q"), r.alias("r")))
        ranked = G.materialize(base, {"_hs": F.array_sort(F.array(*cands))})
        best, second = F.col("_hs")[0], F.col("_hs")[1]
        valid = x.isNotNull() & y.isNotNull()
        out = ranked.withColumn("q", F.when(valid, best["q"])).withColumn("r", F.when(valid, best["r"]))
        if with_location:
            out = out.withColumn("loc", F.when(valid, F.when(best["d2"] < second["d2"], F.lit(1)).otherwise(F.lit(0))))
        return out.drop("_hu", "_hv", "_hq0", "_hr0", "_hs")

    # ----------------------------------------------------------------- cells

    def center_lon_sql(self, q: str, r: str) -> str:
        return f"({self._lit(self.size * math.sqrt(3.0))} * ({q} + {r} / 2.0D) / {self._lit(self.k)})"

    def center_lat_sql(self, q: str, r: str) -> str:
        return f"({self._lit(1.5 * self.size)} * {r})"

    def hexagon_sql(self, q: str, r: str, closed: bool = False) -> str:
        """SQL text: the cell outline as array<struct<x, y>> in lon/lat."""
        centre = (
            f"named_struct('u', {self._lit(self.size * math.sqrt(3.0))} * ({q} + {r} / 2.0D), "
            f"'v', {self._lit(1.5 * self.size)} * {r})"
        )
        verts = []
        for i in range(7 if closed else 6):
            a = math.radians(90 + 60 * (i % 6))
            verts.append(
                f"named_struct('x', (cc.u + {self._lit(self.size * math.cos(a))}) / {self._lit(self.k)}, "
                f"'y', cc.v + {self._lit(self.size * math.sin(a))})"
            )
        return G._let(centre, "cc", f"array({', '.join(verts)})")

    def hexagon(self, q: str = "q", r: str = "r") -> Column:
        return F.expr(self.hexagon_sql(f"`{q}`", f"`{r}`"))

    def hex_edges_sql(self, q: str, r: str) -> str:
        """SQL text: the six edges of the cell outline (ax, ay, bx, by)."""
        ring = self.hexagon_sql(q, r, closed=True)
        body = (
            "transform(sequence(0, 5), i -> named_struct('ax', h[i].x, 'ay', h[i].y, "
            "'bx', h[i + 1].x, 'by', h[i + 1].y))"
        )
        return f"element_at(transform(array({ring}), h -> {body}), 1)"

    def point_in_cell_sql(self, lon: str, lat: str, q: str, r: str) -> str:
        """SQL text: 1 strictly inside the cell outline, 0 on it, -1 outside."""
        return G.point_location_sql(lon, lat, self.hex_edges_sql(q, r))

    # ------------------------------------------------------------- segments

    def segment_cells_sql(self, seg: str) -> str:
        """SQL text: array<struct<q, r>> of candidate cells a segment may touch.

        Rows are enumerated over the segment's latitude range widened by s; in
        each row only the part of the segment within s of the row's centre line
        is considered, so the candidates grow with the segment's length, not
        with its bounding box.  Every cell whose closed outline meets the
        segment is among the candidates (its centre lies within s of it).
        """
        s, k = self.size, self.k
        sq3 = math.sqrt(3.0)
        L = self._lit
        ends = (
            f"named_struct('u1', {seg}.ax * {L(k)}, 'v1', {seg}.ay, 'u2', {seg}.bx * {L(k)}, 'v2', {seg}.by)"
        )
        r_lo = f"CAST(floor((least(p.v1, p.v2) - {L(s)}) / {L(1.5 * s)}) AS INT)"
        r_hi = f"CAST(ceil((greatest(p.v1, p.v2) + {L(s)}) / {L(1.5 * s)}) AS INT)"
        # parameter range [t0, t1] of the part of the segment in row rr's band
        band = (
            f"named_struct('lo', {L(1.5 * s)} * rr - {L(s)}, 'hi', {L(1.5 * s)} * rr + {L(s)})"
        )
        tr = (
            "IF(p.v1 = p.v2, named_struct('t0', 0D, 't1', IF(p.v1 BETWEEN bd.lo AND bd.hi, 1D, -1D)), "
            "named_struct('t0', greatest(0D, least((bd.lo - p.v1) / (p.v2 - p.v1), (bd.hi - p.v1) / (p.v2 - p.v1))), "
            "'t1', least(1D, greatest((bd.lo - p.v1) / (p.v2 - p.v1), (bd.hi - p.v1) / (p.v2 - p.v1)))))"
        )
        urange = "named_struct('t0', tt.t0, 't1', tt.t1, 'ua', p.u1 + (p.u2 - p.u1) * tt.t0, 'ub', p.u1 + (p.u2 - p.u1) * tt.t1)"
        q_lo = f"CAST(floor((least(w.ua, w.ub) - {L(s)}) / {L(s * sq3)} - rr / 2.0D) AS INT)"
        q_hi = f"CAST(ceil((greatest(w.ua, w.ub) + {L(s)}) / {L(s * sq3)} - rr / 2.0D) AS INT)"
        cells = f"IF(w.t0 > w.t1, array(), transform(sequence({q_lo}, {q_hi}), qq -> named_struct('q', qq, 'r', rr)))"
        per_row = G._let(band, "bd", G._let(tr, "tt", G._let(urange, "w", cells)))
        return G._let(ends, "p", f"flatten(transform(sequence({r_lo}, {r_hi}), rr -> {per_row}))")

    def segment_touches_cell_sql(self, seg: str, q: str, r: str) -> str:
        """SQL text: a closed segment shares a point with a cell's closed outline."""
        touch = f"exists(_hx, e -> {G.segments_touch_sql(seg, 'e')})"
        inside = f"({G.point_location_sql(f'{seg}.ax', f'{seg}.ay', '_hx')} >= 0)"
        return G._let(self.hex_edges_sql(q, r), "_hx", f"({inside} OR {touch})")

    def touched(self, df: DataFrame, seg: str, q: str = "q", r: str = "r") -> DataFrame:
        """Rows whose closed segment shares a point with the cell's closed outline.

        A segment that comes nearer to the centre than the outline's sides touches the
        cell, and one that stays further off than its corners does not.  Only those
        between are tested against the outline.
        """
        s, e = self.size, F.col(seg)
        u, v, du, dv = e["ax"] * self.k, e["ay"], (e["bx"] - e["ax"]) * self.k, e["by"] - e["ay"]
        ends = {"_u": u - (F.col(q) + F.col(r) / 2.0) * (s * math.sqrt(3.0)), "_v": v - F.col(r) * (1.5 * s), "_du": du, "_dv": dv}
        df = G.materialize(df, ends)
        u, v, du, dv = (F.col(c) for c in ends)
        length = du * du + dv * dv
        along = F.when(length > 0, F.greatest(F.lit(0.0), F.least(F.lit(1.0), -(u * du + v * dv) / length))).otherwise(0.0)
        df = G.materialize(df, {"_along": along})
        x, y = u + du * F.col("_along"), v + dv * F.col("_along")
        df = G.materialize(df, {"_apart": (x * x + y * y) / (s * s)})
        near = F.col("_apart") < 0.75 * (1 - 1e-9)
        hit = df.where(F.col("_apart") <= 1 + 1e-9).where(near | F.expr(self.segment_touches_cell_sql(seg, q, r)))
        return hit.drop(*ends, "_along", "_apart")

    def cell_and_location_sql(self, lon: str, lat: str) -> str:
        """SQL text: struct<q, r, loc> with the point's cell and its location in the outline.

        loc is 1 strictly inside, 0 on the outline; the cell is computed once.
        """
        loc = self.point_in_cell_sql(lon, lat, "_c.q", "_c.r")
        return G._let(self.cell_of_sql(lon, lat), "_c", f"named_struct('q', _c.q, 'r', _c.r, 'loc', {loc})")


DEFAULT_GRID = HexGrid()
