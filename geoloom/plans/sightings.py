"""Ingest, cleaning and simple profiles of the sighting export."""

from __future__ import annotations

import math
import zlib

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from geoloom.functions import buffers
from geoloom.functions import geometry as G
from geoloom.functions import text as T_text
from geoloom.operators.density import density_clusters
from geoloom.session import work_path
from geoloom.sources import csv as csv_io
from geoloom.sources import geoparquet
from geoloom.sources import sightings as S

# The window and buffer the layout studies query (longitude/latitude degrees).
WINDOW = (-112.473156, 33.179649, -111.502991, 33.868652)
NEAR_CENTRE = (-73.96969, 40.749244)
NEAR_RADIUS = 0.25

# Size of a species sketch, as a power of two: its estimates are off by 1.6 % as a rule, and near exact below some hundred species.
SKETCH_BITS = 12


def sightings_global_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """raw_rows (copies included), distinct_ids and num (valid sightings).

    One shuffle on sighting_id: per id, the number of delivered rows and
    whether its coordinates are valid; then a global sum.
    """
    typed = S.with_coordinates(S.raw(spark, data_dir).select("sighting_id", "anonymized_longitude", "anonymized_latitude"))
    per_id = typed.groupBy("sighting_id").agg(
        F.count(F.lit(1)).alias("rows"), F.max(F.col("reject_reason").isNull().cast("int")).alias("ok")
    )
    return per_id.agg(
        F.sum("rows").cast("bigint").alias("raw_rows"),
        F.count(F.lit(1)).alias("distinct_ids"),
        F.coalesce(F.sum("ok"), F.lit(0)).cast("bigint").alias("num"),
    )


def sightings_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct rows of the raw table, every column compared, values unchanged."""
    return S.raw(spark, data_dir).distinct()


def sightings_quarantine(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Rejected sightings with the first failing reason, written to a quarantine folder.

    Returns the quarantine folder read back: sighting_id, reason,
    anonymized_longitude, anonymized_latitude (as delivered).
    """
    out = out or work_path(spark, "sightings_quarantine")
    S.quarantine(S.raw(spark, data_dir)).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def _unit_hash(*cols) -> Column:
    h = F.xxhash64(*cols)
    return h.bitwiseAND(F.lit((1 << 53) - 1)).cast("double") / float(1 << 53)


def sightings_sample(spark: SparkSession, data_dir: str, fraction: float = 0.001, seed: int = 7) -> DataFrame:
    """Seeded Bernoulli sample of raw rows: the same rows however the table is stored.

    Copies of a sighting are drawn apart: the k-th one stays when a hash of the
    id, k and the seed, scaled to [0, 1), falls below ``fraction``.  How many stay
    is settled on ids alone; only rows with a chosen id are then numbered.
    """
    raw = S.raw(spark, data_dir)
    drawn = F.filter(F.sequence(F.lit(1).cast("long"), "count"), lambda k: _unit_hash("sighting_id", k, F.lit(seed)) < fraction)
    chosen = raw.groupBy("sighting_id").count().select("sighting_id", drawn.alias("_drawn")).where(F.size("_drawn") > 0)
    copies = Window.partitionBy("sighting_id").orderBy(F.xxhash64(*raw.columns))
    rows = raw.join(chosen, "sighting_id").withColumn("_copy", F.row_number().over(copies).cast("long"))
    return rows.where(F.array_contains("_drawn", F.col("_copy"))).select(raw.columns)


def sightings_in_window(
    spark: SparkSession, data_dir: str, window: tuple[float, float, float, float] = WINDOW
) -> DataFrame:
    """Valid sightings strictly inside a longitude/latitude rectangle."""
    xmin, ymin, xmax, ymax = window
    pts = S.located(S.raw(spark, data_dir))
    inside = (F.col("longitude") > xmin) & (F.col("longitude") < xmax) & (F.col("latitude") > ymin) & (F.col("latitude") < ymax)
    return pts.where(inside).dropDuplicates(["sighting_id"])


def sightings_near_point(
    spark: SparkSession,
    data_dir: str,
    centre: tuple[float, float] = NEAR_CENTRE,
    radius: float = NEAR_RADIUS,
    sides: int = 32,
) -> DataFrame:
    """Valid sightings inside or on a regular polygon buffer round a location.

    The buffer is the 32-gon inscribed in the circle of ``radius`` (plane
    units); its bounds filter first, then the exact point test runs on its
    edges, given as a literal array.
    """
    cx, cy = centre
    ring = buffers.planar_ring_values(cx, cy, radius, sides)
    edges_lit = "array(" + ", ".join(
        f"named_struct('ax', {a[0]!r}D, 'ay', {a[1]!r}D, 'bx', {b[0]!r}D, 'by', {b[1]!r}D)" for a, b in zip(ring, ring[1:])
    ) + ")"
    pts = S.located(S.raw(spark, data_dir))
    box = F.col("longitude").between(cx - radius, cx + radius) & F.col("latitude").between(cy - radius, cy + radius)
    test = F.expr(G.point_location_sql("longitude", "latitude", edges_lit)) >= 0
    return pts.where(box).where(test).dropDuplicates(["sighting_id"])


def _map_tile(zoom: int) -> tuple[Column, Column]:
    """Numbers across and down of the Web Mercator tile that holds a position."""
    side = 1 << zoom
    across = (F.col("longitude") + 180) / 360
    lat = F.radians("latitude")  # by size and sign, as asinh loses digits below zero
    down = (1 - F.signum("latitude") * F.asinh(F.tan(F.abs(lat))) / math.pi) / 2
    return tuple(F.least(F.greatest(F.floor(side * v), F.lit(0)), F.lit(side - 1)).cast("int") for v in (across, down))


def sightings_map_tiles(spark: SparkSession, data_dir: str, max_zoom: int = 12) -> DataFrame:
    """Valid sightings per Web Mercator tile at zooms 0 to ``max_zoom``, with their mean position.

    Points are counted once, at the deepest zoom; a tile's ancestors follow from
    its numbers, so the other zooms add up tiles, not points.
    """
    x, y = _map_tile(max_zoom)
    deepest = S.valid_points(S.raw(spark, data_dir)).groupBy(x.alias("x"), y.alias("y")).agg(
        F.count(F.lit(1)).alias("num"), F.sum("longitude").alias("east"), F.sum("latitude").alias("north")
    )
    zooms = deepest.select(F.explode(F.sequence(F.lit(0), F.lit(max_zoom))).alias("zoom"), "*")
    up = f"{max_zoom} - zoom"
    tiles = zooms.groupBy("zoom", F.expr(f"shiftright(x, {up})").alias("x"), F.expr(f"shiftright(y, {up})").alias("y"))
    sums = tiles.agg(F.sum("num").alias("num"), F.sum("east").alias("east"), F.sum("north").alias("north"))
    return sums.select("zoom", "x", "y", "num", (F.col("east") / F.col("num")).alias("mean_longitude"), (F.col("north") / F.col("num")).alias("mean_latitude"))


def map_tile_species_richness(spark: SparkSession, data_dir: str, max_zoom: int = 12, out: str | None = None) -> DataFrame:
    """Estimated number of species per Web Mercator tile at zooms 0 to ``max_zoom``.

    One sketch per tile of the deepest zoom goes to the folder ``out``, beside those
    of earlier deliveries, and all sketches there are united, upwards as well.  So a
    new delivery updates the map without a look at earlier sightings, and rows
    that come again change nothing.  Use one folder for one ``max_zoom``.
    """
    out = out or work_path(spark, "tile_species")
    x, y = _map_tile(max_zoom)
    seen = S.with_species(S.located(S.raw(spark, data_dir), ["common_name"])).where("species is not null")
    seen.groupBy(x.alias("x"), y.alias("y")).agg(F.hll_sketch_agg("species", SKETCH_BITS).alias("sketch")).write.mode("append").parquet(out)
    zooms = spark.read.parquet(out).select(F.explode(F.sequence(F.lit(0), F.lit(max_zoom))).alias("zoom"), "*")
    up = f"{max_zoom} - zoom"
    tiles = zooms.groupBy("zoom", F.expr(f"shiftright(x, {up})").alias("x"), F.expr(f"shiftright(y, {up})").alias("y"))
    return tiles.agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("num_species"))


def sighting_clusters(spark: SparkSession, data_dir: str, metres: float = 5000.0, minimum: int = 10) -> DataFrame:
    """Where sightings concentrate: a cluster for every sighting that has ``minimum`` others near, or lies at such a one."""
    found = density_clusters(S.valid_points(S.raw(spark, data_dir)), metres, minimum, "sighting_id")
    return found.withColumnRenamed("id", "sighting_id")


def _species_rows(spark: SparkSession, data_dir: str, columns: tuple[str, ...] = ()) -> DataFrame:
    """One row per sighting_id (coordinates not checked) with a non-null species."""
    raw = S.raw(spark, data_dir).select("sighting_id", "common_name", *columns).dropDuplicates(["sighting_id"])
    return S.with_species(raw).where(F.col("species").isNotNull())


def species_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per species, rows with a scientific name, and the distinct scientific names."""
    rows = _species_rows(spark, data_dir, ("scientific_name",))
    return rows.groupBy("species").agg(
        F.count(F.lit(1)).alias("num"),
        F.count("scientific_name").alias("num_scientific"),
        F.array_sort(F.collect_set("scientific_name")).alias("scientific_names"),
    )


def top_species(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k most sighted species; ties broken by name in code-point order."""
    counts = _species_rows(spark, data_dir).groupBy("species").agg(F.count(F.lit(1)).alias("num"))
    top = counts.orderBy(F.desc("num"), "species").limit(k)
    w = Window.orderBy(F.desc("num"), "species")
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "species", "num")


def species_point_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each species' distinct locations as a sorted multipoint.

    Distinct (species, x, y) keys are found first with a shuffle on all three,
    which spreads even the most common species over many tasks; only the
    de-duplicated locations are gathered per species.  Copies of a sighting
    share its location, so no separate de-duplication by id is needed.
    """
    pts = S.with_species(S.located(S.raw(spark, data_dir), ["common_name"])).where(F.col("species").isNotNull())
    # -0.0 and 0.0 are one location
    xy = pts.select("species", (F.col("longitude") + 0.0).alias("x"), (F.col("latitude") + 0.0).alias("y")).distinct()
    sets = xy.groupBy("species").agg(F.array_sort(F.collect_list(F.struct("x", "y"))).alias("points"))
    return sets.select("species", "points", F.size("points").alias("num_points"))


def sightings_to_geoparquet(
    spark: SparkSession, data_dir: str, out: str | None = None, quarantine_out: str | None = None, files: int = 1
) -> DataFrame:
    """Type the export into located observations and write them as GeoParquet.

    Rows with bad coordinates go to a quarantine folder; the valid ones, one
    per sighting_id, are written with a WKB point column named in the ``geo``
    footer, as one file by default, which takes the place of an earlier run's.  Returns the file
    read back: sighting_id, longitude, latitude, observed_at, common_name,
    scientific_name.
    """
    out = out or work_path(spark, "sightings_geoparquet")
    quarantine_out = quarantine_out or work_path(spark, "sightings_geoparquet_quarantine")
    raw = S.raw(spark, data_dir)
    S.quarantine(raw).write.mode("overwrite").parquet(quarantine_out)
    obs = S.observations(raw).withColumn("geometry", G.point("longitude", "latitude")).drop("longitude", "latitude")
    geoparquet.write(obs, out, files=files)
    back = geoparquet.read_points(spark, out)
    return back.select("sighting_id", "longitude", "latitude", "observed_at", "common_name", "scientific_name")


def sightings_csv_roundtrip(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Export the raw table as headered CSV and read it back with an all-text schema."""
    out = out or work_path(spark, "sightings_csv")
    raw = S.raw(spark, data_dir)
    csv_io.write_text_table(raw, out)
    return csv_io.read_text_table(spark, out, list(S.RAW_COLUMNS))


# A hand-entered observation added to the managed table before the export.
LITERAL_OBSERVATION = (-73.96969, 40.749244, "marlow’s thrushlet", "Thalimus marlowi")


def observations_table_load(
    spark: SparkSession,
    data_dir: str,
    table_name: str | None = None,
    literal: tuple[float, float, str, str | None] = LITERAL_OBSERVATION,
) -> DataFrame:
    """Create the managed observations table if absent, add one literal row, append all sightings.

    Safe to rerun: the literal row and each sighting are inserted only when
    missing.  Without a name the table is one for each data folder.  Returns
    the table's rows.
    """
    from geoloom.sources import tables

    table_name = table_name or f"geoloom_observations_{zlib.crc32(data_dir.rstrip('/').encode()):08x}"
    tables.create_observations(spark, table_name)
    tables.insert_literal_once(spark, table_name, *literal)
    tables.append_new(spark, table_name, S.observations(S.raw(spark, data_dir)))
    return spark.table(table_name)


# Reference SQL (DuckDB dialect, tables as views by name) for the jobs above
# whose result plain SQL can state.  A valid coordinate is a trimmed finite
# decimal in range.
_DECIMAL_RE = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)"

SIGHTINGS_GLOBAL_COUNT_SQL = f"""
WITH t AS (
  SELECT sighting_id, trim(anonymized_longitude) AS lo, trim(anonymized_latitude) AS la FROM sightings
), v AS (
  SELECT DISTINCT sighting_id FROM t
  WHERE regexp_full_match(lo, '{_DECIMAL_RE}') AND regexp_full_match(la, '{_DECIMAL_RE}')
    AND TRY_CAST(lo AS DOUBLE) BETWEEN -180 AND 180 AND TRY_CAST(la AS DOUBLE) BETWEEN -90 AND 90
)
SELECT (SELECT count(*) FROM sightings) AS raw_rows,
       (SELECT count(DISTINCT sighting_id) FROM sightings) AS distinct_ids,
       (SELECT count(*) FROM v) AS num
"""

SIGHTINGS_DEDUP_SQL = "SELECT DISTINCT * FROM sightings"

SIGHTINGS_QUARANTINE_SQL = f"""
SELECT * FROM (
  SELECT sighting_id,
    CASE WHEN lo IS NULL OR la IS NULL OR lo = '' OR la = '' THEN 'missing'
         WHEN NOT regexp_full_match(lo, '{_DECIMAL_RE}') OR NOT regexp_full_match(la, '{_DECIMAL_RE}') THEN 'unparseable'
         WHEN NOT (TRY_CAST(lo AS DOUBLE) BETWEEN -180 AND 180) OR NOT (TRY_CAST(la AS DOUBLE) BETWEEN -90 AND 90) THEN 'out_of_range'
    END AS reason,
    anonymized_longitude, anonymized_latitude
  FROM (SELECT DISTINCT sighting_id, anonymized_longitude, anonymized_latitude,
               trim(anonymized_longitude) AS lo, trim(anonymized_latitude) AS la FROM sightings)
) WHERE reason IS NOT NULL
"""

SIGHTINGS_IN_WINDOW_SQL = f"""
SELECT sighting_id, longitude, latitude FROM (
  SELECT DISTINCT sighting_id, TRY_CAST(trim(anonymized_longitude) AS DOUBLE) AS longitude,
         TRY_CAST(trim(anonymized_latitude) AS DOUBLE) AS latitude
  FROM sightings
  WHERE regexp_full_match(trim(anonymized_longitude), '{_DECIMAL_RE}')
    AND regexp_full_match(trim(anonymized_latitude), '{_DECIMAL_RE}')
)
WHERE longitude > {WINDOW[0]} AND longitude < {WINDOW[2]} AND latitude > {WINDOW[1]} AND latitude < {WINDOW[3]}
"""

_SPECIES_ROWS_SQL = r"""
  SELECT lower(regexp_replace(common_name, '^\s+|\s+$', '', 'g')) AS species, scientific_name
  FROM (SELECT DISTINCT ON (sighting_id) sighting_id, common_name, scientific_name FROM sightings)
"""

SPECIES_COUNTS_SQL = f"""
SELECT species, count(*) AS num, count(scientific_name) AS num_scientific,
       list_sort(list_distinct(list(scientific_name))) AS scientific_names
FROM ({_SPECIES_ROWS_SQL}) WHERE species IS NOT NULL AND species <> '' GROUP BY species
"""

TOP_SPECIES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY num DESC, species) AS INTEGER) AS rank, species, num
FROM (SELECT species, count(*) AS num FROM ({_SPECIES_ROWS_SQL})
      WHERE species IS NOT NULL AND species <> '' GROUP BY species)
ORDER BY num DESC, species LIMIT 10
"""


def sightings_arrival_lateness(spark: SparkSession, data_dir: str, late_after_hours: float = 48.0) -> DataFrame:
    """How late sightings arrive, per UTC day of arrival.

    For the valid sightings (one per sighting_id) with a readable observation
    time: arrival_day (UTC date of loaded_at), num, late (arrived more than
    ``late_after_hours`` after being observed), unreadable_time (valid rows
    whose observation time cannot be read) and max_delay_hours.  Streams that
    window on observation time need to know how late rows come.
    """
    pts = S.valid_points(S.raw(spark, data_dir), ["observed_at", "loaded_at"])
    obs = T_text.parse_utc_timestamp("observed_at")
    delay_h = (F.unix_micros(F.col("loaded_at")) - F.unix_micros(obs)) / 3.6e9
    # shift the instant so that its wall clock in the session zone reads UTC
    tz = spark.conf.get("spark.sql.session.timeZone")
    day = F.to_date(F.to_utc_timestamp(F.col("loaded_at"), tz))
    return pts.select(day.alias("arrival_day"), obs.isNull().alias("_bad"), delay_h.alias("_delay")).groupBy("arrival_day").agg(
        F.count(F.lit(1)).alias("num"),
        F.count(F.when(F.col("_delay") > late_after_hours, 1)).alias("late"),
        F.count(F.when(F.col("_bad"), 1)).alias("unreadable_time"),
        F.max("_delay").alias("max_delay_hours"),
    )

SPECIES_POINT_SETS_SQL = rf"""
WITH v AS (
  SELECT DISTINCT ON (sighting_id) sighting_id,
         TRY_CAST(trim(anonymized_longitude) AS DOUBLE) + 0.0 AS x, TRY_CAST(trim(anonymized_latitude) AS DOUBLE) + 0.0 AS y,
         lower(regexp_replace(common_name, '^\s+|\s+$', '', 'g')) AS species
  FROM sightings
  WHERE regexp_full_match(trim(anonymized_longitude), '{_DECIMAL_RE}') AND regexp_full_match(trim(anonymized_latitude), '{_DECIMAL_RE}')
)
SELECT species, list_sort(list(DISTINCT {{'x': x, 'y': y}})) AS points, CAST(count(DISTINCT (x, y)) AS INTEGER) AS num_points
FROM v WHERE x BETWEEN -180 AND 180 AND y BETWEEN -90 AND 90 AND species IS NOT NULL AND species <> ''
GROUP BY species
"""

SIGHTINGS_ARRIVAL_LATENESS_SQL = f"""
WITH v AS (
  SELECT DISTINCT ON (sighting_id) sighting_id, observed_at, loaded_at
  FROM sightings
  WHERE regexp_full_match(trim(anonymized_longitude), '{_DECIMAL_RE}') AND regexp_full_match(trim(anonymized_latitude), '{_DECIMAL_RE}')
    AND TRY_CAST(trim(anonymized_longitude) AS DOUBLE) BETWEEN -180 AND 180
    AND TRY_CAST(trim(anonymized_latitude) AS DOUBLE) BETWEEN -90 AND 90
), t AS (
  SELECT loaded_at,
         CASE WHEN regexp_full_match(observed_at, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}[ T][0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}([.][0-9]+)?Z?')
              THEN try_strptime(replace(replace(observed_at, 'T', ' '), 'Z', ''), ['%Y-%m-%d %H:%M:%S.%f', '%Y-%m-%d %H:%M:%S']) END AS obs
  FROM v
)
SELECT CAST(loaded_at AT TIME ZONE 'UTC' AS DATE) AS arrival_day, count(*) AS num,
       count(*) FILTER (WHERE (epoch_us(loaded_at) - epoch_us(obs)) / 3.6e9 > 48) AS late,
       count(*) FILTER (WHERE obs IS NULL) AS unreadable_time,
       max((epoch_us(loaded_at) - epoch_us(obs)) / 3.6e9) AS max_delay_hours
FROM t GROUP BY 1
"""
