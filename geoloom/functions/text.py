"""Column expressions that type the raw text columns of the sighting export.

Everything here is a built-in Spark expression, so it stays inside whole-stage
code generation and runs on the executors next to the scan.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A finite decimal number as the feeder writes it: optional sign, digits with an
# optional fraction, no exponent, no NaN or infinity.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"

# 'YYYY-MM-DD HH:MM:SS' with an optional 'T' instead of the space, optional
# fractional seconds and an optional trailing 'Z'; always UTC.
TIMESTAMP_PATTERN = (
    r"^([0-9]{4})-([0-9]{2})-([0-9]{2})[ T]([0-9]{2}):([0-9]{2}):([0-9]{2}(\.[0-9]+)?)Z?$"
)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def coordinate_text(c) -> Column:
    """The coordinate text with surrounding spaces removed."""
    return F.trim(_col(c))


def parse_decimal(c) -> Column:
    """Double value of a decimal text after trimming; null when it is not one."""
    t = coordinate_text(c)
    return F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))


def coordinate_reject_reason(lon, lat) -> Column:
    """Why a coordinate pair is rejected at ingest, or null when it is valid.

    The first reason that applies wins: 'missing' (null or blank),
    'unparseable' (not a finite decimal) and 'out_of_range'.
    """
    lon_t, lat_t = coordinate_text(lon), coordinate_text(lat)
    lon_v, lat_v = parse_decimal(lon), parse_decimal(lat)
    missing = lon_t.isNull() | lat_t.isNull() | (lon_t == "") | (lat_t == "")
    unparseable = lon_v.isNull() | lat_v.isNull()
    out_of_range = ~lon_v.between(-180.0, 180.0) | ~lat_v.between(-90.0, 90.0)
    return (
        F.when(missing, F.lit("missing"))
        .when(unparseable, F.lit("unparseable"))
        .when(out_of_range, F.lit("out_of_range"))
    )


def species_key(c) -> Column:
    """Species key: outer white space removed and lower-cased; blank becomes null."""
    s = F.lower(F.regexp_replace(_col(c), r"^\s+|\s+$", ""))
    return F.when(s != "", s)


def _ts_part(c: Column, i: int) -> Column:
    return F.regexp_extract(c, TIMESTAMP_PATTERN, i)


def parse_utc_timestamp(c) -> Column:
    """Timestamp of an observation text read as UTC; null when unreadable.

    The fields are taken apart with one pattern and rebuilt with
    ``try_make_timestamp(..., 'UTC')``, so the result never depends on the
    session time zone and an impossible date gives null instead of an error.
    """
    t = _col(c)
    ok = t.rlike(TIMESTAMP_PATTERN)
    return F.when(
        ok,
        F.try_make_timestamp(
            _ts_part(t, 1).try_cast("int"),
            _ts_part(t, 2).try_cast("int"),
            _ts_part(t, 3).try_cast("int"),
            _ts_part(t, 4).try_cast("int"),
            _ts_part(t, 5).try_cast("int"),
            _ts_part(t, 6).try_cast("decimal(16,6)"),
            F.lit("UTC"),
        ),
    )


def parse_utc_date(c) -> Column:
    """UTC calendar day of an observation text; null when the text is unreadable."""
    t = _col(c)
    return F.when(parse_utc_timestamp(t).isNotNull(), F.to_date(F.substring(t, 1, 10), "yyyy-MM-dd"))
