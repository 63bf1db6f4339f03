"""Delimited text: write a table as headered CSV and read it back as all-text columns.

The options keep every text value exactly: no trimming, quotes doubled as in
RFC 4180, values with line breaks read back whole, and empty strings written
quoted while nulls are written as a NUL character (which text never holds),
because Spark's reader cannot otherwise tell an empty string from a null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

NULL_MARK = "\u0000"

_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def _as_text(df: DataFrame) -> DataFrame:
    """Every column as text; timestamps as ISO-8601 UTC with microseconds."""
    tz = df.sparkSession.conf.get("spark.sql.session.timeZone")
    cols = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, (T.TimestampType, T.TimestampNTZType)):
            if isinstance(f.dataType, T.TimestampType):
                c = F.to_utc_timestamp(c, tz)
            c = F.date_format(c, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'")
        elif not isinstance(f.dataType, T.StringType):
            c = c.cast("string")
        cols.append(c.alias(f.name))
    return df.select(*cols)


def write_text_table(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write headered CSV files, one per task."""
    (
        _as_text(df)
        .write.mode(mode)
        .options(**_OPTIONS, quoteAll="false", emptyValue='""', nullValue=NULL_MARK)
        .csv(path)
    )


def read_text_table(spark: SparkSession, path: str, columns: list[str], line_breaks: bool = True) -> DataFrame:
    """Read headered CSV files with every column declared as text.

    Without ``line_breaks`` in values, large files are split over tasks.
    """
    schema = T.StructType([T.StructField(c, T.StringType()) for c in columns])
    return (
        spark.read.schema(schema)
        .options(**_OPTIONS, multiLine=str(line_breaks).lower(), nullValue=NULL_MARK, emptyValue="", enforceSchema="false", mode="FAILFAST")
        .csv(path)
    )
