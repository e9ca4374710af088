"""CSV snapshots that read back exactly.

Spark's CSV defaults trim surrounding white space and read an empty field as
NULL. The options below keep every value as written: NULL is an unquoted
empty field, the empty text is a quoted empty field, quotes are doubled,
values with line breaks are quoted and read back in multi-line mode, and
nothing is trimmed. The only value that cannot round-trip is a field that
consists of the single character U+0000, which marks NULL on reading.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

NULL_MARK = "\u0000"

WRITE_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

READ_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "nullValue": NULL_MARK,
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "inferSchema": "false",
    "mode": "FAILFAST",
}


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write ``df`` as a folder of UTF-8 CSV part files with a header row."""
    df.write.mode(mode).options(**WRITE_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a folder written by :func:`write_csv`; every column is a string."""
    return spark.read.options(**READ_OPTIONS).csv(path)
