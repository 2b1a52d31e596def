"""Headed CSV folders that round-trip every value.

Writing keeps leading and trailing spaces and writes null as the unquoted
marker ``\\N`` (the usual convention of Hive and database bulk loaders) while
an empty string is written as ``""``; a plain empty field cannot tell the two
apart on reading. Text that looks like the marker gets a further backslash,
which reading removes. Reading declares the schema so that season labels and
codes stay text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

NULL_MARKER = "\\N"

_WRITE_OPTIONS = {
    "header": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "quoteAll": "false",
    "escape": '"',
    "nullValue": NULL_MARKER,
    "emptyValue": '""',
    "encoding": "UTF-8",
    "lineSep": "\n",
}

_READ_OPTIONS = {
    "header": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "escape": '"',
    "nullValue": NULL_MARKER,
    "emptyValue": "",
    "encoding": "UTF-8",
    "multiLine": "true",
    "mode": "FAILFAST",
}


def _replace_text(df: DataFrame, pattern: str, replacement: str) -> DataFrame:
    return df.select(*[F.regexp_replace(f"`{f.name}`", pattern, replacement).alias(f.name)
                       if isinstance(f.dataType, StringType) else F.col(f"`{f.name}`") for f in df.schema])


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as a headed CSV folder with no index column."""
    df = _replace_text(df, r"\A(\\+N)\z", r"\\$1")
    df.write.options(**_WRITE_OPTIONS).mode("errorifexists").csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a headed CSV folder under a declared schema (no inference)."""
    return _replace_text(spark.read.schema(schema).options(**_READ_OPTIONS).csv(path), r"\A\\(\\+N)\z", "$1")
