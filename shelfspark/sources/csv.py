"""Headed CSV files that survive a round trip exactly.

Spark's CSV defaults lose information: they trim spaces on write, split
quoted multi-line records on read, and cannot tell an empty string from a
null. These options keep text byte-for-byte: values are quoted with doubled
quotes, white space is kept, nulls are written as nothing and empty strings
as ``""``, records may span lines, and timestamps keep microseconds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# The reader reports a quoted empty field as this marker, which is then
# turned back into "" (an unquoted empty field reads as null).
_EMPTY_MARKER = "\u0000empty\u0000"
_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"

WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "quoteAll": "false",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "emptyValue": '""',
    "timestampNTZFormat": _TIMESTAMP_FORMAT,
    "timestampFormat": _TIMESTAMP_FORMAT,
    "lineSep": "\n",
    "encoding": "UTF-8",
}

READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "mode": "FAILFAST",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "emptyValue": _EMPTY_MARKER,
    "timestampNTZFormat": _TIMESTAMP_FORMAT,
    "timestampFormat": _TIMESTAMP_FORMAT,
    "encoding": "UTF-8",
}


def write_csv(df: DataFrame, path: str) -> None:
    """Overwrite ``path`` with headed CSV part files."""
    df.write.mode("overwrite").options(**WRITE_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read headed CSV part files with a declared schema (no inference)."""
    df = spark.read.schema(schema).options(**READ_OPTIONS).csv(path)
    return df.select(*[
        F.when(F.col(f.name) == _EMPTY_MARKER, F.lit("")).otherwise(F.col(f.name)).alias(f.name)
        if isinstance(f.dataType, StringType) else F.col(f.name)
        for f in df.schema.fields
    ])
