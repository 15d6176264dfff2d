"""Sinks for exporting tables to external systems."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# For a lossless round trip, nulls are empty fields, empty strings are quoted and whitespace is kept.
_CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_delimited(df: DataFrame, folder: str, separator: str = "\t") -> None:
    """Write UTF-8 delimited files with a header, in parallel. ``folder`` must not already exist."""
    df.write.options(**_CSV_OPTIONS, sep=separator).csv(folder)


def read_delimited(
    spark: SparkSession, folder: str, schema: StructType, separator: str = "\t"
) -> DataFrame:
    """Read files written by `write_delimited`."""
    # Override the default nullValue (""), which would parse quoted empty strings as null.
    reader = spark.read.options(
        **_CSV_OPTIONS, sep=separator, multiLine="true", nullValue="\0"
    )
    return reader.schema(schema).csv(folder)
