"""Helpers for composing DataFrames."""

from __future__ import annotations

import base64
import json
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

ColumnOrName = Column | str
Tables = Mapping[str, DataFrame]


def quoted(*names: str) -> str:
    """Quote column names for use in a SQL expression, separated by commas."""
    return ", ".join("`" + name.replace("`", "``") + "`" for name in names)


def as_column(value: ColumnOrName) -> Column:
    return F.expr(quoted(value)) if isinstance(value, str) else value


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def union_with_tag(dfs: Tables, tag_column: str) -> DataFrame:
    """Union DataFrames by column name, prepending a column with each one's mapping key."""
    return union_by_name(
        df.select(F.lit(key).alias(tag_column), "*") for key, df in dfs.items()
    )


def literal_struct_array(
    rows: Sequence[Mapping[str, Any]], schema: StructType
) -> Column:
    """Convert a small list of records to a literal array of structs."""
    return F.from_json(
        F.lit(json.dumps(rows, default=_serialize_json_value)), ArrayType(schema)
    )


def _serialize_json_value(value: Any) -> str:
    if isinstance(value, datetime):
        return value.astimezone().isoformat()
    if isinstance(value, (bytes, bytearray)):
        return base64.b64encode(value).decode()
    return str(value)


def create_literal_df(
    spark: SparkSession, rows: Sequence[Sequence[Any]], schema: StructType
) -> DataFrame:
    """Create a DataFrame from a small list of tuples without starting Python workers."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    df = spark.range(0, 1, 1, 1).select(F.inline(literal_struct_array(records, schema)))
    return df if records else df.limit(0)


def with_expressions(df: DataFrame, **columns: str) -> DataFrame:
    """Add or replace columns given as SQL expressions."""
    return df.withColumns({name: F.expr(sql) for name, sql in columns.items()})


def with_column_evaluated_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column that is evaluated exactly once per row.

    Predicate pushdown inlines a regular column's expression into every pushed filter. Using
    ``explode`` prevents this: a filter on a generator's output is never pushed below the generator.
    """
    return df.withColumn(name, F.explode(F.array(value)))


def aggregate_sorted(
    df: DataFrame, key: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Group by ``key`` for string or struct aggregates, which use sort-based aggregation.

    Spark's sort is only fast when keys differ in their first eight bytes, so a hash is prepended
    to the grouping key.
    """
    return (
        df.groupBy(F.xxhash64(*key).alias("_hash"), *key).agg(*aggregates).drop("_hash")
    )
