"""Row-preserving cleaning steps: data quality issues become nulls or flags, not dropped rows."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DoubleType,
    FloatType,
    FractionalType,
    IntegralType,
    StringType,
    StructType,
)

from leafledger.functions.numbers import (
    parse_quantity,
    raise_invalid_value,
    round_to_integer,
    truncate_to_long,
)
from leafledger.functions.text import empty_to_null, is_blank, is_token, squeeze, trim

_FLOAT_TYPES = (FloatType, DoubleType)


def drop_blank_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows where all of the given columns are null."""
    return df.dropna(how="all", subset=list(columns))


def normalize_missing(
    df: DataFrame, columns: Sequence[str], *, collapse: bool = False
) -> DataFrame:
    """Trim strings and convert blanks and NaN to null. ``collapse`` collapses inner whitespace."""

    def normalize_column(name: str) -> Column:
        data_type = df.schema[name].dataType
        if isinstance(data_type, StringType):
            return empty_to_null(squeeze(df[name]) if collapse else trim(name))
        return (
            F.when(~F.isnan(name), df[name])
            if isinstance(data_type, _FLOAT_TYPES)
            else df[name]
        )

    return df.withColumns({name: normalize_column(name) for name in columns})


def nullify_sentinels(
    df: DataFrame,
    tokens_by_column: Mapping[str, Iterable[str]],
    *,
    ignore_case: bool = False,
) -> DataFrame:
    """Replace each column's sentinel values with null. The columns must already be trimmed."""
    return df.withColumns(
        {
            name: F.when(~is_token(df[name], tokens, ignore_case=ignore_case), df[name])
            for name, tokens in tokens_by_column.items()
        }
    )


def flag_needs_review(df: DataFrame, conditions: Iterable[Column]) -> DataFrame:
    """Add a non-null ``needs_review`` flag that is true when any condition is true or null."""
    return df.withColumn(
        "needs_review", F.coalesce(reduce(or_, conditions), F.lit(True))
    )


def add_reject_reason(df: DataFrame, reasons: Mapping[str, Column]) -> DataFrame:
    """Add ``reject_reason``: the first reason whose condition is true, or null for a valid row."""
    matches = (F.when(condition, reason) for reason, condition in reasons.items())
    return df.withColumn("reject_reason", F.coalesce(*matches))


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Cast each column of a batch to its type in the target schema.

    Fractional values cast to an integer type are rounded half away from zero. Unknown columns raise
    immediately; NaN and values that cannot be cast fail the job when they are evaluated.
    """
    unknown_columns = [name for name in df.columns if name not in schema.names]
    if unknown_columns:
        raise ValueError(f"The target has no column {', '.join(unknown_columns)}.")
    return df.withColumns(
        {name: _cast_column(df, name, schema[name].dataType) for name in df.columns}
    )


def _cast_column(df: DataFrame, name: str, target_type: DataType) -> Column:
    value = df[name]
    source_type = df.schema[name].dataType
    has_value = F.isnotnull(value)
    if isinstance(source_type, _FLOAT_TYPES):
        value = F.when(~F.isnan(value), value)
    elif source_type == target_type:
        return value

    if isinstance(source_type, StringType):
        has_value = ~is_blank(value)
        if isinstance(target_type, IntegralType):
            value = round_to_integer(value)
        elif isinstance(target_type, _FLOAT_TYPES):
            value = parse_quantity(value)
        else:
            value = trim(value)
    elif isinstance(source_type, FractionalType) and isinstance(
        target_type, IntegralType
    ):
        value = truncate_to_long(F.round(value))
    cast_error = raise_invalid_value(
        name, f"a valid {target_type.simpleString()}", df[name]
    )
    return F.coalesce(value.try_cast(target_type), F.when(has_value, cast_error))
