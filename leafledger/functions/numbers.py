"""Parse numbers from strings. Results do not depend on the session's ANSI mode."""

from __future__ import annotations

import math
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from leafledger.frames import ColumnOrName, as_column
from leafledger.functions.text import WHITESPACE_CHAR_CLASS, empty_to_null, is_blank

# Spark's casts also accept '1d', '0x1p3' and 'Infinity', so the format is validated first.
_DECIMAL_PATTERN = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"
_INTEGER_PATTERN = r"[+-]?[0-9]++"


def strip_integer_suffix(text: ColumnOrName, *, signed: bool = True) -> Column:
    """Strip '.0' from an integer exported as a float. '2.00' and ' 3.0' are left unchanged."""
    sign = "-?" if signed else ""
    stripped = F.regexp_replace(text, rf"\A({sign}[0-9]++)\.0\z", "$1")
    return F.when(F.endswith(text, F.lit(".0")), stripped).otherwise(
        as_column(text).cast("string")
    )


def parse_quantity(text: ColumnOrName) -> Column:
    """Parse a decimal string as a finite double, returning null for anything else."""
    return _nullify_values(
        _null_unless_matches(text, _DECIMAL_PATTERN).cast("double"),
        [math.inf, -math.inf],
    )


def parse_measurement(text: ColumnOrName, bad_values: Iterable[float] = ()) -> Column:
    """Parse a number with a decimal comma or point. Invalid text and ``bad_values`` become null."""
    return _nullify_values(
        parse_quantity(F.replace(text, F.lit(","), F.lit("."))), bad_values
    )


def parse_integer(text: ColumnOrName, integer_type: str = "bigint") -> Column:
    """Parse an optionally signed integer, returning null if it is invalid or overflows the type."""
    return _null_unless_matches(text, _INTEGER_PATTERN).try_cast(integer_type)


def _null_unless_matches(text: ColumnOrName, shape: str) -> Column:
    """Null out text not matching the ``shape`` regex, since each failed cast costs an exception."""
    padding = f"[{WHITESPACE_CHAR_CLASS}]*+"
    return empty_to_null(F.regexp_extract(text, rf"\A{padding}({shape}){padding}\z", 1))


def _nullify_values(number: Column, values: Iterable[float]) -> Column:
    for value in values:
        number = F.nullif(number, F.lit(float(value)))
    return number


def truncate_to_long(number: Column) -> Column:
    """Truncate a double toward zero, returning null on 64-bit overflow."""
    return F.when(number < 2.0**63, number.try_cast("bigint"))


def round_to_integer(text: ColumnOrName) -> Column:
    """Round a numeric string half away from zero to a bigint; null if invalid or out of range."""
    number = _null_unless_matches(text, _DECIMAL_PATTERN)
    # The double is only used to filter out extreme exponents, which make the decimal cast very slow.
    magnitude = F.abs(number.cast("double"))
    rounded = number.try_cast("decimal(38, 0)").try_cast("bigint")
    return F.when(magnitude < 0.1, F.lit(0)).when(magnitude < 1e19, rounded)


def raise_invalid_value(label: str, expected: str, value: ColumnOrName) -> Column:
    """Return an expression that fails the job with a message containing the invalid value."""
    return F.raise_error(
        F.format_string("%s: '%s' is not %s", F.lit(label), value, F.lit(expected))
    )


def cast_strict_integer(column: str, integer_type: str = "bigint") -> Column:
    """Cast a column to an integer type. Blanks become null and invalid values fail the job."""
    parse_error = F.when(
        ~is_blank(column),
        raise_invalid_value(column, f"a whole number ({integer_type})", column),
    )
    return F.coalesce(parse_integer(column, integer_type), parse_error)


def truncate_strict(column: str) -> Column:
    """Truncate a double column toward zero, failing the job on 64-bit overflow."""
    overflow_error = F.when(
        F.isnotnull(column), raise_invalid_value(column, "within 64 bits", column)
    )
    return F.coalesce(truncate_to_long(F.col(column)), overflow_error)
