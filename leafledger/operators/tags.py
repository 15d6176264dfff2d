"""Parse the physical tags on living trees: newer blue tags and older yellow tags."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leafledger.frames import with_column_evaluated_once
from leafledger.functions.text import null_to_empty, squeeze, trim

# Tag patterns, applied after whitespace is normalized. A digits-only value is a blue tag.
NO_TAG = r"(?i)\A(?:n/?a)?\z"
BLUE_TAG = r"(?i)(?:AZUL ?-? ?|\A(?=[0-9]++\z))([0-9]++)"
YELLOW_TAG = r"(?i)RBRv ?([0-9]++)"
BLUE_PREFIX = "LACRE AZUL "


def resolve_registration_tags(
    df: DataFrame, column: str = "registration_number"
) -> DataFrame:
    """Pick one canonical tag per row, preferring a blue tag anywhere in the cell to a yellow one.

    Sets ``registration_number_raw``, ``registration_number`` and ``registration_status``, which
    is 'azul', 'amarelo', 'null' (the tree has no tag) or 'unparseable'.
    """
    df = df.withColumn("_typed", null_to_empty(squeeze(column)))
    df = df.withColumn("_blue", F.regexp_extract("_typed", BLUE_TAG, 1))
    status = F.coalesce(
        F.expr("if(_blue <> '', 'azul', NULL)"),
        F.when(F.rlike("_typed", F.lit(rf"\A{YELLOW_TAG}\z")), "amarelo"),
        F.when(F.rlike("_typed", F.lit(NO_TAG)), "null"),
        F.lit("unparseable"),
    )
    number = F.expr(
        f"CASE registration_status WHEN 'azul' THEN '{BLUE_PREFIX}' || _blue"
        " WHEN 'amarelo' THEN _typed END"
    )
    raw = null_to_empty(trim(column))
    df = df.withColumns({"registration_number_raw": raw, "registration_status": status})
    return df.withColumn("registration_number", number).drop("_typed", "_blue")


def extract_tags(df: DataFrame, column: str = "registration_number") -> DataFrame:
    """Extract ``blue_tag`` ('B' + digits) and ``yellow_tag`` ('Y' + digits) from a column.

    An all-zero tag number is treated as missing.
    """
    df = df.withColumn("_typed", squeeze(column))
    digits = F.array(
        *(F.regexp_extract("_typed", pattern, 1) for pattern in (BLUE_TAG, YELLOW_TAG))
    )
    tags = {
        "blue_tag": F.expr(
            "if(replace(_digits[0], '0') <> '', 'B' || _digits[0], NULL)"
        ),
        "yellow_tag": F.expr(
            "if(replace(_digits[1], '0') <> '', 'Y' || _digits[1], NULL)"
        ),
    }
    return (
        with_column_evaluated_once(df, "_digits", digits)
        .withColumns(tags)
        .drop("_typed", "_digits")
    )
