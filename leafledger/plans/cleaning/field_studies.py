"""Clean tree censuses and pollinator visit counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leafledger.frames import with_expressions
from leafledger.functions.numbers import parse_integer, parse_measurement
from leafledger.model import vocabulary as words
from leafledger.model.columns import POSITION_COLUMNS, SPECIES_KEY
from leafledger.operators.cleanse import (
    flag_needs_review,
    normalize_missing,
    nullify_sentinels,
)
from leafledger.operators.names import flag_reconcilable, parse_taxon_names
from leafledger.operators.tags import resolve_registration_tags

_SHARED_COLUMNS = (
    *POSITION_COLUMNS,
    "family",
    *SPECIES_KEY,
    "identification_qualifier",
    "name_raw",
    "parse_status",
    "reconcile_across_sources",
    "needs_review",
    "sector",
)


def _parse_plant_names(staged: DataFrame, *columns: str) -> DataFrame:
    columns = ("family", "sector", *columns)
    df = normalize_missing(staged, columns, collapse=True)
    df = nullify_sentinels(
        df, dict.fromkeys(columns, words.PLACEHOLDERS), ignore_case=True
    )
    return flag_reconcilable(parse_taxon_names(df))


def clean_tree_census(staged: DataFrame) -> DataFrame:
    """Parse each tree's name, tag, height and trunk diameter. Non-positive sizes become null."""
    measurements = {"height_m": "height", "diameter_cm": "diameter"}
    df = resolve_registration_tags(_parse_plant_names(staged, *measurements.values()))
    df = df.withColumns(
        {
            name: parse_measurement(raw_col, words.MISTYPED_HEIGHTS)
            for name, raw_col in measurements.items()
        }
    )
    df = with_expressions(
        df, **{name: f"if({name} > 0, {name}, NULL)" for name in measurements}
    )
    review_conditions = [
        f"{raw_col} IS NOT NULL AND {name} IS NULL"
        for name, raw_col in measurements.items()
    ]
    review_conditions.append("'unparseable' IN (parse_status, registration_status)")
    df = flag_needs_review(df, map(F.expr, review_conditions))
    return df.selectExpr(*_SHARED_COLUMNS, "registration_number", *measurements)


def clean_flower_visits(staged: DataFrame) -> DataFrame:
    """Parse each plant's name and visit count, and lowercase the pollinator."""
    df = _parse_plant_names(staged, "pollinator").withColumn(
        "n_visits", parse_integer("visits")
    )
    df = with_expressions(
        df, pollinator="lower(pollinator)", n_visits="if(n_visits >= 0, n_visits, NULL)"
    )
    review_conditions = [
        F.expr("parse_status = 'unparseable'"),
        F.isnull("pollinator"),
        F.isnull("n_visits"),
    ]
    return flag_needs_review(df, review_conditions).selectExpr(
        *_SHARED_COLUMNS, "pollinator", "n_visits"
    )
