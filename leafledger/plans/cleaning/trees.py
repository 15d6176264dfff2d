"""Clean living specimens, garden-bed inventories and checklists. All transforms are row-wise."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leafledger.frames import with_column_evaluated_once
from leafledger.functions.codes import canonicalize_categories, lookup_value
from leafledger.functions.numbers import parse_measurement, strip_integer_suffix
from leafledger.functions.text import trim
from leafledger.model import vocabulary as words
from leafledger.model.columns import POSITION_COLUMNS, SPECIES_KEY
from leafledger.operators.cleanse import (
    flag_needs_review,
    normalize_missing,
    nullify_sentinels,
)
from leafledger.operators.names import flag_reconcilable, parse_taxon_names
from leafledger.operators.tags import resolve_registration_tags
from leafledger.runtime import repartition_small_input

_SPECIMEN_TEXT_COLUMNS = (
    "family",
    "sector",
    "location_description",
    "reproductive_status",
)
_SPECIES_COLUMNS = (
    "family",
    "species_raw",
    "origin",
    "phytogeographic_domain",
    "conservation_status",
)


def clean_specimen_cells(staged: DataFrame) -> DataFrame:
    """Clean the specimen columns that need no parsing."""
    df = normalize_missing(
        repartition_small_input(staged, POSITION_COLUMNS), _SPECIMEN_TEXT_COLUMNS
    )
    df = nullify_sentinels(df, {"family": words.FAMILY_NULL_TOKENS})
    return df.withColumn("sector", strip_integer_suffix("sector", signed=False))


def clean_specimens(staged: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Parse names and tags, normalize the other columns and flag rows for curator review.

    ``keep`` lists additional input columns to pass through.
    """
    df = flag_reconcilable(parse_taxon_names(clean_specimen_cells(staged)))
    is_unparseable = F.expr(
        "parse_status = 'unparseable' OR registration_status = 'unparseable'"
    )
    return flag_needs_review(
        resolve_registration_tags(df), [is_unparseable]
    ).selectExpr(
        *POSITION_COLUMNS,
        *keep,
        "family",
        *SPECIES_KEY,
        "identification_qualifier",
        "name_raw",
        "name_normalized",
        "parse_status",
        "sector",
        "location_description",
        "reproductive_status",
        "registration_number",
        "registration_number_raw",
        "registration_status",
        "reconcile_across_sources",
        "needs_review",
    )


def normalize_missing_cells(staged: DataFrame) -> DataFrame:
    """Replace specimen blanks and placeholders with null, counting them per row in ``n_nulled``.

    Regular cleaning preserves placeholders such as 'N/A'; run this first to keep them out of the
    dimension tables.
    """
    non_null_count_sql = " + ".join(
        f"int({name} IS NOT NULL)" for name in _SPECIMEN_TEXT_COLUMNS
    )
    df = repartition_small_input(staged, POSITION_COLUMNS).withColumn(
        "n_typed", F.expr(non_null_count_sql)
    )
    df = normalize_missing(df, _SPECIMEN_TEXT_COLUMNS, collapse=True)
    df = nullify_sentinels(
        df, dict.fromkeys(_SPECIMEN_TEXT_COLUMNS, words.PLACEHOLDERS), ignore_case=True
    )
    return df.selectExpr(
        *staged.columns, f"n_typed - ({non_null_count_sql}) AS n_nulled"
    )


def _clean_species_cells(staged: DataFrame) -> DataFrame:
    df = normalize_missing(
        repartition_small_input(staged, POSITION_COLUMNS), _SPECIES_COLUMNS
    )
    df = nullify_sentinels(
        df, dict.fromkeys(["family", "species_raw"], words.BED_NAME_NULL_TOKENS)
    )
    null_tokens = dict.fromkeys(
        ["origin", "phytogeographic_domain"], words.BED_VALUE_NULL_TOKENS
    )
    return nullify_sentinels(df, null_tokens, ignore_case=True).withColumns(
        {
            "origin": canonicalize_categories("origin", words.ORIGIN_SYNONYMS),
            "conservation_status": F.upper("conservation_status"),
        }
    )


def clean_bed_inventory(staged: DataFrame) -> DataFrame:
    """Normalize nulls, origins and conservation codes, parse heights and flag rows for review."""
    text_columns = ["registration_number", "sector_location"]
    df = normalize_missing(_clean_species_cells(staged), [*text_columns, "height"])
    df = with_column_evaluated_once(
        df, "height_m", parse_measurement("height", words.MISTYPED_HEIGHTS)
    )
    review_conditions = [
        F.isnull("species_raw"),
        F.expr("height IS NOT NULL AND height_m IS NULL"),
    ]
    df = flag_needs_review(df, review_conditions)
    return df.selectExpr(
        *POSITION_COLUMNS, *_SPECIES_COLUMNS, *text_columns, "height_m", "needs_review"
    )


def clean_checklist(staged: DataFrame) -> DataFrame:
    """Clean the species columns shared with bed inventories and parse endemism as a boolean."""
    is_endemic = lookup_value(F.lower(trim("endemism")), words.ENDEMISM)
    df = _clean_species_cells(staged).withColumn("is_endemic", is_endemic)
    return df.selectExpr(
        *POSITION_COLUMNS, *_SPECIES_COLUMNS, "is_endemic", "distribution"
    )
