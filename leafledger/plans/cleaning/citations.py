"""Clean species counts transcribed from publications, one sheet per publication."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leafledger.frames import union_by_name
from leafledger.functions.numbers import parse_quantity
from leafledger.functions.text import trim_to_null
from leafledger.model.columns import POSITION_COLUMNS, SHEET_COLUMNS, SPECIES_KEY
from leafledger.operators.cleanse import flag_needs_review
from leafledger.operators.names import flag_reconcilable, parse_taxon_names
from leafledger.operators.ordered import (
    RunningAggregate,
    detect_total_rows,
    fill_down,
    is_total_candidate,
    preceding_sum,
    prefix_scan,
    sort_source_order,
)

_LABEL_COLUMNS = ("family", "species_raw")


def _parse_cells(staged: DataFrame) -> DataFrame:
    return staged.withColumns(
        {"family": trim_to_null("family"), "quantity": parse_quantity("quantity")}
    )


def fill_down_families(staged: DataFrame) -> DataFrame:
    """Forward-fill only the family, for jobs that do not need quantities or totals."""
    return fill_down(
        staged.withColumn("family", trim_to_null("family")),
        ["family"],
        POSITION_COLUMNS,
    )


def clean_cited_names(staged: DataFrame) -> DataFrame:
    """Clean families, names and quantities, for jobs that ignore rows without a taxon name."""
    return flag_reconcilable(
        parse_taxon_names(fill_down(_parse_cells(staged), ["family"], POSITION_COLUMNS))
    )


def detect_totals_and_fill_families(
    staged: DataFrame, *, keep: bool = False
) -> DataFrame:
    """Run the order-dependent cleaning steps: detect total rows and forward-fill the family."""
    return detect_total_rows(
        _parse_cells(staged),
        _LABEL_COLUMNS,
        "quantity",
        SHEET_COLUMNS,
        ["source_row"],
        also_fill=["family"],
        keep=keep,
    )


def clean_citations(staged: DataFrame, added_up: DataFrame | None = None) -> DataFrame:
    """Forward-fill the family, parse names and quantities, and flag totals and rows to review.

    To share work with `control_sum_report`, call `detect_totals_and_fill_families` with
    ``keep=True`` and pass the result as ``added_up``.
    """
    df = detect_totals_and_fill_families(staged) if added_up is None else added_up
    df = flag_reconcilable(parse_taxon_names(df))
    df = df.withColumn(
        "parse_status", F.expr("if(is_total, 'total_row', parse_status)")
    )
    df = flag_needs_review(
        df, [F.expr("parse_status = 'unparseable'"), F.isnull("quantity")]
    )
    return df.selectExpr(
        *POSITION_COLUMNS,
        "family",
        *SPECIES_KEY,
        "identification_qualifier",
        "quantity",
        "name_raw",
        "name_normalized",
        "parse_status",
        "reconcile_across_sources",
        "needs_review",
    )


def control_sum_report(
    staged: DataFrame, added_up: DataFrame | None = None
) -> DataFrame:
    """Validate each candidate total row. A sheet with no candidates gets one 'no_total' row."""
    df = detect_totals_and_fill_families(staged) if added_up is None else added_up
    totals = df.filter("is_candidate").selectExpr(
        *POSITION_COLUMNS,
        "quantity AS found_sum",
        "expected_sum",
        "if(is_total, 'match', 'mismatch') AS verdict",
    )
    if added_up is None:
        df = _parse_cells(staged).withColumn(
            "is_candidate", is_total_candidate(_LABEL_COLUMNS, "quantity")
        )
    sheets = df.groupBy(*SHEET_COLUMNS).agg(
        F.bool_or("is_candidate").alias("has_total")
    )
    return union_by_name(
        [
            totals,
            sheets.filter("NOT has_total").selectExpr(
                *SHEET_COLUMNS, "'no_total' AS verdict"
            ),
        ]
    )


def running_totals(staged: DataFrame) -> DataFrame:
    """Return citations in source order with a per-sheet preceding sum, to debug total mismatches."""
    df = staged.select(
        *POSITION_COLUMNS, "species_raw", parse_quantity("quantity").alias("quantity")
    )
    df = preceding_sum(df, "quantity", SHEET_COLUMNS, ["source_row"], "sum_above")
    return sort_source_order(df, POSITION_COLUMNS)


def fill_down_within_sheet(staged: DataFrame) -> DataFrame:
    """Forward-fill the family within each sheet.

    ``leaked_family`` is the value that regular cleaning would carry over from an earlier sheet.
    """
    df = staged.select(*POSITION_COLUMNS, trim_to_null("family").alias("family"))
    family_source_row = F.expr("if(family IS NULL, NULL, source_row)")
    aggregates = {
        "row_no": RunningAggregate("sum", F.lit(1)),
        "nearest": RunningAggregate("last", df["family"]),
        "family_row": RunningAggregate("last", family_source_row, per_group=True),
    }
    return prefix_scan(
        df, ["source_row"], aggregates, group=SHEET_COLUMNS
    ).rows.selectExpr(
        *POSITION_COLUMNS,
        "row_no",
        "if(family_row IS NULL, NULL, nearest) AS family",
        "family_row",
        "if(family_row IS NULL, nearest, NULL) AS leaked_family",
    )
