"""Data quality reports for curators on raw cell values and their cleaned results."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from itertools import product
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leafledger.frames import Tables, create_literal_df, union_with_tag
from leafledger.functions.codes import split_multivalued
from leafledger.functions.numbers import parse_integer, round_to_integer
from leafledger.functions.text import is_blank, trim_to_null, trim
from leafledger.model.columns import POSITION_COLUMNS, SHEET_COLUMNS, TEXT, schema
from leafledger.operators.compare import table_fingerprint
from leafledger.operators.joins import lookup
from leafledger.plans.cleaning.bryophytes import staged_bryophyte_taxa
from leafledger.plans.loading.kinds import route_bryophytes, route_citations
from leafledger.runtime import materialize, repartition_small_input

CAST_OUTCOMES = ("blank", "whole", "rounded", "refused")


class StagedCells(NamedTuple):
    """A staged table and the columns that sort its rows in source order."""

    staged: DataFrame
    order: Sequence[str] = POSITION_COLUMNS

    def first_position(self) -> str:
        sheet_order = "source_sheet" if "source_sheet" in self.order else "''"
        return f"min(struct(source_file, {sheet_order} AS tab, source_row, source_sheet)) AS first"


def check_integer_casts(columns: Mapping[str, StagedCells]) -> DataFrame:
    """Count, per column, the values that an integer cast would preserve, round or reject."""
    value_counts = {
        name: cells.staged.groupBy(cells.staged[name].alias("cell")).agg(
            F.expr("count(1) AS n"), F.expr(cells.first_position())
        )
        for name, cells in columns.items()
    }
    parsed = union_with_tag(value_counts, "column_name").withColumn(
        "cell", trim_to_null("cell")
    )
    parsed = parsed.withColumns(
        {"whole": parse_integer("cell"), "value": round_to_integer("cell")}
    )
    outcome = """CASE WHEN cell IS NULL THEN 'blank'
                      WHEN whole IS NOT NULL THEN 'whole'
                      WHEN value IS NOT NULL THEN 'rounded'
                      ELSE 'refused' END AS outcome"""
    summary = parsed.groupBy("column_name", F.expr(outcome)).agg(
        F.expr("sum(n) AS n_cells"),
        F.expr("sum(CAST(value AS decimal(19, 0)) * n) AS value_sum"),
        F.expr("min(first) AS first"),
    )
    key_schema = schema(column_name=TEXT, outcome=TEXT)
    all_outcomes = create_literal_df(
        summary.sparkSession, list(product(columns, CAST_OUTCOMES)), key_schema
    )
    return all_outcomes.join(summary, key_schema.names, "left").selectExpr(
        *key_schema.names,
        "coalesce(n_cells, 0) AS n_cells",
        "value_sum",
        "first.source_file AS first_file",
        "first.source_sheet AS first_sheet",
        "first.source_row AS first_row",
    )


def unknown_code_report(
    cells: StagedCells,
    column: str,
    valid_codes: Collection[str],
    separator: str | None = None,
) -> DataFrame:
    """Count a column's codes that are not in ``valid_codes`` and show where each first appears."""
    codes = (
        F.explode(split_multivalued(column, separator)) if separator else trim(column)
    )
    df = cells.staged.withColumn("code", codes).filter("code <> ''")
    unknown = df.filter(~F.upper("code").isin(list(valid_codes))).groupBy("code")
    return unknown.agg(
        F.expr("count(1) AS n_rows"), F.expr(cells.first_position())
    ).selectExpr(
        "code",
        "n_rows",
        "first.source_file AS first_file",
        "first.source_row AS first_row",
    )


def trace_to_source(
    clean: DataFrame,
    staged: DataFrame,
    raw_columns: Mapping[str, str],
    condition: str = "needs_review",
) -> DataFrame:
    """Join the clean rows matching ``condition`` to their raw values.

    ``raw_columns`` maps output column names to staged column names.
    """
    raw_df = staged.select(
        *POSITION_COLUMNS,
        *(staged[column].alias(name) for name, column in raw_columns.items()),
    )
    return clean.filter(condition).join(raw_df, list(POSITION_COLUMNS))


def build_review_queue(clean: Tables, staged: Tables) -> DataFrame:
    """List the flagged 'citations', 'specimens' and 'bed' rows with reasons and raw values."""
    is_unparseable = F.expr("parse_status = 'unparseable'")
    review_rules = {
        "citations": ("quantity", is_unparseable, F.isnull("quantity")),
        "specimens": (
            "registration_number",
            is_unparseable,
            F.expr("registration_status = 'unparseable'"),
        ),
        "bed": (
            "height",
            F.isnull("species_raw"),
            F.isnull("height_m") & ~is_blank("typed_value"),
        ),
    }

    def get_flagged_rows(source: str) -> DataFrame:
        value_column, bad_name, bad_value = review_rules[source]
        raw_columns = {
            "typed_family": "family",
            "typed_name": "species_raw",
            "typed_value": value_column,
        }
        df = trace_to_source(clean[source], staged[source], raw_columns)
        return df.select(
            *POSITION_COLUMNS,
            bad_name.alias("bad_name"),
            bad_value.alias("bad_value"),
            *raw_columns,
        )

    return union_with_tag(
        {source: get_flagged_rows(source) for source in clean}, "source"
    )


def rejected_rows(
    staged_bryophytes: DataFrame, clean_citations: DataFrame
) -> DataFrame:
    """List the rows that a load would reject, with reasons, without running the load."""
    routed = {
        "bryophytes": route_bryophytes(staged_bryophyte_taxa(staged_bryophytes)),
        "citations": route_citations(clean_citations),
    }
    columns = [*POSITION_COLUMNS, "family", "reject_reason"]
    combined = union_with_tag(
        {source: df.select(columns) for source, df in routed.items()}, "source"
    )
    return combined.filter("reject_reason IS NOT NULL")


def status_profile(clean: Tables) -> DataFrame:
    """Count each source's rows and null authors by parse status and review flag, where present."""
    flags = ["parse_status", "needs_review"]
    projected = {
        s: df.select("author", *(f for f in flags if f in df.columns))
        for s, df in clean.items()
    }
    groups = union_with_tag(projected, "source").groupBy("source", *flags)
    return groups.agg(
        F.expr("count(1) AS n_rows"),
        F.expr("count_if(author IS NULL) AS n_null_author"),
    )


def sheet_fingerprints(staged: DataFrame) -> DataFrame:
    """Compute a content hash for each sheet and count the sheets with identical rows."""
    digests = table_fingerprint(
        repartition_small_input(staged, POSITION_COLUMNS),
        SHEET_COLUMNS,
        exclude=["source_row", "loaded_at"],
    )
    digests = materialize(digests, "digests")
    digest_counts = digests.groupBy("digest").agg(
        F.expr("count(1) AS n_equal"), F.expr("min(source_file) AS first_equal_file")
    )
    return lookup(digests, digest_counts, ["digest"], SHEET_COLUMNS)
