"""Jobs that overwrite the clean tables in a warehouse."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leafledger.frames import Tables
from leafledger.model.columns import POSITION_COLUMNS
from leafledger.model.layouts import CITATIONS, LAYOUTS
from leafledger.model.store import clean_table
from leafledger.plans.cleaning import citations
from leafledger.plans.cleaning.bryophytes import clean_bryophytes
from leafledger.plans.cleaning.field_studies import (
    clean_flower_visits,
    clean_tree_census,
)
from leafledger.plans.cleaning.trees import (
    clean_bed_inventory,
    clean_checklist,
    clean_specimens,
)
from leafledger.runtime import in_parallel
from leafledger.sources.warehouse import Changes, Release, Warehouse
from leafledger.sources.workbooks import cells_to_columns

CONTROL_SUMS = "control_sums"

_CLEANERS = {
    "bryophytes": clean_bryophytes,
    "specimens": clean_specimens,
    "bed_inventory": clean_bed_inventory,
    "checklist": clean_checklist,
    "tree_census": clean_tree_census,
    "flower_visits": clean_flower_visits,
}


def pending_load_marker(source: str) -> str:
    """Return the key of the marker that is set while a source is cleaned but not yet loaded."""
    return f"awaiting_load:{source}"


def with_mapped_columns(source: str, staged: DataFrame) -> DataFrame:
    """Map the raw ``cells`` column, if present, to the columns of the source's layout."""
    return (
        cells_to_columns(staged, LAYOUTS[source].headers)
        if "cells" in staged.columns
        else staged
    )


def clean_sources(
    warehouse: Warehouse, staged: Tables, extra_tables: Tables | None = None
) -> Release:
    """Clean the given staged sources and publish their clean tables in a single release.

    Each clean table gets a ``cleaned_at`` timestamp. Cleaning citations also overwrites the control
    sum report. Any ``extra_tables`` are overwritten in the same release.
    """
    jobs = [partial(_build_clean_changes, source, df) for source, df in staged.items()]
    jobs.append(partial(Changes, replace=dict(extra_tables or {})))
    return warehouse.publish(warehouse.write_side_by_side(warehouse.current(), jobs))


def _build_clean_changes(source: str, staged: DataFrame) -> Changes:
    tables = {}
    if source == CITATIONS.source:
        with_totals = citations.detect_totals_and_fill_families(
            staged.select(*POSITION_COLUMNS, *CITATIONS.cells), keep=True
        )
        tables[CONTROL_SUMS] = citations.control_sum_report(staged, with_totals)
        clean_df = citations.clean_citations(staged, with_totals)
    else:
        clean_df = _CLEANERS[source](with_mapped_columns(source, staged))
    tables[clean_table(source)] = clean_df.withColumn(
        "cleaned_at", F.current_timestamp()
    )
    return Changes(replace=tables, marks={pending_load_marker(source): True})
