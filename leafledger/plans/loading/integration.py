"""End-to-end pipeline. Steps share data only through published tables, so each can run alone."""

from __future__ import annotations

from collections.abc import Collection, Iterable, Sequence
from datetime import datetime
from functools import partial
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leafledger.frames import Tables, create_literal_df
from leafledger.model.columns import LONG, TEXT, schema
from leafledger.model.layouts import BED_INVENTORY, CHECKLIST, CORE_LAYOUTS, Layout
from leafledger.model.store import CORE_TABLES, clean_table, staging_table
from leafledger.plans.cleaning.jobs import (
    pending_load_marker,
    clean_sources,
    with_mapped_columns,
)
from leafledger.plans.cleaning.trees import clean_bed_inventory, clean_checklist
from leafledger.plans.loading import kinds
from leafledger.plans.loading.changes import run_load
from leafledger.plans.loading.records import load_one_by_one, load_records
from leafledger.plans.loading.species import load_species_checklist, load_species_status
from leafledger.plans.matching.names import correct_sources
from leafledger.plans.staging.jobs import stage_workbooks, read_staged_rows
from leafledger.runtime import scratch_scope
from leafledger.sources.inputs import INPUT_SCHEMAS, STAGED_INPUTS, read_inputs
from leafledger.sources.warehouse import Changes, Release, Warehouse

CORE_SOURCES = tuple(layout.source for layout in CORE_LAYOUTS)
CORRECTED_NAMES = "corrected_names"
LOAD_HISTORY = "load_history"

_LAST_RUN = "last_run"

# Sources of species-level data, mapped to their cleaning functions.
_STATUS_SOURCES = {
    BED_INVENTORY.source: clean_bed_inventory,
    CHECKLIST.source: clean_checklist,
}


def clean_staged(
    warehouse: Warehouse,
    sources: Iterable[str] = CORE_SOURCES,
    register: DataFrame | None = None,
) -> Release:
    """Clean the staging tables in the warehouse's current release."""
    release = warehouse.current()
    return _correct_and_clean(
        warehouse, {name: release[staging_table(name)] for name in sources}, register
    )


def _correct_and_clean(
    warehouse: Warehouse, staged: Tables, register: DataFrame | None
) -> Release:
    staged = {source: with_mapped_columns(source, df) for source, df in staged.items()}
    if register is None or not any(
        "species_raw" in df.columns for df in staged.values()
    ):
        return clean_sources(warehouse, staged)
    staged, corrections_df = correct_sources(staged, register)
    return clean_sources(warehouse, staged, {CORRECTED_NAMES: corrections_df})


def load_cleaned(
    warehouse: Warehouse,
    sources: Collection[str],
    gazetteer: DataFrame,
    *,
    one_by_one: bool = False,
) -> Release:
    """Load the clean tables in the warehouse's current release.

    Records are loaded first, in the given order, and published in a single release or in one per
    source if ``one_by_one`` is set. Species status is then loaded from bed inventories and
    checklists, and species ranges from checklists.
    """
    release = warehouse.current()
    kinds_by_source = {
        kind.source: kind for kind in kinds.build_record_kinds(gazetteer)
    }
    record_sources = [source for source in sources if source != CHECKLIST.source]
    if record_sources:
        load_fn = load_one_by_one if one_by_one else load_records
        release = load_fn(
            warehouse,
            {kinds_by_source[s]: release[clean_table(s)] for s in record_sources},
        )
    if _STATUS_SOURCES.keys() & sources:
        beds_df, checklists_df = (
            _get_clean_or_empty(release, source) for source in _STATUS_SOURCES
        )
        release = run_load(
            warehouse,
            partial(load_species_status, beds=beds_df, checklists=checklists_df),
        )
    if CHECKLIST.source in sources:
        clear_pending = Changes(marks={pending_load_marker(CHECKLIST.source): False})
        release = run_load(
            warehouse,
            lambda stored: load_species_checklist(stored, checklists_df, gazetteer)
            | clear_pending,
        )
    return release


def _get_clean_or_empty(release: Release, source: str) -> DataFrame:
    if clean_table(source) in release:
        return release[clean_table(source)]
    empty_df = create_literal_df(
        release.warehouse.spark, [], INPUT_SCHEMAS[STAGED_INPUTS[source]]
    )
    return _STATUS_SOURCES[source](empty_df)


def integrate_sources(
    warehouse: Warehouse,
    staged: Tables,
    gazetteer: DataFrame,
    *,
    register: DataFrame | None = None,
    resume: bool = False,
    one_by_one: bool = False,
) -> Release:
    """Clean the staged rows of several sources, then load them in the given order.

    If a ``register`` of published names is given, misspelt names are corrected first and the
    affected rows are written to ``corrected_names``. With ``resume``, an interrupted run continues
    with its unpublished loads. Publishing the sources ``one_by_one`` is slower, but leaves less to
    reprocess after an interruption. The resulting rows and ids are the same either way.
    """
    markers = warehouse.current().marks
    pending_sources = [
        source
        for source in staged
        if resume and markers.get(pending_load_marker(source))
    ]
    if not pending_sources:
        with scratch_scope(warehouse.spark):
            _correct_and_clean(warehouse, staged, register)
    return load_cleaned(
        warehouse, pending_sources or list(staged), gazetteer, one_by_one=one_by_one
    )


def integrate_folder(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> Release:
    """Integrate the three staged tables in ``data_dir`` into the warehouse at ``root``."""
    input_names = [STAGED_INPUTS[source] for source in CORE_SOURCES]
    *staged_dfs, gazetteer = read_inputs(spark, data_dir, *input_names, "gazetteer")
    return integrate_sources(
        Warehouse(spark, root), dict(zip(CORE_SOURCES, staged_dfs)), gazetteer
    )


def integrate_workbooks(
    warehouse: Warehouse,
    workbooks: DataFrame,
    gazetteer: DataFrame,
    layouts: Sequence[Layout] = CORE_LAYOUTS,
    *,
    register: DataFrame | None = None,
    strict: bool = False,
) -> Release:
    """Stage, clean and load delivered workbooks; see `stage_workbooks` and `integrate_sources`.

    Only staged rows that match the base names of these workbooks are cleaned and loaded. The run
    appends each table's total and written row counts to ``load_history``.
    """
    base = warehouse.current()
    staged_release = stage_workbooks(warehouse, workbooks, layouts, strict=strict)

    def read_workbook_rows(source: str) -> DataFrame:
        table = staging_table(source)
        return (
            read_staged_rows(staged_release, source, workbooks)
            if base.n_rows(table)
            else staged_release[table]
        )

    with scratch_scope(warehouse.spark):
        staged = {
            layout.source: read_workbook_rows(layout.source) for layout in layouts
        }
        loaded_release = integrate_sources(
            warehouse, staged, gazetteer, register=register
        )
    return warehouse.publish_changes(
        loaded_release, _record_load_history(base, loaded_release)
    )


def _record_load_history(before: Release, after: Release) -> Changes:
    run_no = after.marks.get(_LAST_RUN, 0) + 1
    rows_written = after.written_since(before)
    counts = [
        (run_no, n, after.n_rows(n), rows_written.get(n, 0))
        for n in after
        if n != LOAD_HISTORY
    ]
    history_schema = schema(run_no=LONG, table_name=TEXT, n_rows=LONG, n_written=LONG)
    history_df = create_literal_df(after.warehouse.spark, counts, history_schema)
    return Changes(
        append={LOAD_HISTORY: history_df},
        marks={_LAST_RUN: run_no},
        partition_by={LOAD_HISTORY: "run_no"},
    )


def integrate_periods(
    warehouse: Warehouse,
    workbooks: DataFrame,
    gazetteer: DataFrame,
    boundaries: Sequence[datetime],
) -> Release:
    """Run `integrate_workbooks` for each period delimited by ``boundaries``, oldest first.

    Period starts are inclusive. Each run sees only the published store and its own workbooks.
    """
    for start, end in pairwise([None, *sorted(boundaries), None]):
        period_df = (
            workbooks.filter(F.col("modified_at") >= start) if start else workbooks
        )
        period_df = period_df.filter(F.col("modified_at") < end) if end else period_df
        release = integrate_workbooks(warehouse, period_df, gazetteer)
    return release


def count_rows_by_layer(
    release: Release, sources: Sequence[str] = CORE_SOURCES
) -> DataFrame:
    """Return the row count of every staging, clean and final table."""
    counts = [
        ("staging", source, release.n_rows(staging_table(source))) for source in sources
    ]
    counts += [
        ("clean", source, release.n_rows(clean_table(source))) for source in sources
    ]
    counts += [("final", name, release.n_rows(name)) for name in CORE_TABLES]
    counts_schema = schema(layer=TEXT, table_name=TEXT, n_rows=LONG)
    return create_literal_df(release.warehouse.spark, counts, counts_schema)
