"""Incrementally stage delivered workbooks, leaving rows from other files unchanged."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leafledger.frames import Tables, union_with_tag
from leafledger.model.layouts import COLLECTION_LAYOUTS, CORE_LAYOUTS, Layout
from leafledger.model.store import staging_table
from leafledger.operators.joins import lookup
from leafledger.plans.staging.jobs import (
    raise_on_problems,
    get_sheet_names,
    build_staging_changes,
)
from leafledger.plans.staging.versions import VERSIONS_TABLE, compare_versions
from leafledger.runtime import materialize, scratch_scope
from leafledger.sources.warehouse import Changes, Release, Warehouse
from leafledger.sources.workbooks import (
    VERSION_ORDER,
    check_headers,
    filter_header_chunks,
    unpack_workbooks,
    mask_superseded_chunks,
)

REJECTED_DELIVERIES = "refused_deliveries"

_FOLDER_EXPR = r"regexp_extract(file_path, '(?s)^(.*)/', 1)"


def add_workbooks(
    base: Release, pieces: DataFrame, layouts: Sequence[Layout]
) -> Changes:
    """Build the changes that upsert unpacked workbooks; see `build_staging_changes`."""
    versions = compare_versions(base, filter_header_chunks(pieces))
    return build_staging_changes(
        base, mask_superseded_chunks(pieces, versions.superseded), versions, layouts
    )


def stage_delivery(
    warehouse: Warehouse,
    workbooks: DataFrame,
    layouts: Sequence[Layout] = CORE_LAYOUTS,
    checked: Sequence[Layout] = COLLECTION_LAYOUTS,
) -> Release:
    """Stage one delivery, or raise `InvalidWorkbookError` and leave the tables unchanged."""
    with scratch_scope(warehouse.spark):
        chunks = _unpack_and_materialize(workbooks, layouts)
        raise_on_problems(check_headers(chunks, checked))
        base = warehouse.current()
        return warehouse.publish_changes(base, add_workbooks(base, chunks, layouts))


def stage_whole_deliveries(
    warehouse: Warehouse,
    workbooks: DataFrame,
    layouts: Sequence[Layout] = CORE_LAYOUTS,
    checked: Sequence[Layout] = COLLECTION_LAYOUTS,
) -> Release:
    """Stage each folder whose workbooks all pass validation against the ``checked`` layouts.

    Rejected folders do not supersede earlier versions, and are recorded with their problems in
    ``refused_deliveries``.
    """
    with scratch_scope(warehouse.spark):
        chunks = _unpack_and_materialize(workbooks, layouts)
        problems = check_headers(chunks, checked).selectExpr(
            f"{_FOLDER_EXPR} AS delivery", "*"
        )
        problems = materialize(problems, "problems")
        accepted = _with_rejection(chunks, problems).filter("is_refused IS NULL")
        base = warehouse.current()
        changes = add_workbooks(base, accepted.select(*chunks.columns), layouts)
        rejection_changes = Changes(replace={REJECTED_DELIVERIES: problems})
        return warehouse.publish_changes(base, changes | rejection_changes)


def _unpack_and_materialize(
    workbooks: DataFrame, layouts: Sequence[Layout]
) -> DataFrame:
    return materialize(
        unpack_workbooks(workbooks, get_sheet_names(layouts)), "workbooks"
    )


def _with_rejection(df: DataFrame, problems: DataFrame) -> DataFrame:
    rejected_deliveries = problems.selectExpr(
        "delivery", "true AS is_refused"
    ).distinct()
    df = df.withColumn("delivery", F.expr(_FOLDER_EXPR))
    return lookup(df, rejected_deliveries, ["delivery"], ["file_path"])


def delivery_outcomes(
    release: Tables, workbooks: DataFrame, layouts: Sequence[Layout] = CORE_LAYOUTS
) -> DataFrame:
    """Classify each workbook as 'bad', 'held_back', 'superseded' or 'staged'."""
    problems = release[REJECTED_DELIVERIES]
    invalid_files = problems.selectExpr("file_path", "true AS is_bad").distinct()
    flagged = _with_rejection(workbooks.select("file_path"), problems).join(
        invalid_files, "file_path", "left"
    )
    return flagged.join(
        summarize_staged_files(release, layouts), "file_path", "left"
    ).selectExpr(
        "file_path",
        "delivery",
        """CASE WHEN is_bad THEN 'bad' WHEN is_refused THEN 'held_back'
                WHEN source_file IS NULL THEN 'superseded' ELSE 'staged' END AS outcome""",
        *(f"coalesce(n_{layout.source}, 0) AS n_{layout.source}" for layout in layouts),
    )


def summarize_staged_files(
    release: Tables, layouts: Sequence[Layout] = CORE_LAYOUTS
) -> DataFrame:
    """Return the latest version, version count and staged row counts for each base name."""
    version_sql = f"struct({', '.join(VERSION_ORDER)})"
    staged_tables = {
        layout.source: release[staging_table(layout.source)].select("source_file")
        for layout in layouts
    }
    row_counts = (
        union_with_tag(staged_tables, "source")
        .groupBy("source_file")
        .agg(
            *(
                F.expr(f"count_if(source = '{source}') AS n_{source}")
                for source in staged_tables
            )
        )
    )
    latest_versions = (
        release[VERSIONS_TABLE]
        .groupBy("source_file")
        .agg(
            F.expr(f"max({version_sql}).file_path AS file_path"),
            F.expr("count(1) AS n_versions"),
        )
    )
    return latest_versions.join(row_counts, "source_file", "left").fillna(0)
