"""Stage delivered workbooks. Invalid ones are recorded and, by default, do not fail the batch."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leafledger.frames import union_by_name, union_with_tag
from leafledger.functions.numbers import strip_integer_suffix
from leafledger.model.columns import POSITION_COLUMNS
from leafledger.model.layouts import CORE_LAYOUTS, Layout
from leafledger.model.store import staging_table
from leafledger.operators.cleanse import drop_blank_rows
from leafledger.operators.joins import filter_by_values, lookup
from leafledger.plans.staging.versions import (
    VERSIONS_TABLE,
    VersionComparison,
    compare_versions,
)
from leafledger.runtime import materialize, scratch_scope
from leafledger.sources.merges import replace_groups
from leafledger.sources.warehouse import Changes, Release, Revision, Warehouse
from leafledger.sources.workbooks import (
    filter_valid_chunks,
    check_headers,
    ingest_all_columns,
    ingest_workbooks,
    map_columns,
    with_source_file,
    find_unmapped_cells,
)

REJECTED_WORKBOOKS = "refused_workbooks"

_MAX_REPORTED_PROBLEMS = 10


class InvalidWorkbookError(ValueError):
    """Raised when a workbook fails validation in an all-or-nothing staging run."""


def stage_source(chunks: DataFrame, layout: Layout) -> DataFrame:
    """Convert workbook chunks into one source's staging rows, with a ``loaded_at`` timestamp."""
    valid_chunks = filter_valid_chunks(chunks, layout)
    if layout.keep_all:
        rows = ingest_all_columns(valid_chunks)
    else:
        rows = drop_blank_rows(map_columns(valid_chunks, layout.headers), layout.cells)
        rows = rows.withColumns(
            {name: strip_integer_suffix(name) for name in layout.cells}
        )
    if len(layout.sheets) > 1:
        rows = with_sheet_number(rows, layout.sheets)
    return rows.withColumn("loaded_at", F.current_timestamp())


def with_sheet_number(df: DataFrame, sheets: Sequence[str]) -> DataFrame:
    """Add ``sheet_no``, the 1-based position of each row's sheet in ``sheets``."""
    sheet_no = F.array_position(F.lit(list(sheets)), df["source_sheet"]).cast("int")
    return df.select(
        *POSITION_COLUMNS,
        sheet_no.alias("sheet_no"),
        *df.drop(*POSITION_COLUMNS).columns,
    )


def get_sheet_names(layouts: Sequence[Layout]) -> list[str]:
    return [sheet for layout in layouts for sheet in layout.sheets]


def _unpack_and_materialize(
    workbooks: DataFrame, layouts: Sequence[Layout], superseded: DataFrame | None = None
) -> DataFrame:
    kinds = [layout.kind for layout in layouts]
    chunks = ingest_workbooks(workbooks, get_sheet_names(layouts), kinds, superseded)
    return materialize(chunks, "workbooks")


def build_staging_changes(
    base: Release,
    chunks: DataFrame,
    versions: VersionComparison,
    layouts: Sequence[Layout],
) -> Changes:
    """Build the changes that replace staged rows and recorded problems by workbook base name.

    The latest version deletes the previous version's rows, even if it is itself rejected. If it
    is redelivered, it is staged again. A late-arriving older version is only recorded as
    superseded.
    """
    is_selected_kind = F.col("kind").isin([layout.kind for layout in layouts])
    chunks = chunks.filter(is_selected_kind)
    source_files = versions.current.select("source_file")
    changes = versions.noted() | Changes(partition_by={REJECTED_WORKBOOKS: "file_path"})
    for layout in layouts:
        rows = stage_source(chunks, layout)
        changes |= replace_groups(
            base, staging_table(layout.source), source_files, rows
        )
    problems = check_headers(chunks, layouts)
    if not base.n_rows(REJECTED_WORKBOOKS):
        return changes | Changes(append={REJECTED_WORKBOOKS: problems})

    versions_by_state = {
        "old": versions.superseded,
        "read": versions.current,
        "kept": versions.still_current,
    }
    path_flags = (
        union_with_tag(versions_by_state, "state")
        .withColumn("is_wanted", is_selected_kind)
        .groupBy("file_path")
    )
    path_flags = path_flags.agg(
        F.expr("every(state = 'old') AS is_outdated"),
        F.expr("any(state = 'old' AND is_wanted) AS is_listed_again"),
        F.expr("any(state = 'read' AND is_wanted) AS is_read_again"),
    )
    path_flags = materialize(path_flags, "paths")
    is_checked = F.isnull("source_sheet") | F.col("source_sheet").isin(
        get_sheet_names(layouts)
    )
    is_stale = F.col("is_outdated") | (F.col("is_read_again") & is_checked)
    should_delete = F.when(
        F.expr("problem = 'superseded'"), F.col("is_listed_again")
    ).otherwise(is_stale)

    def merge_problems(existing: DataFrame) -> DataFrame:
        flagged = lookup(existing, path_flags, ["file_path"], existing.columns)
        return (
            flagged.filter(~should_delete.eqNullSafe(True))
            .select(*existing.columns)
            .unionByName(problems)
        )

    return changes | Changes(
        revise={REJECTED_WORKBOOKS: Revision(path_flags, merge_problems)}
    )


def raise_on_problems(problems: DataFrame) -> None:
    """Raise `InvalidWorkbookError` if there is any problem other than 'superseded'."""
    errors = problems.filter("problem <> 'superseded'").orderBy(*problems.columns)
    if messages := [
        " ".join(filter(None, row)) for row in errors.take(_MAX_REPORTED_PROBLEMS)
    ]:
        raise InvalidWorkbookError(f"Nothing was staged: {'; '.join(messages)}")


def stage_workbooks(
    warehouse: Warehouse,
    workbooks: DataFrame,
    layouts: Sequence[Layout] = CORE_LAYOUTS,
    *,
    strict: bool = False,
    fresh: bool = False,
) -> Release:
    """Incrementally stage a batch of workbooks for the sources in ``layouts``.

    If ``strict``, any invalid workbook fails the run and leaves the tables unchanged. If ``fresh``,
    these sources' tables are overwritten and the version and rejection history is reset.
    """
    base = warehouse.current()
    if fresh:
        staging_tables = [staging_table(layout.source) for layout in layouts]
        base = base.without([*staging_tables, REJECTED_WORKBOOKS, VERSIONS_TABLE])
    with scratch_scope(warehouse.spark):
        versions = compare_versions(base, workbooks)
        chunks = _unpack_and_materialize(workbooks, layouts, versions.superseded)
        if strict:
            raise_on_problems(check_headers(chunks, layouts))
        return warehouse.publish_changes(
            base, build_staging_changes(base, chunks, versions, layouts)
        )


def read_staged_rows(release: Release, source: str, workbooks: DataFrame) -> DataFrame:
    """Read a source's staged rows for the base names of the given workbooks."""
    source_files = with_source_file(workbooks).select("source_file")
    return filter_by_values(
        release.tables[staging_table(source)].near(source_files), source_files
    )


def unmapped_column_report(
    workbooks: DataFrame, layouts: Sequence[Layout] = CORE_LAYOUTS
) -> DataFrame:
    """Count the unmapped cells and the rows dropped as a result, per sheet and header."""
    chunks = _unpack_and_materialize(workbooks, layouts)
    unmapped_cells = union_by_name(
        find_unmapped_cells(filter_valid_chunks(chunks, layout), list(layout.headers))
        for layout in layouts
    )
    cell_counts = unmapped_cells.groupBy(
        *POSITION_COLUMNS, "header", "row_lost"
    ).count()
    return cell_counts.groupBy("source_sheet", "header").agg(
        F.expr("sum(count) AS n_cells"),
        F.expr("count(DISTINCT source_file) AS n_workbooks"),
        F.expr("count_if(row_lost) AS n_lost_rows"),
    )
