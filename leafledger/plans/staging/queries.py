"""Entry points that run staging on the ``workbooks`` table in a data directory.

Jobs that write take a warehouse ``root``, which defaults to a new scratch directory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from leafledger.model import layouts
from leafledger.model.store import staging_table
from leafledger.plans.staging import deliveries, jobs
from leafledger.runtime import materialize
from leafledger.sources import workbooks
from leafledger.sources.inputs import has_input, read_input
from leafledger.sources.warehouse import Warehouse


def _stage_layout(
    spark: SparkSession, data_dir: str, root: str | None, layout: layouts.Layout
) -> DataFrame:
    workbooks_df = read_input(spark, data_dir, "workbooks")
    release = jobs.stage_workbooks(Warehouse(spark, root), workbooks_df, [layout])
    return release[staging_table(layout.source)].drop("loaded_at")


def stage_bryophytes(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Stage the moss and liverwort sheets as strings, with each row's source position."""
    return _stage_layout(spark, data_dir, root, layouts.BRYOPHYTES)


def stage_citations(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Stage the three publication sheets of each workbook as one table."""
    return _stage_layout(spark, data_dir, root, layouts.CITATIONS)


def stage_specimens(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Stage the mapped columns of the living tree specimen sheets."""
    return _stage_layout(spark, data_dir, root, layouts.SPECIMENS)


def stage_bed_inventory(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Stage all columns of the garden-bed sheets and return one row per cell, with its header."""
    staged_df = _stage_layout(spark, data_dir, root, layouts.BED_INVENTORY)
    return staged_df.selectExpr("source_file", "source_row", "inline(cells)")


def stage_whole_deliveries(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Stage each delivery folder atomically and return the outcome for every workbook."""
    workbooks_df = read_input(spark, data_dir, "workbooks")
    release = deliveries.stage_whole_deliveries(Warehouse(spark, root), workbooks_df)
    return deliveries.delivery_outcomes(release, workbooks_df)


def read_workbook_cells(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Return one row per workbook cell, recording unreadable files in ``unreadable_workbooks``.

    Falls back to scanning the directory for xlsx files if it has no ``workbooks`` table.
    """
    if has_input(spark, data_dir, "workbooks"):
        workbooks_df = read_input(spark, data_dir, "workbooks")
    else:
        workbooks_df = workbooks.read_workbook_folder(spark, data_dir, kind="unknown")
    chunks = materialize(
        workbooks.unpack_workbooks(workbooks_df).drop("headers"), "workbooks"
    )
    unreadable_files = chunks.filter("NOT readable").select("file_path")
    Warehouse(spark, root).replace_table("unreadable_workbooks", unreadable_files)
    return workbooks.explode_workbook_cells(chunks)


def check_workbook_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation problems that would prevent workbooks from being staged."""
    chunks = workbooks.ingest_workbooks(
        read_input(spark, data_dir, "workbooks"), sheets=[]
    )
    return workbooks.check_headers(chunks, layouts.COLLECTION_LAYOUTS)


def unmapped_column_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the columns that contain data but have no header mapping."""
    return jobs.unmapped_column_report(read_input(spark, data_dir, "workbooks"))
