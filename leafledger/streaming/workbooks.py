"""Stage workbooks as they arrive."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from leafledger.model.layouts import CORE_LAYOUTS, Layout
from leafledger.plans.staging.deliveries import add_workbooks
from leafledger.sources.warehouse import Warehouse
from leafledger.sources.workbooks import (
    stream_workbook_folder,
    unpack_workbooks,
    with_empty_files,
)
from leafledger.streaming.sink import publish_batches


def stage_workbooks(
    workbooks_df: DataFrame,
    warehouse: Warehouse,
    layouts: Sequence[Layout] = CORE_LAYOUTS,
    add_skipped_files: Callable[[DataFrame], DataFrame] = lambda batch_df: batch_df,
) -> DataStreamWriter:
    """Incrementally update the staging tables and rejected workbooks to match a full batch run.

    Workbooks are unpacked in the task that reads them, so their bytes are never copied.
    ``add_skipped_files`` can extend each batch with workbooks that the streaming source skips.
    """
    sheets = [sheet for layout in layouts for sheet in layout.sheets]

    def unpack_batch(batch_df: DataFrame) -> DataFrame:
        return unpack_workbooks(add_skipped_files(batch_df), sheets)

    handler = partial(add_workbooks, layouts=layouts)
    return publish_batches(workbooks_df, warehouse, "staging", handler, unpack_batch)


def stage_folder(
    folder: str,
    kind: str,
    warehouse: Warehouse,
    layouts: Sequence[Layout] = CORE_LAYOUTS,
) -> DataStreamWriter:
    """Stage new xlsx files in a folder and its subfolders; empty files are recorded as rejected."""
    files_df = stream_workbook_folder(warehouse.spark, folder, kind)
    add_empty_files = partial(with_empty_files, folder=folder, kind=kind)
    return stage_workbooks(files_df, warehouse, layouts, add_empty_files)
