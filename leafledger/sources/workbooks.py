"""A collection of xlsx workbooks as a Spark source.

A workbook is a row of ``file_path``, ``kind``, ``modified_at`` and ``content``. Files are parsed
in parallel on executors. Every chunk of a sheet includes the header rows of its workbook, so
headers are validated and mapped without shuffling any cell data.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from leafledger.frames import quoted, union_by_name, with_column_evaluated_once
from leafledger.functions.text import WHITE_SPACE
from leafledger.model.columns import POSITION_COLUMNS
from leafledger.model.layouts import Layout
from leafledger.operators.merge import latest_per_key
from leafledger.runtime import (
    BATCH_BYTES,
    deal,
    fits_broadcast,
    hadoop_path,
    escape_glob_path,
    materialize,
    materialize_with_metrics,
    repartition_small_input,
)
from leafledger.sources import folders, xlsx

# Pickle by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(xlsx)

# Among workbooks that share a base name, the last in this sort order is the current version.
VERSION_ORDER = ("modified_at", "file_path")

_XLSX_READ_OPTIONS = {
    "format": "binaryFile",
    "schema": "path string, modificationTime timestamp, length bigint, content binary",
    "recursiveFileLookup": True,
    "pathGlobFilter": "*.[xX][lL][sS][xX]",
}


def read_workbook_folder(spark: SparkSession, folder: str, kind: str) -> DataFrame:
    """Recursively read a folder's xlsx files as workbooks of the given kind."""
    files = spark.read.load(escape_glob_path(folder), **_XLSX_READ_OPTIONS)
    return with_empty_files(_as_workbooks(files, kind), folder, kind)


def stream_workbook_folder(spark: SparkSession, folder: str, kind: str) -> DataFrame:
    """Recursively stream a folder's xlsx files. For zero-byte files, see `with_empty_files`."""
    reader = spark.readStream.option("maxBytesPerTrigger", BATCH_BYTES)
    return _as_workbooks(
        reader.load(escape_glob_path(folder), **_XLSX_READ_OPTIONS), kind
    )


def with_empty_files(workbooks: DataFrame, folder: str, kind: str) -> DataFrame:
    """Add a folder's zero-byte xlsx files, which Spark's reader skips.

    Failed uploads must not go unnoticed, so executors list the folder tree breadth-first.
    """
    filesystem, path = hadoop_path(workbooks.sparkSession, folder)
    pending_folders = workbooks.sparkSession.range(1).select(
        F.lit(filesystem.makeQualified(path).toString())
    )
    workbook_dfs = [workbooks]
    entry_schema = from_arrow_schema(pa.schema(folders.ENTRY_TYPE))
    while True:
        entries = deal(pending_folders.toDF("path"), ["path"]).mapInArrow(
            folders.list_folders_and_empty_files, entry_schema
        )
        entries, metrics = materialize_with_metrics(
            entries, "folders", F.expr("any(is_folder) AS goes_on")
        )
        empty_files = entries.where("NOT is_folder AND endswith(lower(path), '.xlsx')")
        workbook_dfs.append(
            _as_workbooks(empty_files.withColumn("content", F.lit(b"")), kind)
        )
        if not metrics["goes_on"]:
            return union_by_name(workbook_dfs)
        pending_folders = entries.where("is_folder").select("path")


def _as_workbooks(files: DataFrame, kind: str) -> DataFrame:
    renamed = files.withColumnsRenamed(
        {"path": "file_path", "modificationTime": "modified_at"}
    )
    return renamed.select(
        "file_path", F.lit(kind).alias("kind"), "modified_at", "content"
    )


def with_source_file(workbooks: DataFrame) -> DataFrame:
    """Add ``source_file``, the base name that identifies a workbook's rows."""
    return workbooks.withColumn(
        "source_file", F.expr("substring_index(file_path, '/', -1)")
    )


def unpack_workbooks(
    workbooks: DataFrame, sheets: Sequence[str] | None = None
) -> DataFrame:
    """Parse workbooks into chunks, repartitioning first only if most cores would be idle.

    Each workbook yields a header chunk, with a null ``source_sheet``, and chunks of ``rows`` for
    the given sheets (all by default). Every chunk has a ``readable`` flag and ``headers``, the
    trimmed, non-blank cells in the first row of each sheet.
    """
    workbooks = with_source_file(repartition_small_input(workbooks, ["file_path"]))
    fields = [
        *workbooks.drop("content").schema,
        *from_arrow_schema(pa.schema(xlsx.CHUNK_TYPE)),
    ]
    chunks = workbooks.mapInArrow(
        partial(xlsx.unpack_batches, sheets=sheets), StructType(fields)
    )
    headers = F.expr("""transform_values(headers, (sheet, cells) -> map_filter(
               transform_values(cells, (column_no, text) -> btrim(text, _white_space)),
               (column_no, text) -> text <> ''))""")
    chunks = chunks.withColumn("_white_space", F.lit(WHITE_SPACE))
    chunks = with_column_evaluated_once(chunks, "_headers", headers).drop(
        "headers", "_white_space"
    )
    return chunks.withColumnRenamed("_headers", "headers").withColumn(
        "superseded", F.lit(False)
    )


def filter_header_chunks(chunks: DataFrame) -> DataFrame:
    """Keep only each workbook's header chunk, which has no rows."""
    return chunks.where("source_sheet IS NULL")


def find_superseded_versions(workbooks: DataFrame) -> DataFrame:
    """Find workbooks that are not the latest for their base name, without reading any content."""
    versions = workbooks.select(*VERSION_ORDER, "kind")
    latest = latest_per_key(with_source_file(versions), ["source_file"], VERSION_ORDER)
    return materialize(versions.join(latest, list(VERSION_ORDER), "anti"), "superseded")


def mask_superseded_chunks(chunks: DataFrame, superseded: DataFrame) -> DataFrame:
    """Replace each superseded workbook's chunks with one header chunk flagged ``superseded``."""
    current = chunks.join(superseded, list(VERSION_ORDER), "anti")
    return union_by_name(
        [current, with_source_file(superseded).withColumn("superseded", F.lit(True))]
    )


def ingest_workbooks(
    workbooks: DataFrame,
    sheets: Sequence[str] | None = None,
    kinds: Sequence[str] | None = None,
    superseded: DataFrame | None = None,
) -> DataFrame:
    """Parse the latest version of each base name; older ones yield a ``superseded`` header chunk.

    Versions are compared across all kinds, but content is read only for the given ``kinds``.
    Content never enters a shuffle join: if the list of old versions is too large to broadcast, it
    is applied after parsing. Pass that list as ``superseded`` when there are known versions
    outside ``workbooks``.
    """
    if superseded is None:
        superseded = find_superseded_versions(workbooks)
    if kinds is not None:
        kind_filter = F.col("kind").isin(*kinds)
        workbooks = workbooks.where(kind_filter)
        superseded = superseded.where(kind_filter)
    if fits_broadcast(superseded):
        workbooks = workbooks.join(superseded, list(VERSION_ORDER), "anti")
    return mask_superseded_chunks(unpack_workbooks(workbooks, sheets), superseded)


def explode_workbook_cells(chunks: DataFrame) -> DataFrame:
    """Return one row per non-empty cell with its address, including header and hidden rows."""
    rows = chunks.selectExpr("file_path", "source_file", "source_sheet", "inline(rows)")
    return rows.selectExpr(
        "file_path", *POSITION_COLUMNS, "explode(cells) AS (column_no, cell_text)"
    )


def check_headers(chunks: DataFrame, layouts: Sequence[Layout]) -> DataFrame:
    """Return one row per ``problem`` that prevents a workbook from being staged.

    A workbook may be 'superseded' or 'unreadable'. Otherwise, each expected sheet is checked for
    'missing_sheet', 'empty_first_row', or one or more 'missing_header' problems.
    """
    return filter_header_chunks(chunks).select(
        "file_path", F.inline(_header_problems_expr(layouts))
    )


def _header_problems_expr(layouts: Sequence[Layout]) -> Column:
    null_string = F.expr("string(NULL)")

    def build_problem(
        name: str, sheet: Column = null_string, header: Column = null_string
    ) -> Column:
        fields = {"source_sheet": sheet, "header": header, "problem": F.lit(name)}
        return F.struct(*(value.alias(field) for field, value in fields.items()))

    def check_sheet(layout: Layout, sheet: Column) -> Column:
        actual = F.map_values(F.try_element_at("headers", sheet))
        required = F.lit(layout.required_headers).cast("array<string>")
        missing = F.array_except(required, actual)
        return (
            F.when(~F.equal_null("kind", F.lit(layout.kind)), F.array())
            .when(F.isnull(actual), F.array(build_problem("missing_sheet", sheet)))
            .when(F.size(actual) == 0, F.array(build_problem("empty_first_row", sheet)))
            .otherwise(
                F.transform(
                    missing, lambda name: build_problem("missing_header", sheet, name)
                )
            )
        )

    sheet_problems = [
        check_sheet(layout, F.lit(sheet))
        for layout in layouts
        for sheet in layout.sheets
    ]
    return (
        F.when(F.expr("superseded"), F.array(build_problem("superseded")))
        .when(F.expr("NOT readable"), F.array(build_problem("unreadable")))
        .otherwise(F.concat(*sheet_problems))
    )


def filter_valid_chunks(chunks: DataFrame, layout: Layout) -> DataFrame:
    """Keep the chunks of a layout's sheets, from workbooks where all those sheets are valid."""
    matches_layout = (chunks["kind"] == layout.kind) & chunks["source_sheet"].isin(
        list(layout.sheets)
    )
    valid_chunks = chunks.where(
        matches_layout & (F.size(_header_problems_expr([layout])) == 0)
    )
    return valid_chunks.selectExpr(
        "source_file", "source_sheet", "headers[source_sheet] AS header", "rows"
    )


def _explode_data_rows(valid_chunks: DataFrame, *extra_columns: str) -> DataFrame:
    rows = valid_chunks.selectExpr(
        "source_file", "source_sheet", *extra_columns, "inline(rows)"
    )
    return rows.where("source_row > 1")


def _with_selected_columns(
    valid_chunks: DataFrame, headers: Sequence[str]
) -> DataFrame:
    """Add ``selected``, the number of the leftmost matching column for each requested header."""
    selected = F.transform(
        F.lit(list(headers)),
        lambda name: F.array_min(
            F.map_keys(F.map_filter("header", lambda _, h: h == name))
        ),
    )
    return valid_chunks.withColumn("selected", selected)


def map_columns(valid_chunks: DataFrame, header_map: Mapping[str, str]) -> DataFrame:
    """Return data rows with their source position and mapped columns, in ``header_map`` order."""
    rows = _explode_data_rows(
        _with_selected_columns(valid_chunks, list(header_map)), "selected"
    )
    rows = with_column_evaluated_once(
        rows, "picked", F.expr("transform(selected, number -> cells[number])")
    )
    cell_exprs = (
        f"picked[{i}] AS {quoted(name)}" for i, name in enumerate(header_map.values())
    )
    return rows.selectExpr(*POSITION_COLUMNS, *cell_exprs)


def find_unmapped_cells(valid_chunks: DataFrame, headers: Sequence[str]) -> DataFrame:
    """Return the cells that `map_columns` drops; ``row_lost`` flags rows with no mapped cell."""
    rows = _explode_data_rows(
        _with_selected_columns(valid_chunks, headers), "header", "selected"
    )
    unmapped = rows.selectExpr(
        *POSITION_COLUMNS,
        "header",
        "NOT arrays_overlap(map_keys(cells), selected) AS row_lost",
        "explode(array_except(map_keys(cells), selected)) AS column_no",
    )
    return unmapped.withColumn("header", F.expr("header[column_no]"))


def ingest_all_columns(valid_chunks: DataFrame) -> DataFrame:
    """Return data rows with their source position and all ``cells`` with their original headers.

    Cells are an array of (``column_no``, ``header``, ``cell_text``) structs, because columns vary
    between workbooks and headers may be blank or duplicated.
    """
    cells_expr = """transform(map_entries(cells), cell -> named_struct(
        'column_no', cell.key, 'header', header[cell.key], 'cell_text', cell.value)) AS cells"""
    return _explode_data_rows(valid_chunks, "header").selectExpr(
        *POSITION_COLUMNS, cells_expr
    )


def cells_to_columns(rows: DataFrame, header_map: Mapping[str, str]) -> DataFrame:
    """Pivot the cells from `ingest_all_columns` into columns. A missing header yields null."""

    def get_leftmost_text(header: str) -> Column:
        return F.array_min(F.filter("cells", lambda cell: cell["header"] == header))[
            "cell_text"
        ]

    return rows.withColumns(
        {name: get_leftmost_text(h) for h, name in header_map.items()}
    ).drop("cells")
