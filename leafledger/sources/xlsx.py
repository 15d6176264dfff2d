"""Executor-side parser that converts xlsx files to rows of text. Cells are interpreted in Spark.

This module imports nothing from the package, so it can be pickled by value for executors.
"""

from __future__ import annotations

import io
import posixpath
import re
import zipfile
import zlib
from collections.abc import Collection, Iterable, Iterator
from itertools import batched
from xml.etree import ElementTree

import pyarrow as pa

# A sheet's cell text, keyed by row number and then by column number.
Sheet = dict[int, dict[int, str]]

_CELLS_TYPE = pa.map_(pa.int32(), pa.string())
CHUNK_TYPE = pa.struct(
    {
        "readable": pa.bool_(),
        "headers": pa.map_(pa.string(), _CELLS_TYPE),
        "source_sheet": pa.string(),
        "rows": pa.list_(pa.struct({"source_row": pa.int64(), "cells": _CELLS_TYPE})),
    }
)

_ROWS_PER_CHUNK = 2_000
_ROWS_PER_BATCH = 10_000
_ESCAPED_UTF16 = re.compile(r"(?:_x[0-9A-Fa-f]{4}_)+")
_CELL_ADDRESS_PATTERN = re.compile(r"([A-Z]{0,3})([0-9]{1,15})")
# Exceptions raised by the zip and XML readers on truncated, encrypted or non-xlsx content.
_CORRUPT_FILE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    ElementTree.ParseError,
    EOFError,
    LookupError,
    OSError,
    RuntimeError,
    ValueError,
)


def unpack_batches(
    batches: Iterable[pa.RecordBatch], sheets: Collection[str] | None = None
) -> Iterator[pa.RecordBatch]:
    """Explode the ``content`` column into `CHUNK_TYPE` fields, repeating the other columns."""
    for batch in batches:
        metadata = batch.drop_columns("content")
        file_indices, chunks, n_rows = [], [], 0
        for index, content in enumerate(batch.column("content")):
            for chunk in _iter_chunks(content.as_py() or b"", sheets):
                file_indices.append(index)
                chunks.append(chunk)
                n_rows += 1 + len(chunk[-1])
                if n_rows >= _ROWS_PER_BATCH:
                    yield _append_chunk_columns(metadata.take(file_indices), chunks)
                    file_indices, chunks, n_rows = [], [], 0
        if chunks:
            yield _append_chunk_columns(metadata.take(file_indices), chunks)


def _append_chunk_columns(
    metadata: pa.RecordBatch, chunks: list[tuple]
) -> pa.RecordBatch:
    columns = metadata.columns + pa.array(chunks, CHUNK_TYPE).flatten()
    return pa.record_batch(columns, names=metadata.schema.names + CHUNK_TYPE.names)


def _iter_chunks(content: bytes, sheets: Collection[str] | None) -> Iterator[tuple]:
    """Yield a header-only chunk, then the row chunks. Each includes row 1 of every sheet.

    The whole file is parsed before anything is yielded, so a corrupt file produces no rows.
    """
    try:
        workbook = read_sheets(content, sheets)
    except _CORRUPT_FILE_ERRORS:
        yield False, {}, None, ()
        return
    headers = {name: rows.get(1, {}) for name, rows in workbook.items()}
    yield True, headers, None, ()
    for name, rows in workbook.items():
        if sheets is None or name in sheets:
            for chunk_rows in batched(rows.items(), _ROWS_PER_CHUNK):
                yield True, headers, name, chunk_rows


def read_sheets(
    content: bytes, sheets: Collection[str] | None = None
) -> dict[str, Sheet]:
    """Read the raw text of all non-empty cells, keyed by sheet, row and column.

    For sheets not listed in ``sheets``, only row 1 is kept. Every cell is still parsed, so a
    corrupt file fails regardless of which sheets are requested.
    """
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        workbook_path = _read_relationships(archive, "").get(
            "officeDocument", "xl/workbook.xml"
        )
        part_paths = _read_relationships(archive, workbook_path)
        strings_path = part_paths.get("sharedStrings", "xl/sharedStrings.xml")
        items = (
            _iter_elements(archive, strings_path, "si")
            if strings_path in archive.namelist()
            else ()
        )
        shared = dict(enumerate(map(_extract_text, items)))
        workbook: dict[str, Sheet] = {}
        for sheet in _iter_elements(archive, workbook_path, "sheet"):
            name = sheet.attrib["name"]
            (rel_id,) = (
                value for key, value in sheet.items() if _local_name(key) == "id"
            )
            rows, is_requested = (
                workbook.setdefault(name, {}),
                sheets is None or name in sheets,
            )
            for row_no, column_no, text in _iter_cells(
                _iter_elements(archive, part_paths[rel_id], "row"), shared
            ):
                if is_requested or row_no == 1:
                    rows.setdefault(row_no, {})[column_no] = text
        return workbook


def _read_relationships(archive: zipfile.ZipFile, part_path: str) -> dict[str, str]:
    """Return the paths of a part's relationship targets, keyed by both relationship id and type."""
    folder, name = posixpath.split(part_path)
    rels_path = posixpath.join(folder, "_rels", f"{name}.rels")
    targets = {}
    for rel in (
        _iter_elements(archive, rels_path, "Relationship")
        if rels_path in archive.namelist()
        else ()
    ):
        target = posixpath.normpath(posixpath.join("/", folder, rel.attrib["Target"]))
        targets[rel.attrib["Id"]] = targets[posixpath.basename(rel.attrib["Type"])] = (
            target[1:]
        )
    return targets


def _iter_elements(
    archive: zipfile.ZipFile, part_path: str, tag: str
) -> Iterator[ElementTree.Element]:
    """Stream the XML elements with the given tag, ignoring namespaces."""
    with archive.open(part_path) as stream:
        for _, element in ElementTree.iterparse(stream):
            if element.tag.endswith(tag) and _local_name(element.tag) == tag:
                yield element
                element.clear()


def _local_name(name: str) -> str:
    return name.rpartition("}")[2]


def _iter_cells(
    rows: Iterable[ElementTree.Element], shared: dict[int, str]
) -> Iterator[tuple[int, int, str]]:
    """Yield (row, column, text) for each non-empty cell.

    A row or cell without an explicit address takes the position after the previous one.
    """
    row_no = 0
    for row in rows:
        value_tag, inline_tag = (
            row.tag.removesuffix("row") + name for name in ("v", "is")
        )
        address = _CELL_ADDRESS_PATTERN.fullmatch(row.get("r", ""))
        row_no = int(address[2]) if address else row_no + 1
        column_no = 0
        for cell in row:
            column_no += 1
            if address := _CELL_ADDRESS_PATTERN.fullmatch(cell.get("r", "")):
                column_no = _column_number(address[1])
                row_no = int(address[2])
            if text := cell.findtext(value_tag):
                text = shared[int(text)] if cell.get("t") == "s" else _unescape(text)
            elif (inline := cell.find(inline_tag)) is not None:
                text = _extract_text(inline)
            if text:
                yield row_no, column_no, text


def _column_number(letters: str) -> int:
    number = 0
    for letter in letters:
        number = 26 * number + ord(letter) - 64
    return number


def _extract_text(item: ElementTree.Element) -> str:
    """Concatenate a string item's plain text and rich text runs, excluding phonetic guides."""
    return "".join(
        _unescape(node.text or "")
        for child in item
        for node in (child if _local_name(child.tag) == "r" else [child])
        if _local_name(node.tag) == "t"
    )


def _unescape(text: str) -> str:
    """Decode escapes like ``_x000D_``, which xlsx uses for UTF-16 code units XML cannot store."""

    def decode(match: re.Match) -> str:
        return bytes.fromhex(re.sub("[_x]", "", match[0])).decode(
            "utf-16-be", "replace"
        )

    return _ESCAPED_UTF16.sub(decode, text) if "_x" in text else text
