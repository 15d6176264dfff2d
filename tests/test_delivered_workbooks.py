"""Compare the workbook jobs with a DOM-based reference implementation on the delivered files."""

import io
import re
import zipfile
from bisect import bisect_right
from collections import defaultdict
from itertools import pairwise
from xml.dom.minidom import parseString

import pytest

from leafledger.model.layouts import BED_INVENTORY, CORE_LAYOUTS
from leafledger.model.store import CORE_TABLES, staging_table
from leafledger.plans.loading import queries as loading
from leafledger.plans.loading.integration import integrate_workbooks
from leafledger.plans.staging import queries as staging
from leafledger.sources.inputs import STAGED_INPUTS, read_input
from leafledger.sources.warehouse import Warehouse
from leafledger.statements import build_statement
from tests.support.tables import (
    append_input_file,
    create_df,
    read_records,
    rows,
    run_sql,
)


def read_workbook_reference(content):
    """Parse a workbook into {sheet: {row: {column: text}}}, or return None if it is not a ZIP."""
    if not zipfile.is_zipfile(io.BytesIO(content)):
        return None
    archive = zipfile.ZipFile(io.BytesIO(content))

    def find_elements(part, tag):
        exists = part in archive.namelist()
        return (
            parseString(archive.read(part)).getElementsByTagName(tag) if exists else []
        )

    def extract_text(node, tag):
        return "".join(
            child.data
            for element in node.getElementsByTagName(tag)
            for child in element.childNodes
        )

    shared_strings = [
        extract_text(item, "t") for item in find_elements("xl/sharedStrings.xml", "si")
    ]
    relationships = find_elements("xl/_rels/workbook.xml.rels", "Relationship")
    parts_by_id = {
        rel.getAttribute("Id"): rel.getAttribute("Target").removeprefix("/xl/")
        for rel in relationships
    }
    sheets = {}
    for sheet in find_elements("xl/workbook.xml", "sheet"):
        grid = sheets[sheet.getAttribute("name")] = {}
        for cell in find_elements("xl/" + parts_by_id[sheet.getAttribute("r:id")], "c"):
            value = extract_text(cell, "v") or extract_text(cell, "t")
            value = (
                shared_strings[int(value)] if cell.getAttribute("t") == "s" else value
            )
            letters, row = re.fullmatch(r"(\D+)(\d+)", cell.getAttribute("r")).groups()
            column = sum(
                (ord(c) - 64) * 26**power for power, c in enumerate(reversed(letters))
            )
            if value:
                grid.setdefault(int(row), {})[column] = value
    return sheets


def stage_workbooks_reference(workbooks, layout):
    oldest_first = sorted(
        workbooks, key=lambda book: (book["modified_at"], book["file_path"])
    )
    staged_rows = []
    for file_name, book in {
        book["file_path"].split("/")[-1]: book for book in oldest_first
    }.items():
        grids = {
            sheet: (book["sheets"] or {}).get(sheet, {}) for sheet in layout.sheets
        }
        headers = {
            sheet: {
                text.strip(): n
                for n, text in sorted(grid.get(1, {}).items(), reverse=True)
            }
            for sheet, grid in grids.items()
        }
        has_valid_headers = all(
            any(names) and set(layout.required_headers) <= set(names)
            for names in headers.values()
        )
        if book["kind"] == layout.kind and has_valid_headers:
            staged_rows += [
                (
                    file_name,
                    sheet,
                    row,
                    *(
                        cells.get(headers[sheet].get(header))
                        for header in layout.headers
                    ),
                )
                for sheet, grid in grids.items()
                for row, cells in grid.items()
                if row > 1
            ]
    if layout.keep_all:
        return staged_rows

    def strip_integer_suffix(cell):
        return cell[:-2] if cell and re.fullmatch(r"-?[0-9]+\.0", cell) else cell

    return sorted(
        (*row[:3], *map(strip_integer_suffix, row[3:]))
        for row in staged_rows
        if any(row[3:])
    )


@pytest.fixture(scope="module")
def books(medium_dir):
    return [
        book | {"sheets": read_workbook_reference(book["content"])}
        for book in read_records(medium_dir, "workbooks")
    ]


def write_input_tables(folder, tables):
    for name in [*STAGED_INPUTS.values(), "specimen_edits", "gazetteer"]:
        append_input_file(folder, name, tables.get(name, []))
    return folder


def test_reads_every_cell(spark, medium_dir, books):
    assert rows(
        staging.read_workbook_cells(spark, medium_dir).drop("source_file")
    ) == sorted(
        (book["file_path"], sheet, row, column, text)
        for book in books
        for sheet, grid in (book["sheets"] or {}).items()
        for row, cells in grid.items()
        for column, text in cells.items()
    )


def test_pipeline_staged_rows_and_table_counts_match_reference(
    spark, medium_dir, books, tmp_path
):
    counts_df = loading.integrate_workbooks(spark, medium_dir, str(tmp_path / "store"))
    store = Warehouse(spark, tmp_path / "store").current()
    staged = {
        layout.source: stage_workbooks_reference(books, layout)
        for layout in CORE_LAYOUTS
    }
    for source, expected in staged.items():
        assert (
            rows(store[staging_table(source)].drop("sheet_no", "loaded_at")) == expected
        )

    input_dir = write_input_tables(
        tmp_path, {STAGED_INPUTS[source]: records for source, records in staged.items()}
    )
    table_sizes = run_sql(input_dir, build_statement("store_sizes")).to_pylist()
    expected = [("final", size["table_name"], size["n_rows"]) for size in table_sizes]
    expected += [
        (layer, s, len(records))
        for s, records in staged.items()
        for layer in ("staging", "clean")
    ]
    assert rows(counts_df) == sorted(expected)


def load_facts_reference(run_dirs):
    """Load each run's inputs into dictionaries and yield facts in `fact_overview` format."""
    ids = defaultdict(dict)
    facts = {}
    items = defaultdict(set)

    def get_or_create_id(table, *key):
        return ids[table].setdefault(key, len(ids[table]) + 1)

    def run_statement(folder, name):
        return run_sql(folder, build_statement(name)).to_pylist()

    def get_origin_key(source, row):
        return source, row["source_file"], row.get("source_sheet"), row["source_row"]

    for folder in run_dirs:
        tree_sources = ("citations", "specimens")
        clean_rows = {
            get_origin_key(s, row): row
            for s in tree_sources
            for row in run_statement(folder, f"clean_{s}")
        }
        for row in sorted(
            run_statement(folder, "taxon_mentions"), key=lambda row: row["mention_no"]
        ):
            for parent, rank in [
                (None, "phylum"),
                ("phylum", "family"),
                ("family", "genus"),
            ]:
                if row[rank] is not None:
                    get_or_create_id(rank, row.get(parent), row[rank])
            origin = get_origin_key(row["source"], row)
            if row["species"] or row["source"] == "specimens":
                table = (
                    "bibliographic_citation"
                    if row["source"] == "citations"
                    else "occurrence"
                )
                species_id = row["species"] and get_or_create_id(
                    "species", *row["species"]
                )
                facts[table, get_or_create_id(table, *origin)] = (
                    origin,
                    species_id,
                    clean_rows.get(origin, {}) | row,
                )
                clean_rows[origin] = row
        for item in run_statement(folder, "bryophyte_items"):
            if (origin := get_origin_key("bryophytes", item)) in clean_rows:
                items[origin, item["dimension"]].add(item["name"])

    latest_by_name = {
        rank: {key[-1]: (n, key[0]) for key, n in ids[rank].items()} for rank in ids
    }
    for key, (origin, species_id, row) in sorted(facts.items()):
        name, ancestor_ids = row["genus"], []
        for rank in ("genus", "family", "phylum"):
            ancestor_id, name = latest_by_name[rank].get(name, (None, None))
            ancestor_ids.append(ancestor_id)
        basis = {"bryophytes": "PreservedSpecimen", "specimens": "LivingSpecimen"}.get(
            origin[0]
        )
        details = (
            basis,
            row["identification_qualifier"],
            *origin[1:],
            row.get("quantity"),
        )
        bridge_counts = (
            len(items[origin, dimension]) for dimension in ("substrate", "remark")
        )
        cast_details = [
            int(value) if isinstance(value, float) else value for value in details
        ]
        yield *key, species_id, *ancestor_ids, *cast_details, row.get(
            "registration_number"
        ), *bridge_counts


def test_incremental_loads_keep_partitioned_store_up_to_date(
    spark, medium_dir, books, tmp_path, monkeypatch
):
    monkeypatch.setattr("leafledger.sources.warehouse.BUCKET_ROWS", 150)
    # Redeliver some files with another file's content so that rows change and disappear.
    readable_books = [book for book in books if book["sheets"]]
    redelivered_books = [
        other
        | {
            "file_path": f"again/{book['file_path']}",
            "modified_at": loading.PERIOD_BOUNDARIES[-1],
        }
        for kind in ("bryophyte", "arboretum")
        for book, other in list(
            pairwise(b for b in readable_books if b["kind"] == kind)
        )[::2]
    ]
    all_books = books + redelivered_books
    run_dirs = []
    append_input_file(tmp_path, "workbooks", all_books)
    append_input_file(tmp_path, "gazetteer", read_records(medium_dir, "gazetteer"))
    for period in range(3):
        period_books = [
            b
            for b in all_books
            if bisect_right(loading.PERIOD_BOUNDARIES, b["modified_at"]) == period
        ]
        staged = {
            STAGED_INPUTS[layout.source]: stage_workbooks_reference(
                period_books, layout
            )
            for layout in CORE_LAYOUTS
        }
        run_dirs.append(write_input_tables(tmp_path / str(period), staged))

    result_df = loading.integrate_later_workbooks(
        spark, str(tmp_path), str(tmp_path / "store")
    )
    assert rows(result_df) == list(load_facts_reference(run_dirs))
    warehouse = Warehouse(spark, tmp_path / "store")
    store = warehouse.current()
    history = rows(
        store["load_history"].filter("table_name = 'occurrence'"), "run_no", "n_rows"
    )
    assert len(history) == 3 and history[-1] == (3, store.n_rows("occurrence"))

    gazetteer_df = read_input(spark, medium_dir, "gazetteer")
    reloaded_store = integrate_workbooks(
        warehouse, create_df(spark, "workbooks", period_books), gazetteer_df
    )
    assert not CORE_TABLES.keys() & reloaded_store.changed_since(store)
