"""Test reading, validating and staging synthetic workbooks, some deliberately malformed."""

import re

import pytest

from leafledger.model.layouts import BED_INVENTORY, BRYOPHYTES, CITATIONS, SPECIMENS
from leafledger.plans.staging import queries
from leafledger.plans.staging.deliveries import stage_delivery
from leafledger.plans.staging.jobs import InvalidWorkbookError
from leafledger.sources import xlsx
from leafledger.sources.warehouse import Warehouse
from tests.support.files import filled, repack_workbook, build_workbook
from tests.support.tables import timestamp_at, append_input_file, create_df, rows

VALID_SHEETS = filled(SPECIMENS) | filled(CITATIONS) | filled(BED_INVENTORY)
TREE_SHEETS = filled(SPECIMENS, {"species_raw": "Inga vera", "sector": "3.0"})
MESSY_SHEETS = {
    "Livro": [
        ["Quant ", "Nota", "Espécie", "\xa0Família", "Quant", None],
        ["-2.0", "x", " ", "Fabaceae", "repeated", "headerless"],
        [],
        [None, "only a note"],
        ["2.00", None, "NA"],
    ],
    "Canteiro": [[" Altura", " ", "Altura"], ["3.0", " ", "4"]],
}
WORKBOOKS = [
    (
        "in/a.xlsx",
        "arboretum",
        timestamp_at(2),
        build_workbook(VALID_SHEETS | TREE_SHEETS | MESSY_SHEETS),
    ),
    (
        "old/a.xlsx",
        "arboretum",
        timestamp_at(1),
        build_workbook(VALID_SHEETS | TREE_SHEETS),
    ),
    (
        "a/tie.xlsx",
        "arboretum",
        timestamp_at(1),
        build_workbook(VALID_SHEETS | TREE_SHEETS),
    ),
    ("b/tie.xlsx", "arboretum", timestamp_at(1), build_workbook(VALID_SHEETS)[:200]),
    (
        "faulty.xlsx",
        "arboretum",
        timestamp_at(1),
        build_workbook(
            TREE_SHEETS
            | {
                "Livro": MESSY_SHEETS["Livro"],
                "Catálogo": [["família", "Quant"]],
                "Canteiro": [[" "], ["x"]],
            }
        ),
    ),
    (
        "moss.xlsx",
        "bryophyte",
        timestamp_at(1),
        build_workbook(filled(BRYOPHYTES, {"plot": "1.0"}), shared=False),
    ),
    ("null.xlsx", "bryophyte", timestamp_at(1), None),
    ("text.xlsx", "other", timestamp_at(1), b"a;b"),
    ("other.xlsx", "other", timestamp_at(1), build_workbook(TREE_SHEETS)),
]


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    input_dir = tmp_path_factory.mktemp("workbooks")
    append_input_file(input_dir, "workbooks", WORKBOOKS)
    return str(input_dir)


def test_reads_raw_cell_values():
    sheet_xml = """
        <row r="2" hidden="1">
          <c r="A2"><v>3.0</v></c><c r="B2"><f>1+1</f><v>2</v></c>
          <c r="C2"><f>1+1</f></c><c r="D2"/>
          <c r="AA2" t="e"><v>#N/A</v></c><c t="str"><f>x</f><v> a &amp; b</v></c>
        </row>
        <row r="3"/>
        <row><c t="inlineStr"><is>
          <r><rPr><i/></rPr><t>Inga</t></r><r><t> vera_x000D_</t></r><rPh><t>guide</t></rPh>
        </is></c><c t="inlineStr"><is><t/></is></c></row>"""
    second_row = {1: "3.0", 2: "2", 27: "#N/A", 28: " a & b"}
    expected = {"R&D": {2: second_row, 4: {1: "Inga vera\r"}}, "Empty": {}}
    assert xlsx.read_sheets(build_workbook({"R&D": sheet_xml, "Empty": []})) == expected


def test_decodes_escapes_in_shared_inline_and_formula_strings():
    escaped = "_x00E9__x2013__xD83C__xDF33_ _x005F_x0041_"
    decoded = "é–🌳 _x0041_"
    formula_xml = f'<row><c t="str"><f>x</f><v>{escaped}</v></c></row>'
    for shared in (True, False):
        actual = xlsx.read_sheets(
            build_workbook({"S": [[escaped]], "F": formula_xml}, shared=shared)
        )
        assert actual == {"S": {1: {1: decoded}}, "F": {1: {1: decoded}}}


def test_malformed_xml_in_unrequested_sheet_raises():
    with pytest.raises(SyntaxError):
        xlsx.read_sheets(build_workbook({"S": [["x"]], "T": "<row/><row>"}), ["S"])


def make_irregular_workbooks(padding):
    def build_row_xml(row_no, **cell_texts):
        cells = (
            f'<c r="{c}{row_no}" t="str"><v>{text}</v></c>'
            for c, text in cell_texts.items()
        )
        return f'<row r="{row_no}">{"".join(cells)}</row>'

    def build_specimen_workbook(sheet_xml):
        return build_workbook(VALID_SHEETS | {SPECIMENS.sheets[0]: sheet_xml})

    header_xml = build_row_xml(1, **dict(zip("ABCDEF", SPECIMENS.headers)))
    specimen_xml = build_row_xml(2, A="Fabaceae", B="Inga")
    bad_string_index_xml = (
        '<row r="1"><c><v>1</v></c></row><row r="9"><c t="s"><v>9999</v></c></row>'
    )
    repack_args = {
        "row twice": [
            build_specimen_workbook(
                header_xml + build_row_xml(2, A="Fabaceae") + build_row_xml(2, B="Inga")
            )
        ],
        "header last": [build_specimen_workbook(specimen_xml + header_xml)],
        "no namespace": [
            build_specimen_workbook(header_xml + specimen_xml),
            lambda _, xml: re.sub('xmlns=".*?"', "", xml),
        ],
        "lost string": [
            build_workbook(
                VALID_SHEETS | TREE_SHEETS | {"Canteiro": bad_string_index_xml}
            )
        ],
        "no strings": [
            build_workbook(VALID_SHEETS | TREE_SHEETS),
            lambda name, xml: None if "shared" in name else xml,
        ],
    }
    return [
        (
            name,
            "arboretum",
            timestamp_at(1),
            repack_workbook(*repack_args[name], padding=padding),
        )
        for name in repack_args
    ]


@pytest.mark.parametrize("padding", [0, 3 << 20])
def test_irregular_workbook_validation_is_independent_of_file_size(
    spark, tmp_path, warehouse, padding
):
    for workbook_row in make_irregular_workbooks(padding):
        append_input_file(tmp_path, "workbooks", [workbook_row])
    expected_errors = [
        (name, None, None, "unreadable") for name in ("lost string", "no strings")
    ]
    assert rows(queries.check_workbook_headers(spark, str(tmp_path))) == expected_errors
    staged_df = queries.stage_specimens(spark, str(tmp_path), warehouse.root)
    assert rows(warehouse.current()["refused_workbooks"]) == expected_errors
    assert rows(staged_df, "source_file", "source_row", "family", "species_raw") == [
        (name, 2, "Fabaceae", "Inga")
        for name in ("header last", "no namespace", "row twice")
    ]


@pytest.mark.parametrize("shared", [True, False])
def test_workbook_folder_round_trip_is_lossless(spark, tmp_path, warehouse, shared):
    grid = [
        [f"<{row}> é", None, " ", "NULL"] if row % 7 else [] for row in range(4_500)
    ]
    (tmp_path / "lote 1").mkdir()
    (tmp_path / "lote 1" / "Área 100%.xlsx").write_bytes(
        build_workbook({"S": grid}, shared=shared)
    )
    (tmp_path / "broken.xlsx").write_bytes(build_workbook({"S": [["x"]], "T": "<row>"}))
    (tmp_path / "lote 1" / "empty.xlsx").touch()
    cells_df = queries.read_workbook_cells(spark, str(tmp_path), warehouse.root)
    assert rows(cells_df.drop("file_path")) == [
        ("Área 100%.xlsx", "S", row_no, column_no, text)
        for row_no, row in enumerate(grid, 1)
        for column_no, text in enumerate(row, 1)
        if text
    ]
    unreadable = rows(warehouse.current()["unreadable_workbooks"])
    assert [path.split("/")[-1] for (path,) in unreadable] == [
        "broken.xlsx",
        "empty.xlsx",
    ]


def test_reads_all_versions_and_lists_unreadable_files(spark, folder, tmp_path):
    cells_df = queries.read_workbook_cells(spark, folder, str(tmp_path))
    assert rows(
        cells_df.filter("source_file = 'a.xlsx' AND cell_text = 'Inga vera'"),
        "file_path",
    ) == [
        ("in/a.xlsx",),
        ("old/a.xlsx",),
    ]
    unreadable_df = Warehouse(spark, tmp_path).current()["unreadable_workbooks"]
    assert rows(unreadable_df) == [("b/tie.xlsx",), ("null.xlsx",), ("text.xlsx",)]


def test_reports_only_first_failed_check_per_workbook_or_sheet(spark, folder):
    assert rows(queries.check_workbook_headers(spark, folder)) == [
        ("a/tie.xlsx", None, None, "superseded"),
        ("b/tie.xlsx", None, None, "unreadable"),
        ("faulty.xlsx", "Canteiro", None, "empty_first_row"),
        ("faulty.xlsx", "Catálogo", "Espécie", "missing_header"),
        ("faulty.xlsx", "Catálogo", "Família", "missing_header"),
        ("faulty.xlsx", "Monografia", None, "missing_sheet"),
        ("null.xlsx", None, None, "unreadable"),
        ("old/a.xlsx", None, None, "superseded"),
        ("text.xlsx", None, None, "unreadable"),
    ]


def test_invalid_citation_sheet_rejects_all_citation_sheets_in_workbook(
    spark, folder, tmp_path
):
    assert rows(queries.stage_citations(spark, folder, str(tmp_path))) == [
        ("a.xlsx", "Livro", 2, 2, "Fabaceae", " ", "-2"),
        ("a.xlsx", "Livro", 5, 2, None, "NA", "2.00"),
    ]
    release = Warehouse(spark, tmp_path).current()
    # The two unreadable files of other workbook kinds are never opened, so they are not rejected.
    expected_counts = {
        "refused_workbooks": 6,
        "staging_citations": 2,
        "workbook_versions": len(WORKBOOKS),
    }
    assert dict(rows(release.load_counts())) == expected_counts
    assert release["staging_citations"].first().loaded_at is not None


def test_validation_error_in_another_source_does_not_block_staging(spark, folder):
    staged_df = queries.stage_specimens(spark, folder)
    assert rows(staged_df, "source_file", "sector") == [
        ("a.xlsx", "3"),
        ("faulty.xlsx", "3"),
    ]


def test_bryophytes_are_staged_only_from_bryophyte_workbooks(spark, folder):
    assert rows(queries.stage_bryophytes(spark, folder)) == [
        ("moss.xlsx", "Briófitas", 2, "1", *[None] * 10)
    ]


def test_bed_sheets_keep_every_column_unchanged(spark, folder):
    assert rows(queries.stage_bed_inventory(spark, folder)) == [
        ("a.xlsx", 2, 1, "Altura", "3.0"),
        ("a.xlsx", 2, 2, None, " "),
        ("a.xlsx", 2, 3, "Altura", "4"),
    ]


def test_unmapped_columns_are_counted(spark, folder):
    assert rows(queries.unmapped_column_report(spark, folder)) == [
        ("Livro", None, 1, 1, 0),
        ("Livro", "Nota", 2, 1, 1),
        ("Livro", "Quant", 1, 1, 0),
    ]


def test_delivery_is_staged_atomically(spark, tmp_path, warehouse):
    valid = build_workbook(VALID_SHEETS | TREE_SHEETS)
    missing_bed_sheet = build_workbook(TREE_SHEETS | filled(CITATIONS))
    cases = [
        ("a.xlsx", 1, valid, "", "superseded"),
        ("in/jan/a.xlsx", 2, valid, "in/jan", "staged"),
        ("in/mar/a.xlsx", 3, valid, "in/mar", "held_back"),
        ("in/mar/b.xlsx", 3, missing_bed_sheet, "in/mar", "bad"),
        ("in/mar/late/c.xlsx", 3, valid, "in/mar/late", "staged"),
        ("in/null.xlsx", 3, None, "in", "bad"),
    ]
    append_input_file(
        tmp_path,
        "workbooks",
        [
            (path, "arboretum", timestamp_at(hour), data)
            for path, hour, data, *_ in cases
        ],
    )
    assert rows(
        queries.stage_whole_deliveries(spark, str(tmp_path), warehouse.root)
    ) == [
        (path, delivery, outcome, 0, 0, int(outcome == "staged"))
        for path, _, _, delivery, outcome in cases
    ]
    rejected = rows(warehouse.current()["refused_deliveries"], "delivery", "problem")
    assert rejected == [("in", "unreadable"), ("in/mar", "missing_sheet")]


def test_invalid_workbook_aborts_delivery_and_preserves_staged_data(spark, warehouse):
    def stage_files(hour, **contents):
        files = [
            (f"{hour}/{name}", "arboretum", timestamp_at(hour), data)
            for name, data in contents.items()
        ]
        return stage_delivery(warehouse, create_df(spark, "workbooks", files))

    inga_workbook = build_workbook(VALID_SHEETS | TREE_SHEETS)
    ficus_workbook = build_workbook(
        VALID_SHEETS | filled(SPECIMENS, {"species_raw": "Ficus"})
    )
    first_release = stage_files(1, a=inga_workbook, b=inga_workbook)
    with pytest.raises(InvalidWorkbookError, match="2/c unreadable"):
        stage_files(2, a=ficus_workbook, c=b"junk")
    assert warehouse.current().number == first_release.number
    staged_df = stage_files(3, a=ficus_workbook)["staging_specimens"]
    assert rows(staged_df, "source_file", "species_raw") == [
        ("a", "Ficus"),
        ("b", "Inga vera"),
    ]
