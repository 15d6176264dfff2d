from leafledger.plans.audits.cells import sheet_fingerprints
from tests.support.tables import create_df, rows, make_sheet_rows

SCHEMA = "a string, b string"
LEFT_ROWS = [("x", None), ("x", None), ("x", None), ("y", "")]
RIGHT_ROWS = [("x", None), ("y", None)]


def test_fingerprint_ignores_only_row_order(spark):
    rows_by_file = {
        "original": [("ab", "c"), ("d", None)],
        "reordered": [("d", None), ("ab", "c")],
        "repeated": [("ab", "c"), ("d", None), ("d", None)],
        "twice repeated": [("ab", "c"), ("d", None), ("d", None), ("d", None)],
        "empty text": [("ab", "c"), ("d", "")],
        "moved letter": [("a", "bc"), ("d", None)],
        "moved cell": [("ab", "c"), (None, "d")],
        "padded": [("ab", "c "), ("d", None)],
    }
    records = [
        row
        for name, file_rows in rows_by_file.items()
        for row in make_sheet_rows(
            [{"family": a, "sector": b} for a, b in file_rows], name
        )
    ]
    result_df = sheet_fingerprints(create_df(spark, "specimen_rows", records))
    expected = {name: (1, name) for name in rows_by_file} | dict.fromkeys(
        ["original", "reordered"], (2, "original")
    )
    assert {
        r.source_file: (r.n_equal, r.first_equal_file) for r in result_df.collect()
    } == expected
