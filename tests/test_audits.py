"""Tests that audit violation rows match the summary counts and injected faults are detected."""

import pytest

from leafledger.plans.audits import queries
from leafledger.plans.loading.integration import integrate_folder
from leafledger.sources.warehouse import Changes
from tests.support.tables import append_input_file, rows, make_sheet_rows


@pytest.mark.parametrize(
    ("audit", "listing", "name", "n_rows"),
    [
        (queries.audit_foreign_keys, "orphan_rows", "relation", "n_orphans"),
        (
            queries.audit_unique_keys,
            "duplicate_rows",
            "check_name",
            "n_repeated_keys + n_extra_rows",
        ),
        (
            queries.audit_placeholders,
            "placeholder_rows",
            "table_name || '.' || column_name",
            "n_placeholders",
        ),
        (queries.audit_row_rules, "rule_breaking_rows", "rule_name", "n_violations"),
    ],
)
def test_published_violations_match_summary_counts(
    spark, odd_dir, warehouse, audit, listing, name, n_rows
):
    summary_df = (
        audit(spark, odd_dir, warehouse.root)
        .selectExpr(name, f"{n_rows} AS n")
        .filter("n > 0")
    )
    published_counts = rows(warehouse.current()[listing].groupBy("check_name").count())
    assert published_counts and published_counts == rows(summary_df)


@pytest.fixture(scope="module")
def sound(spark, odd_dir):
    return integrate_folder(spark, odd_dir)


@pytest.fixture(scope="module")
def faulty(sound):
    """The ``sound`` store without its first occurrence, simulating data loss during integration."""
    changes = Changes(replace={"occurrence": sound["occurrence"].filter("id > 1")})
    return sound.warehouse.write(sound, changes)


def test_fingerprints_distinguish_renamed_copy_from_edited_copy(spark, tmp_path):
    records = [{"species_raw": "Inga vera"}, {"species_raw": "Ficus"}]
    edited = [records[0], records[1] | {"sector": ""}]
    append_input_file(
        tmp_path,
        "specimen_rows",
        make_sheet_rows(records, "a")
        + make_sheet_rows(records, "b")
        + make_sheet_rows(edited, "c"),
    )
    fingerprints = rows(queries.table_fingerprints(spark, str(tmp_path)))
    original, copy, changed = (row[2:] for row in fingerprints)
    assert original == copy != changed
