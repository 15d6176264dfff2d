import random

import pytest

from leafledger.model.columns import POSITION_COLUMNS
from leafledger.operators.constraints import ConstraintViolation
from leafledger.plans.maintenance import migration, queries
from leafledger.plans.maintenance.realign import realign_shifted_rows
from leafledger.sources.exports import read_delimited
from leafledger.sources.warehouse import Warehouse
from tests.support.tables import (
    timestamp_at,
    append_input_file,
    create_df,
    rows,
    make_sheet_rows,
)


def test_edit_upsert_is_idempotent_and_leaves_nothing_to_insert(
    spark, odd_dir, warehouse
):
    first_df, second_df = (
        queries.upsert_specimen_edits(spark, odd_dir, warehouse.root) for _ in range(2)
    )
    assert rows(first_df.drop("outcome")) == rows(second_df.drop("outcome"))
    assert rows(queries.insert_new_specimens(spark, odd_dir, warehouse.root)) == []
    assert (
        Warehouse(spark, warehouse.root).current().n_rows("staging_specimens")
        == first_df.count()
    )


def test_repair_moves_qualifiers_to_occurrences_of_merged_species(
    spark, tmp_path, warehouse
):
    names = {1: " cf. aff vera", 2: "vera", 3: "N/A"}
    taxa = [(n, "species", 9 if n == 3 else 1, 7, name) for n, name in names.items()]
    append_input_file(
        tmp_path, "stored_taxa", [(1, "genus", None, None, "Inga"), *taxa]
    )
    records = [(1, None), (1, " - "), (1, "aff."), (2, None), (3, "cf."), (8, "n/a")]
    columns = "id", "id_species", "identification_qualifier"
    records = [dict(zip(columns, (n, *record))) for n, record in enumerate(records)]
    append_input_file(tmp_path, "stored_occurrences", records)
    queries.repair_stored_species(spark, str(tmp_path), warehouse.root)
    snapshot = warehouse.current()
    assert rows(snapshot["species"]) == [(2, 1, None, "vera", None)]
    remapped = [record[1:] for record in rows(snapshot["occurrence"], *columns)]
    assert remapped == [
        (2, "cf."),
        (2, "cf."),
        (2, "aff."),
        (2, None),
        (None, "cf."),
        (None, None),
    ]
    repair_log = rows(snapshot["species_repairs"], "id", "repair", "epithet")
    assert repair_log == [
        (1, "merged", names[1]),
        (2, "changed", names[2]),
        (3, "removed", names[3]),
    ]


@pytest.mark.parametrize(
    ("job", "table"),
    [(queries.reload_specimens, "species"), (queries.migrate_lineage, "lineage")],
)
def test_migration_with_duplicate_new_rows_publishes_nothing(
    spark, odd_dir, warehouse, monkeypatch, job, table
):
    def duplicate_added_rows(self, base, changes, name, original=Warehouse._addition):
        added = original(self, base, changes, name)
        return (
            added._replace(rows=added.rows.union(added.rows))
            if name == table
            else added
        )

    monkeypatch.setattr(Warehouse, "_addition", duplicate_added_rows)
    with pytest.raises(ConstraintViolation, match=f"{table}_id"):
        job(spark, odd_dir, warehouse.root)
    assert not warehouse.current()


def test_fact_tables_share_one_lineage_table(spark, warehouse):
    schema = "id bigint, origin_file string, origin_sheet string, origin_row bigint"
    fact_dfs = {
        "occurrence": create_df(spark, schema, [(9, "a", "S", 2)]),
        "citation": create_df(
            spark, schema, [(1, "a", "S", 2), (2, "a", "T", 2), (9,)]
        ),
    }
    snapshot = warehouse.publish_changes(
        warehouse.current(), migration.normalize_lineage(fact_dfs)
    )
    assert rows(snapshot["occurrence"]) == [(9, 1)]
    lineage = rows(
        migration.lineage_view(snapshot, "citation"),
        "id",
        "origin_sheet",
        "lineage_status",
    )
    assert lineage == [
        (1, None, "duplicate"),
        (2, "T", "linked"),
        (9, None, "no_origin"),
    ]


def test_exported_records_match_returned_records(spark, odd_dir, tmp_path):
    records_df = queries.export_occurrence_records(
        spark, odd_dir, str(tmp_path / "out")
    )
    assert rows(
        read_delimited(spark, str(tmp_path / "out"), records_df.schema)
    ) == rows(records_df)


def run_realignment(spark, before, after):
    staged_df = create_df(spark, "specimen_rows", make_sheet_rows(before))
    changed_rows = [
        row
        for row, old in zip(
            make_sheet_rows(after), [*make_sheet_rows(before), *[None] * len(after)]
        )
        if row != old
    ]
    edits_df = create_df(
        spark,
        "specimen_edits",
        [row | {"edit_id": 1, "edited_at": timestamp_at(1)} for row in changed_rows],
    )
    return realign_shifted_rows(
        staged_df,
        staged_df.selectExpr(*POSITION_COLUMNS, "source_row - 1 AS id"),
        edits_df,
    )


def make_tree_record(name, tag=None, sector="Q1"):
    return {
        "family": "Fabaceae",
        "species_raw": name,
        "registration_number": tag,
        "sector": sector,
    }


def test_realignment_preserves_ids_below_inserted_row(spark):
    before = [
        make_tree_record("Aa aa", "1"),
        make_tree_record("Bb bb", "2"),
        make_tree_record("Cc cc", "3"),
        make_tree_record("Dd dd"),
        make_tree_record("Ee ee", "5", "Q5"),
    ]
    after = [
        before[0],
        make_tree_record("Nn nn", "9", "Q9"),
        before[1],
        make_tree_record("Renamed", "AZUL 3"),
        make_tree_record("Dd dd", "4"),
        make_tree_record("Oo oo", "8", "Q8"),
    ]
    assert rows(
        run_realignment(spark, before, after),
        "id",
        "source_row",
        "previous_row",
        "movement",
    ) == [
        (1, 2, 2, "stayed"),
        (2, 4, 3, "moved"),
        (3, 5, 4, "moved"),
        (4, 6, 5, "moved"),
        (5, None, 6, "gone"),
        (6, 3, None, "new"),
        (7, 7, None, "new"),
    ]


def test_loading_resent_sheet_does_not_reassign_ids(spark, tmp_path, warehouse):
    before = [make_tree_record(f"Inga {n * 'x'}", str(n), f"Q{n}") for n in range(1, 5)]
    after = [
        make_tree_record("Ceiba", "9", "Q9"),
        before[2],
        make_tree_record("Ficus", "1"),
        before[1],
    ]
    append_input_file(
        tmp_path,
        "specimen_rows",
        make_sheet_rows(before, "a") + make_sheet_rows(before[:1], "b"),
    )
    append_input_file(tmp_path, "resent_specimens", make_sheet_rows(after, "a"))
    movements_df = queries.load_resent_sheets(spark, str(tmp_path), warehouse.root)
    assert rows(movements_df, "id", "source_row", "previous_row", "movement") == [
        (1, 4, 2, "moved"),
        (2, 5, 3, "moved"),
        (3, 3, 4, "moved"),
        (4, None, 5, "gone"),
        (6, 2, None, "new"),
    ]
    first_snapshot = warehouse.current()
    tags = rows(first_snapshot["occurrence_arboretum"], "id", "registration_number")
    assert [tag[-1] for _, tag in tags] == list("123419")
    queries.load_resent_sheets(spark, str(tmp_path), warehouse.root)
    assert warehouse.current().changed_since(first_snapshot) == ["tree_movements"]


def test_untagged_tree_renamed_in_place_keeps_its_id(spark):
    renamed = make_tree_record("Ficus alba") | {"family": "Moraceae"}
    assert rows(
        run_realignment(spark, [make_tree_record("Inga vera")], [renamed]),
        "id",
        "movement",
    ) == [(1, "stayed")]


def test_realignment_preserves_most_ids_after_random_inserts_and_edits(spark):
    rng = random.Random(6)

    def make_random_tree(tree_id):
        tag = str(tree_id) if rng.random() < 0.8 else None
        return make_tree_record(
            f"Inga {rng.choice('abcdefghij')}", tag, f"Q{tree_id // 40}"
        )

    before = [make_random_tree(n) for n in range(1, 401)]
    after, expected_row_by_id = [], {}
    for tree_id, record in enumerate(before, 1):
        if rng.random() < 0.03:
            after.append(make_random_tree(1_000 + tree_id))
        edit = rng.choice(
            [{}] * 7
            + [{"sector": "Z"}, {"species_raw": "Ficus"}, {"registration_number": None}]
        )
        after.append(record | edit)
        expected_row_by_id[tree_id] = len(after) + 1
    actual = rows(run_realignment(spark, before, after), "id", "source_row")
    assert sorted(row for _, row in actual if row) == list(range(2, len(after) + 2))
    assert sum(
        expected_row_by_id.get(tree_id) == row for tree_id, row in actual
    ) >= 0.97 * len(before)
