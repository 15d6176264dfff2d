"""Tests for incremental loads; the SQL statements cover loading into an empty warehouse."""

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException, PySparkException
from leafledger.operators.constraints import ConstraintViolation
from leafledger.plans.cleaning.bryophytes import clean_bryophytes
from leafledger.plans.cleaning.jobs import clean_sources
from leafledger.plans.cleaning.trees import (
    clean_bed_inventory,
    clean_checklist,
    clean_specimens,
)
from leafledger.plans.loading import integration, kinds, species
from leafledger.plans.loading.changes import run_load
from leafledger.plans.loading.records import load_one_by_one, load_records
from leafledger.plans.maintenance.migration import import_legacy_taxonomy
from leafledger.sources.legacy import split_taxonomy_tables
from leafledger.sources.warehouse import Changes, Warehouse
from tests.support.odd_rows import GAZETTEER
from tests.support.tables import create_df, rows, make_sheet_rows


def load_trees(warehouse, records):
    staged_df = create_df(warehouse.spark, "specimen_rows", records)
    return load_records(warehouse, {kinds.SPECIMENS: clean_specimens(staged_df)})


def test_reload_upserts_without_deleting(warehouse):
    initial = [
        {"species_raw": "Inga vera", "sector": "Q1"},
        {"species_raw": "?"},
        {"species_raw": "Ficus"},
    ]
    load_trees(warehouse, make_sheet_rows(initial, "b.xlsx"))
    edited = make_sheet_rows(
        [{"species_raw": "Ficus"}, {"species_raw": "Ceiba cf. alba", "sector": "Q2"}],
        "b.xlsx",
    )
    snapshot = load_trees(
        warehouse,
        edited
        + make_sheet_rows([{"species_raw": "Inga vera", "sector": "Q1"}], "a.xlsx"),
    )
    columns = (
        "id",
        "origin_file",
        "origin_row",
        "id_species",
        "identification_qualifier",
    )
    assert rows(snapshot["occurrence"], *columns) == [
        (1, "b.xlsx", 2, 2, None),
        (2, "b.xlsx", 3, 3, "cf."),
        (3, "b.xlsx", 4, 2, None),
        (4, "a.xlsx", 2, 1, None),
    ]
    assert rows(snapshot["occurrence_arboretum"], "id", "id_sector") == [
        (1, None),
        (2, 2),
        (3, None),
        (4, 1),
    ]
    assert rows(snapshot["sector"]) == [(1, "Q1"), (2, "Q2")]


def test_identical_reload_rewrites_no_tables(warehouse):
    first, second = (
        load_trees(warehouse, make_sheet_rows([{"species_raw": "Inga vera L."}, {}]))
        for _ in range(2)
    )
    assert second.changed_since(first) == []


def test_rejects_duplicate_source_position(warehouse):
    with pytest.raises(ConstraintViolation, match="occurrence_origin"):
        load_trees(warehouse, make_sheet_rows([{"species_raw": "Inga vera"}]) * 2)
    assert not warehouse.current().filled()


def test_reloading_renamed_row_preserves_other_files(spark):
    warehouse = Warehouse(spark, bucket_rows=0.01)
    for name in ("Inga", "Ficus", "Ceiba"):
        trees = [{"species_raw": f"{name} {epithet}"} for epithet in ("vera", "alba")]
        before = load_trees(warehouse, make_sheet_rows(trees, name))
    renamed = {"family": "Moraceae", "species_raw": "Ficus nova"}
    after = load_trees(warehouse, make_sheet_rows([renamed], "Ficus"))
    # The genus gains a second row with a family, so its two existing species are relinked to it.
    assert after.written_since(before) == {
        "family": 1,
        "genus": 1,
        "occurrence": 2,
        "species": 3,
    }
    assert [genus_id for _, genus_id in rows(after["species"], "id", "id_genus")] == [
        1,
        1,
        4,
        4,
        3,
        3,
        4,
    ]
    assert [n for _, n in rows(after["occurrence"], "id", "id_species")] == [
        1,
        2,
        7,
        4,
        5,
        6,
    ]


@pytest.mark.parametrize("together", [True, False])
def test_bed_and_specimen_rows_at_same_position_are_distinct(
    spark, warehouse, together
):
    def make_staged_df(table, tag):
        return create_df(
            spark,
            table,
            make_sheet_rows([{"species_raw": "Inga", "registration_number": tag}]),
        )

    specimens = {
        kinds.SPECIMENS: clean_specimens(make_staged_df("specimen_rows", "RBRv1"))
    }
    beds = {kinds.BEDS: clean_bed_inventory(make_staged_df("bed_rows", "RBRv2"))}
    load_records(warehouse, specimens | beds if together else specimens)
    trees_df = load_records(warehouse, beds)["occurrence_arboretum"]
    assert rows(trees_df, "id", "registration_number") == [(1, "RBRv1"), (2, "RBRv2")]


def test_combined_load_publishes_once_and_matches_sequential_load(spark, warehouse):
    tree = {
        "family": "Mimosaceae",
        "species_raw": "Inga vera",
        "reproductive_status": "Adulto",
    }
    # The second source assigns the genus to another family, which relinks the first source's species.
    bed = {
        "family": "Fabaceae",
        "species_raw": "Inga alba",
        "sector_location": "Q1",
        "height": "2",
    }
    clean_dfs = {
        kinds.SPECIMENS: clean_specimens(
            create_df(spark, "specimen_rows", make_sheet_rows([tree]))
        ),
        kinds.BEDS: clean_bed_inventory(
            create_df(spark, "bed_rows", make_sheet_rows([bed]))
        ),
    }
    combined = load_records(warehouse, clean_dfs)
    sequential = load_one_by_one(Warehouse(spark), clean_dfs)
    assert sequential.number == combined.number + 1
    assert rows(combined["species"], "id", "id_genus") == [(1, 2), (2, 2)]
    for name in {*combined.filled(), *sequential.filled()}:
        assert rows(combined[name]) == rows(sequential[name]), name


def test_only_legacy_rows_may_violate_key_constraints(spark, warehouse):
    # Two duplicate species that reference a missing genus.
    legacy_rows = [(n, "species", 9, None, "vera") for n in (1, 2)]
    import_legacy_taxonomy(
        warehouse, split_taxonomy_tables(create_df(spark, "stored_taxa", legacy_rows))
    )
    assert (
        load_trees(warehouse, make_sheet_rows([{"species_raw": "Inga alba"}])).n_rows(
            "species"
        )
        == 3
    )
    duplicate_df = create_df(
        spark, warehouse.current().tables["species"].schema, [(4, 9, None, "vera")]
    )
    with pytest.raises(
        ConstraintViolation, match=r"species.id_genus \(1\), species_key \(1\)"
    ):
        run_load(warehouse, lambda snapshot: Changes(append={"species": duplicate_df}))


def test_bridge_tables_are_append_only(spark, warehouse):
    kind = kinds.build_bryophyte_kind(create_df(spark, "gazetteer", GAZETTEER))
    for remark in ("sombra; zona", "acro; sombra"):
        staged_df = create_df(
            spark,
            "bryophyte_rows",
            make_sheet_rows(
                [{"plot": "4*", "remark": "x"}, {"genus": "Bryum", "remark": remark}]
            ),
        )
        snapshot = load_records(warehouse, {kind: clean_bryophytes(staged_df)})
    assert rows(snapshot["remark"]) == [
        (1, "sombra"),
        (2, "x"),
        (3, "zona"),
        (4, "acrocárpico"),
    ]
    assert rows(snapshot["occurrence_remark"]) == [(1, 1), (1, 3), (1, 4)]
    assert rows(snapshot["plot"]) == [(1, "4", GAZETTEER[-1][-1])]
    assert rows(snapshot["rejected_bryophytes"], "source_row", "reject_reason") == [
        (2, "no_taxon")
    ]


def test_failing_source_leaves_earlier_sources_published(spark, warehouse):
    staged_dfs = {
        "specimens": create_df(
            spark, "specimen_rows", make_sheet_rows([{"species_raw": "Inga vera"}])
        ),
        "citations": create_df(
            spark,
            "citation_rows",
            make_sheet_rows([{"species_raw": "Ficus alba", "quantity": "1e30"}]),
        ),
    }
    with pytest.raises(PySparkException, match="not within 64 bits"):
        integration.integrate_sources(
            warehouse, staged_dfs, create_df(spark, "gazetteer", [])
        )
    snapshot = warehouse.current()
    assert rows(snapshot["genus"], "name") == [("Inga",)]
    assert (
        snapshot.n_rows("occurrence"),
        snapshot.n_rows("bibliographic_citation"),
    ) == (1, 0)


def test_read_and_analysis_errors_are_not_retried(spark, warehouse, tmp_path, caplog):
    create_df(
        spark, "bed_rows", make_sheet_rows([{"species_raw": "Inga"}])
    ).write.parquet(f"{tmp_path}/beds")
    clean_dfs = {
        kinds.SPECIMENS: clean_specimens(
            create_df(spark, "specimen_rows", make_sheet_rows([{}]))
        ),
        kinds.BEDS: clean_bed_inventory(spark.read.parquet(f"{tmp_path}/beds")),
    }
    for file in tmp_path.glob("beds/*.parquet"):
        file.write_bytes(b"made-up damage")
    with pytest.raises((PySparkException, Py4JJavaError), match="FAILED_READ_FILE"):
        load_records(warehouse, clean_dfs)
    with pytest.raises(AnalysisException, match="height_m"):
        load_records(
            warehouse, clean_dfs | {kinds.BEDS: clean_dfs[kinds.BEDS].drop("height_m")}
        )
    assert "one by one" not in caplog.text and not warehouse.current().filled()


def test_constraint_violation_blocks_later_sources(spark, warehouse):
    trees = make_sheet_rows([{"species_raw": "Inga vera"}])
    clean_dfs = {
        kinds.SPECIMENS: clean_specimens(create_df(spark, "specimen_rows", trees * 2)),
        kinds.BEDS: clean_bed_inventory(create_df(spark, "bed_rows", trees)),
    }
    with pytest.raises(ConstraintViolation, match="occurrence_origin"):
        load_records(warehouse, clean_dfs)
    assert not warehouse.current().filled()


def test_failed_cleaning_preserves_previous_clean_table(spark, warehouse):
    def run_cleaning(status):
        staged_df = create_df(
            spark,
            "bryophyte_rows",
            make_sheet_rows([{"identification_status": status}]),
        )
        clean_sources(warehouse, {"bryophytes": staged_df})

    run_cleaning("2")
    with pytest.raises(PySparkException, match="identification_status"):
        run_cleaning("dois")
    assert rows(warehouse.current()["clean_bryophytes"], "identification_status") == [
        (2,)
    ]
