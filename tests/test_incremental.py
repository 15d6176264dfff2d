"""Check that incremental loads scale with batch size, not store size, and enforce constraints."""

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from leafledger.model.columns import (
    LONG,
    ORIGIN_COLUMNS,
    POSITION_COLUMNS,
    TEXT,
    schema,
)
from leafledger.model.store import GENUS, SPECIES, TABLES, TAXONOMY, get_constraints
from leafledger.operators.constraints import ConstraintViolation, enforce_constraints
from leafledger.operators.dimensions import (
    get_or_create_dimensions,
    compute_dimension_deltas,
)
from leafledger.operators.facts import lookup_existing_ids
from leafledger.plans.cleaning.trees import clean_specimens
from leafledger.plans.loading import kinds
from leafledger.plans.loading.changes import run_load
from leafledger.plans.loading.checks import validate_load
from leafledger.plans.loading.records import load_records
from leafledger.plans.loading.taxa import TAXON
from leafledger.plans.maintenance.queries import load_specimen_edits, reload_specimens
from leafledger.runtime import in_parallel
from leafledger.sources.merges import replace_groups, upsert_into
from leafledger.sources.warehouse import Changes, Revision, Warehouse
from leafledger.statements import build_statement
from tests.support.costs import costs
from tests.support.tables import count_row_occurrences, create_df, rows, run_sql

ROWS_PER_SHEET = 500
TAXON_SCHEMA = schema(n=LONG, **dict.fromkeys(TAXON, TEXT))
# An existing species, and a new species that places an existing genus under a different family.
TAXON_ROWS = [(1, None, "Fabaceae", "Inga", "verb"), (2, None, "Other", "Ingb", "x")]


def sheets(spark, first_file, last_file):
    """Generate staged rows for numbered files, with one genus per file and one species per row."""

    def digits_to_letters(number_expr):
        return f"translate(string({number_expr}), '0123456789', 'abcdeghijk')"

    return spark.range(
        first_file * ROWS_PER_SHEET, (last_file + 1) * ROWS_PER_SHEET
    ).selectExpr(
        f"format_string('file %03d', id div {ROWS_PER_SHEET}) AS source_file",
        "'S' AS source_sheet",
        f"id % {ROWS_PER_SHEET} + 2 AS source_row",
        "'Fabaceae' AS family",
        f"concat('Ing', {digits_to_letters(f'id div {ROWS_PER_SHEET}')}, ' ver', {digits_to_letters('id')}) AS species_raw",
        "string(id) AS registration_number",
        "'Q1' AS sector",
        "string(NULL) AS location_description",
        "'Adulto' AS reproductive_status",
    )


def load(warehouse, staged_df):
    return load_records(warehouse, {kinds.SPECIMENS: clean_specimens(staged_df)})


@pytest.fixture(scope="module")
def stores(spark):
    """Return two populated warehouses, the second ten times the size of the first."""

    def make_load_task(n_files):
        return lambda: load(
            Warehouse(spark, bucket_rows=4_096), sheets(spark, 0, n_files - 1)
        )

    return [
        release.warehouse
        for release in in_parallel(spark, [make_load_task(33), make_load_task(330)])
    ]


@pytest.fixture
def big(stores):
    return stores[1].current()


def test_reloading_one_file_reads_only_its_bucket(spark, big):
    table = big.tables["occurrence"]
    origins_df = sheets(spark, 7, 7).select(*POSITION_COLUMNS).toDF(*ORIGIN_COLUMNS)
    existing_ids_df = lookup_existing_ids(table, origins_df, ORIGIN_COLUMNS)
    scanned_dirs = {
        path.rsplit("/", 2)[1]
        for path in existing_ids_df.inputFiles()
        if "=occurrence/" in path
    }
    assert table.n_buckets > 40 and len(scanned_dirs) == 1
    assert rows(existing_ids_df, "id") == [
        (7 * ROWS_PER_SHEET + n + 1,) for n in range(ROWS_PER_SHEET)
    ]
    with costs(spark) as metrics:
        assert table.highest_id == table.n_rows
    assert metrics.rows_read == 0


def test_pruned_lookup_copies_only_batch_entries_and_matches_full_scan_ids(spark, big):
    batch_df = create_df(spark, TAXON_SCHEMA, TAXON_ROWS)
    pruned = get_or_create_dimensions(big.filled(), batch_df, TAXONOMY, ["n"])
    unpruned = get_or_create_dimensions(dict(big.filled()), batch_df, TAXONOMY, ["n"])
    assert rows(pruned[SPECIES].stored) == [(2, "Inga", None, "verb", None)]
    assert rows(pruned[GENUS].stored) == [
        (1, "Fabaceae", "Inga"),
        (2, "Fabaceae", "Ingb"),
    ]
    for rank in TAXONOMY:
        assert rows(pruned[rank].new) == rows(unpruned[rank].new)


def test_only_children_of_reparented_taxon_are_relinked(
    spark, big, monkeypatch, settings
):
    def spy_parquet_write(writer, path, original_write=DataFrameWriter.parquet):
        if "/relinked-" in path:
            written_dfs.append(writer._df)
        original_write(writer, path)

    written_dfs = []
    settings("spark.sql.maxMetadataStringLength", "1000")
    monkeypatch.setattr(DataFrameWriter, "parquet", spy_parquet_write)
    batch_df = create_df(spark, TAXON_SCHEMA, TAXON_ROWS)
    deltas = compute_dimension_deltas(
        big.filled(), get_or_create_dimensions(big.filled(), batch_df, TAXONOMY, ["n"])
    )
    expected = [
        (ROWS_PER_SHEET + n + 1, big.n_rows("genus") + 1) for n in range(ROWS_PER_SHEET)
    ]
    assert rows(deltas[SPECIES].relinked, "id", "id_genus") == expected
    assert deltas[GENUS].relinked is None

    (written_df,) = written_dfs
    assert len([path for path in written_df.inputFiles() if "=species/" in path]) == 1
    assert (
        "EqualTo(_genus,Ingb)"
        in written_df._jdf.queryExecution().executedPlan().toString()
    )


def test_sheet_load_cost_stays_flat_when_store_grows_tenfold(spark, stores):
    # Shift rows so every tag changes and one row is new, and move the genus to another family.
    edited_df = sheets(spark, 3, 3).withColumns(
        {"family": F.lit("Mimosaceae"), "source_row": F.col("source_row") + 1}
    )
    measurements = []
    for warehouse in stores:
        with costs(spark) as metrics:
            store = load(warehouse, edited_df)
        measurements.append(vars(metrics))
        enforce_constraints(store, get_constraints(store.filled()))
    small_metrics, big_metrics = measurements
    assert all(
        0 < big_metrics[name] < 2 * small_metrics[name] for name in small_metrics
    ), measurements


@pytest.mark.parametrize(
    ("table", "fault", "broken"),
    [
        ("occurrence", {}, "occurrence_origin"),
        ("occurrence", {"id": "1L", "origin_file": "'elsewhere'"}, "occurrence_id"),
        ("occurrence", {"id": "bigint(NULL)", "origin_row": "0L"}, "occurrence_id"),
        (
            "occurrence",
            {"id_species": "999999L", "origin_row": "0L"},
            "occurrence.id_species",
        ),
        (
            "occurrence",
            {"id_species": "0L", "origin_row": "0L"},
            "occurrence.id_species",
        ),
        ("occurrence_arboretum", {"id": "1L"}, "occurrence_arboretum_id"),
        ("occurrence_arboretum", {}, "occurrence_arboretum.id"),
        ("species", {}, "species_key"),
        ("species", {"id_author": "1L"}, "species.id_author"),
        ("species", {"id": "99999L", "epithet": "'nova'"}, "species_id"),
    ],
)
def test_constraint_violations_are_rejected_across_buckets(big, table, fault, broken):
    stored_table = big.tables[table]
    overrides = {"id": f"{stored_table.highest_id + 1}L"} | fault
    invalid_df = stored_table.rows.filter("id = 1").withColumns(
        {n: F.expr(v) for n, v in overrides.items()}
    )
    with pytest.raises(ConstraintViolation, match=rf"constraints: {broken}\w* \(1\)$"):
        run_load(big.warehouse, lambda _: Changes(append={table: invalid_df}))
    assert big.warehouse.current().number == big.number


def make_row_deletion(store, table, row_id):
    deleted_df = store.tables[table].rows.filter(f"id = {row_id}")
    return Changes(
        revise={table: Revision(deleted_df, lambda df: df.filter(f"id <> {row_id}"))}
    )


@pytest.mark.parametrize(
    ("table", "broken"),
    [
        ("species", "occurrence.id_species"),
        ("genus", "species.id_genus"),
        ("sector", "occurrence_arboretum.id_sector"),
        ("occurrence", "occurrence_arboretum.id"),
    ],
)
def test_deleting_referenced_row_is_rejected(big, table, broken):
    with pytest.raises(
        ConstraintViolation, match=rf"constraints: {broken}_orphaned \(1\)$"
    ):
        run_load(big.warehouse, lambda store: make_row_deletion(store, table, 1))
    assert big.warehouse.current().number == big.number


def test_deleting_row_with_its_referencing_rows_is_allowed(big):
    changes = make_row_deletion(big, "occurrence", 1) | make_row_deletion(
        big, "occurrence_arboretum", 1
    )
    draft = big.warehouse.write(big, changes)
    validate_load(big, draft, get_constraints(TABLES))
    assert draft.n_rows("occurrence") == big.n_rows("occurrence") - 1


def test_upserting_or_replacing_one_sheet_rewrites_one_bucket(spark):
    warehouse = Warehouse(spark, bucket_rows=2_000)
    key_cols = POSITION_COLUMNS
    staged_df = sheets(spark, 0, 199)
    edits_df = sheets(spark, 5, 5).filter("source_row < 52")

    def publish(build_changes, *args):
        before = warehouse.current()
        after = warehouse.publish_changes(before, build_changes(before, "rows", *args))
        return after, len(before.folders("rows") - after.folders("rows"))

    publish(upsert_into, edits_df, key_cols, staged_df)
    with costs(spark) as metrics:
        store, n_rewritten = publish(
            upsert_into, edits_df.selectExpr(*key_cols, "'Q2' AS sector"), key_cols
        )
    assert n_rewritten == 1 and len(store.folders("rows")) > 20
    assert (
        metrics.rows_written < 10_000 and metrics.rows_read < 4 * metrics.rows_written
    )
    assert rows(store["rows"].groupBy("sector").count()) == [("Q1", 99_950), ("Q2", 50)]

    replacement_df = edits_df.unionByName(sheets(spark, 200, 204))
    store, n_rewritten = publish(
        replace_groups, replacement_df.select(*key_cols[:2]).distinct(), replacement_df
    )
    assert n_rewritten == 1
    assert rows(store["rows"].groupBy("sector").count()) == [
        ("Q1", store.n_rows("rows"))
    ]
    assert store.n_rows("rows") == 204 * ROWS_PER_SHEET + 50


@pytest.mark.parametrize("query", [load_specimen_edits, reload_specimens])
def test_bucket_count_does_not_affect_results(
    spark, odd_dir, tmp_path, monkeypatch, like_a_cluster, query
):
    monkeypatch.setattr("leafledger.sources.warehouse.BUCKET_ROWS", 10)
    actual = query(spark, odd_dir, str(tmp_path)).toArrow()
    assert count_row_occurrences(actual) == count_row_occurrences(
        run_sql(odd_dir, build_statement(query.__name__))
    )
    first_release = Warehouse(spark, tmp_path).current()
    assert first_release.tables["species"].n_buckets > 1
    query(spark, odd_dir, str(tmp_path))
    assert not TABLES.keys() & Warehouse(spark, tmp_path).current().changed_since(
        first_release
    )
