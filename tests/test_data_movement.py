"""Check that jobs shuffle and write no more data than necessary. All test data is synthetic."""

import re
from pathlib import Path

import pytest

from leafledger.functions.codes import split_decode_multivalued
from leafledger.operators import constraints, facts, joins, ordered
from leafledger.plans.cleaning.trees import clean_specimens
from leafledger.plans.loading import kinds, queries, records, views
from leafledger.plans.maintenance import edits, realign, unify
from leafledger.plans.maintenance.change_log import build_change_log
from leafledger.runtime import input_bytes, materialize, scratch_scope
from leafledger.sources.merges import replace_groups
from leafledger.sources.warehouse import Changes, Revision, Warehouse
from tests.support.costs import costs
from tests.support.tables import create_df, rows

N_ROWS = 20_000


@pytest.fixture
def no_broadcasts(settings):
    settings("spark.sql.autoBroadcastJoinThreshold", "-1")


def test_scratch_scope_cleans_up_shuffle_files_of_finished_steps(spark):
    block_manager = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    )

    def list_shuffle_files():
        return {
            f
            for root in block_manager.localDirsString()
            for f in Path(root).glob("*/shuffle_*.data")
        }

    files_before = list_shuffle_files()
    with scratch_scope(spark):
        shuffled_df = materialize(spark.range(N_ROWS).repartition(4, "id"), "dealt")
        # Shuffle files are removed asynchronously while later steps run.
        assert any(
            shuffled_df.collect() and list_shuffle_files() <= files_before
            for _ in range(10)
        )


def make_staged_trees(spark, n_rows=N_ROWS):
    """Generate staged tree records with 200 rows per sheet and 20 distinct species."""
    trees_df = spark.range(n_rows).selectExpr(
        "md5(string(id div 200)) || '.xlsx' AS source_file",
        "'S' AS source_sheet",
        "id % 200 + 2 AS source_row",
        "'Fabaceae' AS family",
        "'Inga ver' || char(97 + id % 20) AS species_raw",
        "string(id) AS registration_number",
        "'Q1' AS sector",
        "string(NULL) AS location_description",
        "string(NULL) AS reproductive_status",
    )
    return materialize(trees_df, "trees")


def test_id_lookup_and_row_numbering_share_one_shuffle(spark):
    batch_df = spark.range(N_ROWS).selectExpr(
        "id AS place", "true AS is_fact", "bigint(NULL) AS id"
    )
    existing_ids_df = create_df(
        spark, "place bigint, id bigint", [(1, 5), (1, 7), (-1, 9)]
    )
    with costs(spark) as metrics:
        result = facts.assign_new_ids(
            batch_df, ["place"], {"true": 9}, [{"place": 2}], [existing_ids_df]
        )
    assert rows(result.rows, "place", "id") == [(0, 10), (1, 7)] + [
        (position, position + 9) for position in range(2, N_ROWS)
    ]
    assert (result.n_known, metrics.rows_shuffled) == (1, N_ROWS + 3)


def test_placeholder_audit_lowercases_only_short_values(spark):
    cells = ["N/A", 40 * "\u00a0" + "n/a ", "n/a and more", "", None]
    tables = {
        "t": materialize(
            create_df(spark, "cell string", [(cell,) for cell in cells]), "cells"
        )
    }
    report_df = constraints.audit_placeholders(tables, ["n/a"])
    assert rows(report_df) == [("t", "cell", 4, 2)]
    plan = report_df._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("length(") < plan.index("lower(")


@pytest.mark.usefixtures("no_broadcasts")
@pytest.mark.parametrize("n_words", [1, 1 << 19])
def test_bloom_filter_split_preserves_all_rows_at_any_saturation(
    spark, monkeypatch, n_words
):
    monkeypatch.setattr(joins, "_FILTER_WORDS", n_words)
    df = spark.range(2_000).selectExpr("nullif(id, 0) AS key")
    keys_df = df.filter("key % 50 = 0 OR key IS NULL")
    candidates_df, unmatched_df = joins.split_by_bloom_filter(df, keys_df)
    assert rows(candidates_df.union(unmatched_df)) == rows(df)
    assert set(rows(keys_df)) <= set(rows(candidates_df)) < set(rows(df))


@pytest.mark.usefixtures("no_broadcasts")
def test_bucket_rewrite_copies_unaffected_rows_into_their_buckets(spark, tmp_path):
    warehouse = Warehouse(spark, tmp_path, bucket_rows=N_ROWS // 4)
    initial_changes = Changes(
        {"t": spark.range(N_ROWS)}, partition_by={"t": "id"}, n_rows={"t": N_ROWS}
    )
    base = warehouse.publish_changes(warehouse.current(), initial_changes)
    deleted_df = spark.range(100)
    rewrite = Revision(
        deleted_df, lambda df: df.join(deleted_df, "id", "anti"), affected=deleted_df
    )
    with costs(spark) as metrics:
        table = warehouse.publish_changes(base, Changes(revise={"t": rewrite})).tables[
            "t"
        ]
    assert rows(table.rows) == rows(spark.range(100, N_ROWS))
    assert table.n_rows == N_ROWS - 100
    assert all(
        table.buckets_of(table.read(table.folders_in({n}))) == {n} for n in range(4)
    )
    assert metrics.rows_shuffled < N_ROWS / 10


def load_trees(warehouse, staged_df):
    return records.load_records(
        warehouse, {kinds.SPECIMENS: clean_specimens(staged_df)}
    )


def test_occurrence_view_does_not_shuffle_full_records_per_dimension(
    spark, warehouse, request
):
    store = load_trees(warehouse, make_staged_trees(spark))
    request.getfixturevalue("no_broadcasts")
    with costs(spark) as metrics:
        actual = views.occurrence_view(store).collect()
    assert [(row.genus, row.sector) for row in actual] == N_ROWS * [("Inga", "Q1")]
    assert metrics.rows_shuffled < 6 * N_ROWS


@pytest.mark.usefixtures("no_broadcasts")
def test_block_join_colocates_adjacent_keys_in_one_shuffle(spark, monkeypatch):
    monkeypatch.setattr("leafledger.runtime.MAX_TASK_BYTES", 100_000)
    left_df = spark.range(N_ROWS)
    right_dfs = [
        left_df.filter(f"id % {n} = 0").selectExpr("id", f"-id AS by_{n}")
        for n in (2, 4)
    ]
    joined_df = joins.join_in_blocks(left_df, right_dfs, ["id"], "left")
    with costs(spark) as metrics:
        actual = rows(joined_df.selectExpr("*", "spark_partition_id()"))
    expected_df = left_df.join(right_dfs[0], "id", "left").join(
        right_dfs[1], "id", "left"
    )
    assert [row[:-1] for row in actual] == rows(expected_df)
    assert (
        len({row[-1] for row in actual[:4_000]}) == 1 < len({row[-1] for row in actual})
    )
    assert metrics.rows_shuffled == 1.75 * N_ROWS


@pytest.mark.usefixtures("no_broadcasts")
@pytest.mark.parametrize("collide", [False, True])
def test_species_lookup_handles_hash_collisions(spark, warehouse, monkeypatch, collide):
    if collide:
        key_hash = facts._key_hash
        monkeypatch.setattr(facts, "_key_hash", lambda key: key_hash(key) % 2)
    trees_df = views.tree_view(load_trees(warehouse, make_staged_trees(spark, 40)))
    assert rows(trees_df, "id", "epithet") == [
        (n + 1, f"ver{chr(97 + n % 20)}") for n in range(40)
    ]


@pytest.mark.usefixtures("no_broadcasts")
def test_species_remap_shuffles_only_affected_facts(spark, warehouse):
    stored_df = spark.range(N_ROWS).selectExpr(
        "id", "id % 100 AS id_species", "'a' AS origin_file"
    )
    base = warehouse.replace_tables({"t": stored_df})
    id_mapping_df = spark.range(1).selectExpr("id AS id_species", "1L AS kept_id")
    with costs(spark) as metrics:
        store = warehouse.publish_changes(
            base, unify._remap_species_references("t", base["t"], id_mapping_df)
        )
    assert rows(store["t"]) == [(n, n % 100 or 1, "a") for n in range(N_ROWS)]
    assert metrics.rows_shuffled < N_ROWS / 10


@pytest.mark.usefixtures("no_broadcasts")
def test_change_log_shuffles_few_unchanged_rows(spark, warehouse):
    old_df = spark.range(N_ROWS).selectExpr("id", "'L.' AS name")
    new_df = spark.range(1, N_ROWS + 1).selectExpr(
        "id", "if(id = 99, NULL, 'L.') AS name"
    )
    releases = [warehouse.replace_tables({"author": df}) for df in (old_df, new_df)]
    with costs(spark) as metrics:
        actual = rows(build_change_log(*releases), "change", "row_key")
    assert actual == [("deleted", "0"), ("inserted", str(N_ROWS)), ("updated", "99")]
    assert metrics.rows_shuffled < N_ROWS / 4


@pytest.mark.usefixtures("no_broadcasts")
def test_reloaded_batch_is_shuffled_once(spark):
    batch_df = spark.range(N_ROWS).selectExpr("'a.xlsx' AS file", "id AS row")
    stored_df = batch_df.filter("row = 1").selectExpr("*", "5L AS id")
    with costs(spark) as metrics:
        result = facts.assign_fact_ids(
            stored_df, batch_df, batch_df.columns, batch_df.columns
        )
    assert rows(result.rows.filter("row < 3"), "row", "id") == [(0, 6), (1, 5), (2, 7)]
    assert metrics.rows_shuffled < 2 * N_ROWS


def make_sector_edits(staged_df):
    """Build edits that move one tree per sheet to another sector."""
    metadata_exprs = (
        "bigint(registration_number) AS edit_id",
        "timestamp'2024-07-01' AS edited_at",
    )
    return (
        staged_df.filter("source_row = 9")
        .drop("sector")
        .selectExpr("*", "'Q2' AS sector", *metadata_exprs)
    )


def test_edits_to_every_sheet_shuffle_few_stored_trees(spark, warehouse, request):
    staged_df = make_staged_trees(spark)
    load_trees(warehouse, staged_df)
    request.getfixturevalue("no_broadcasts")
    with costs(spark) as metrics:
        store = load_trees(warehouse, make_sector_edits(staged_df))
    sector_counts_df = store["occurrence_arboretum"].groupBy("id_sector").count()
    assert rows(sector_counts_df) == [(1, N_ROWS - 100), (2, 100)]
    assert metrics.rows_shuffled < N_ROWS / 2


@pytest.mark.usefixtures("no_broadcasts")
def test_unedited_trees_keep_their_ids_and_skip_matching(spark):
    staged_df = make_staged_trees(spark)
    ids_df = staged_df.selectExpr(
        *staged_df.columns[:3], "bigint(registration_number) + 1 AS id"
    )
    with costs(spark) as metrics:
        actual = rows(
            realign.realign_shifted_rows(
                staged_df, ids_df, make_sector_edits(staged_df)
            ),
            "id",
            "movement",
        )
    assert actual == [(n + 1, "stayed") for n in range(N_ROWS)]
    assert metrics.rows_shuffled < 2 * N_ROWS


@pytest.mark.usefixtures("no_broadcasts")
def test_specimen_history_shuffles_only_edited_positions(spark):
    staged_df = make_staged_trees(spark)
    with costs(spark) as metrics:
        actual = rows(
            edits.build_specimen_history(staged_df, make_sector_edits(staged_df)),
            "version_no",
            "sector",
        )
    assert actual == N_ROWS * [(1, "Q1")] + 100 * [(2, "Q2")]
    assert metrics.rows_shuffled < N_ROWS / 4


def test_text_columns_compress_better_than_default_parquet(spark, warehouse, tmp_path):
    text_df = spark.range(N_ROWS).selectExpr(
        *(f"md5(string(id + {n})) AS c{n}" for n in range(9))
    )
    text_df.write.parquet(str(tmp_path / "plain"))
    baseline_df = spark.read.parquet(str(tmp_path / "plain"))
    for stored_df in (
        warehouse.replace_table("t", text_df),
        materialize(text_df, "texts"),
    ):
        assert input_bytes(stored_df) < 0.7 * input_bytes(baseline_df)
        assert rows(stored_df) == rows(baseline_df)


@pytest.mark.usefixtures("no_broadcasts")
def test_replacing_sheets_does_not_shuffle_unaffected_sheets(spark, tmp_path):
    staged_df = make_staged_trees(spark)
    warehouse = Warehouse(spark, tmp_path, bucket_rows=N_ROWS // 2)
    initial_changes = Changes(
        {"t": staged_df}, partition_by={"t": "source_file"}, n_rows={"t": N_ROWS}
    )
    base = warehouse.publish_changes(warehouse.current(), initial_changes)
    replacement_df = staged_df.filter(
        "source_row = 2 AND int(registration_number) < 1000"
    )
    with costs(spark) as metrics:
        changes = replace_groups(
            base, "t", replacement_df.select("source_file"), replacement_df
        )
        store = warehouse.publish_changes(base, changes)
    assert rows(store["t"]) == rows(
        replacement_df.union(staged_df.filter("int(registration_number) >= 1000"))
    )
    assert metrics.rows_shuffled < N_ROWS / 4


@pytest.mark.usefixtures("no_broadcasts")
def test_detail_join_shuffles_fewer_bytes_than_plain_join(spark, settings):
    settings("spark.sql.shuffle.partitions", "100")
    trees_df = make_staged_trees(spark).selectExpr(
        "bigint(registration_number) AS id", "*"
    )
    occurrence_df = trees_df.selectExpr(
        "id", "source_file", "'specimens' AS origin_source"
    )
    store = {
        "occurrence": occurrence_df,
        "occurrence_arboretum": trees_df.select("id", "sector"),
    }
    with costs(spark) as baseline_metrics:
        expected = rows(
            occurrence_df.drop("origin_source").join(
                store["occurrence_arboretum"], "id"
            )
        )
    with costs(spark) as metrics:
        assert (
            rows(queries._read_records_with_details(store, kinds.SPECIMENS)) == expected
        )
    assert metrics.bytes_shuffled < 0.6 * baseline_metrics.bytes_shuffled


def get_parquet_dtypes(df):
    return df.sparkSession.read.parquet(*df.inputFiles()).dtypes


@pytest.mark.parametrize(("n_rows", "n_columns"), [(100, 3), (5_000_000, 2)])
def test_combined_write_pads_schemas_of_small_tables_only(
    spark, warehouse, n_rows, n_columns
):
    tables = {
        name: spark.range(100).selectExpr("id", f"-id AS {name}") for name in "ab"
    }
    partition_keys = dict.fromkeys(tables, "id")
    row_counts = dict.fromkeys(tables, n_rows)
    changes = Changes(
        tables, partition_by=partition_keys, n_rows=row_counts
    ).in_one_write("both")
    store = warehouse.publish_changes(warehouse.current(), changes)
    for name, expected_df in tables.items():
        table = store.tables[name]
        assert (rows(table.rows), table.n_rows, table.highest_id) == (
            rows(expected_df),
            100,
            99,
        )
        assert len(get_parquet_dtypes(table.rows)) == n_columns
        for bucket in range(table.n_buckets):
            assert table.buckets_of(table.read(table.folders_in({bucket}))) == {bucket}


def test_materialized_scan_stores_forward_filled_column_once(spark):
    df = create_df(
        spark, "place bigint, cell string", [(1, "a"), (2, None), (3, None), (4, "b")]
    )
    forward_fill = {"cell": ordered.RunningAggregate("last", df["cell"])}
    filled_df, totals = ordered.prefix_scan(
        df, ["place"], forward_fill, splits=[{"place": 3}], keep=True
    )
    assert (rows(filled_df), totals) == (
        [(1, "a"), (2, "a"), (3, "a"), (4, "b")],
        {"cell": "b"},
    )
    assert [dtype for _, dtype in get_parquet_dtypes(filled_df)].count("string") == 1


def test_materialized_scan_preserves_column_order(spark):
    df = create_df(spark, "cell string, place bigint", [("a", 1), (None, 2)])
    forward_fill = {"cell": ordered.RunningAggregate("last", df["cell"])}
    assert rows(ordered.prefix_scan(df, ["place"], forward_fill, keep=True).rows) == [
        ("a", 1),
        ("a", 2),
    ]


def test_single_value_decodes_like_delimited_list(spark):
    raw_values = [None, "", "\u00a0", " s\t", "Zé", "s + S+Zé"]
    df = create_df(spark, "cell string", [(cell,) for cell in raw_values])
    df = df.selectExpr("cell", "cell || '+' AS listed")
    decoded_df = df.select(
        *(split_decode_multivalued(c, "+", {"S": "Solo"}) for c in df.columns)
    )
    expected = [[], [], [], ["Solo"], ["Zé"], ["Solo", "Zé"]]
    assert [tuple(row) for row in decoded_df.collect()] == [
        (items, items) for items in expected
    ]
