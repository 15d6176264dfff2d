import pytest

from leafledger.operators import merge
from leafledger.partitions import bucket_of_folder
from leafledger.sources.merges import upsert_into
from leafledger.sources.warehouse import Warehouse
from tests.support.tables import create_df, rows

SCHEMA = "id bigint, name string, note string"


@pytest.fixture
def target(spark):
    return create_df(
        spark, SCHEMA, [(1, "a", "kept"), (2, "b", "kept"), (3, "c", None)]
    )


def test_upsert_updates_only_supplied_columns(spark, target):
    batch_df = create_df(spark, "name string, id int", [("A", 1), (None, 2), ("d", 4)])
    merged_df = merge.upsert_by_key(target, batch_df, ["id"])
    assert rows(merged_df) == [
        (1, "A", "kept"),
        (2, None, "kept"),
        (3, "c", None),
        (4, "d", None),
    ]
    assert rows(merge.upsert_by_key(merged_df, batch_df, ["id"])) == rows(merged_df)


def test_upsert_of_empty_batch_is_noop(spark, target):
    assert rows(
        merge.upsert_by_key(target, create_df(spark, SCHEMA, []), ["id"])
    ) == rows(target)


def test_upsert_rejects_and_reports_duplicate_key(spark, target):
    with pytest.raises(merge.DuplicateKeyError, match=r"\(2,\)"):
        merge.upsert_by_key(
            target, create_df(spark, SCHEMA, [(2, "x"), (2, "y"), (3, "z")]), ["id"]
        )


def test_duplicate_key_sample_is_limited_to_smallest_keys(spark):
    df = create_df(spark, "id int", [(n,) for n in range(20)] * 2 + [(-1,)])
    assert rows(merge.sample_duplicate_keys(df, ["id"])) == [(n, 2) for n in range(10)]


def test_insert_ignore_skips_existing_and_duplicate_keys(spark):
    stored_df = create_df(spark, "a int, b int", [(1, 10)])
    batch_df = create_df(spark, "a int, b int", [(1, 10), (2, 20), (2, 20)])
    assert rows(merge.insert_ignore(stored_df, batch_df, ["a", "b"])) == [(2, 20)]


def test_insert_ignore_keeps_first_row_per_new_key(spark, target):
    batch_df = create_df(
        spark, SCHEMA, [(1, "x", "1"), (7, "late", "2"), (7, None, "1")]
    )
    assert rows(merge.insert_ignore(target, batch_df, ["id"], ["note"])) == [
        (7, None, "1")
    ]


def test_key_matching_is_null_safe(spark, target):
    key_columns = ["id", "note"]
    batch_df = create_df(spark, SCHEMA, [(3, "C", None), (4, "d", None)])
    merged_df = merge.upsert_by_key(target, batch_df, key_columns)
    assert rows(merged_df.filter("note IS NULL")) == rows(batch_df)
    assert rows(merge.upsert_by_key(merged_df, batch_df, key_columns)) == rows(
        merged_df
    )
    assert rows(merge.insert_ignore(target, batch_df, key_columns), "id") == [(4,)]


def test_key_is_outdated_only_if_supplied_value_differs(spark, target):
    batch_df = create_df(
        spark, "note string, id bigint", [("kept", 1), (None, 2), (None, 3), ("x", 4)]
    )
    assert rows(merge.find_matched_keys(target, batch_df, ["id"])) == [
        (1, False),
        (2, True),
        (3, False),
    ]
    assert (
        rows(
            merge.find_matched_keys(target, batch_df.select("id"), ["id"]).filter(
                "_is_outdated"
            )
        )
        == []
    )


def test_upsert_rewrites_only_changed_buckets(spark):
    warehouse = Warehouse(spark, bucket_rows=50)
    stored_df = spark.range(1_000).selectExpr("id", "'old' AS name", "'kept' AS note")

    def upsert(batch_df):
        before = warehouse.current()
        changes = upsert_into(before, "rows", batch_df, ["id"], initial=stored_df)
        after = warehouse.publish_changes(before, changes)
        rewritten_buckets = set(
            map(bucket_of_folder, before.folders("rows") - after.folders("rows"))
        )
        return len(rewritten_buckets), after.written_since(before)

    upsert(stored_df.limit(0))
    assert len(warehouse.current().folders("rows")) >= 5
    full_batch_df = spark.range(1_100).selectExpr(
        "id", "if(id < 1000, 'old', 'new') AS name"
    )
    assert upsert(full_batch_df) == (0, {"rows": 100})
    assert upsert(full_batch_df) == (0, {})
    assert (
        upsert(full_batch_df.selectExpr("id", "if(id = 7, NULL, name) AS name"))[0] == 1
    )
    counts_df = warehouse.current()["rows"].groupBy("name", "note").count()
    assert rows(counts_df) == [
        (None, "kept", 1),
        ("new", None, 100),
        ("old", "kept", 999),
    ]
