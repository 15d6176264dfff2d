import pytest
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import functions as F

from leafledger.model.columns import LONG, schema
from leafledger.operators.constraints import ConstraintViolation, ForeignKey
from leafledger.sources.exports import read_delimited, write_delimited
from leafledger.sources.inputs import scan_table
from leafledger.sources.merges import replace_groups
from leafledger.sources.warehouse import (
    Changes,
    ConcurrentReleaseError,
    Revision,
    Warehouse,
)
from tests.support.tables import create_df, rows

ID_SCHEMA = schema(id=LONG)


def ids(spark, *values):
    return create_df(spark, ID_SCHEMA, [(value,) for value in values])


def test_failed_refresh_preserves_all_previous_tables(spark, warehouse):
    warehouse.replace_tables({"a": ids(spark, 1), "b": ids(spark, 1)})
    failing_df = spark.range(1).filter(F.raise_error(F.lit("made-up failure")).isNull())
    with pytest.raises(PySparkException, match="made-up failure"):
        warehouse.replace_tables({"a": ids(spark, 2), "b": failing_df})
    release = Warehouse(spark, warehouse.root).current()
    assert (rows(release["a"]), rows(release["b"])) == ([(1,)], [(1,)])


def test_foreign_key_violation_aborts_publish(spark, warehouse):
    base = warehouse.replace_tables({"parent": ids(spark, 1)})
    changes = Changes(
        replace={"parent": ids(spark, 2)}, append={"child": ids(spark, 99)}
    )
    with pytest.raises(ConstraintViolation):
        warehouse.publish_checked(
            base, changes, [ForeignKey("link", "child", "id", "parent")]
        )
    assert {name: rows(df) for name, df in warehouse.current().items()} == {
        "parent": [(1,)]
    }


def test_overwriting_table_from_itself_preserves_old_releases(spark, warehouse):
    original_df = warehouse.replace_table("a", ids(spark, 1))
    assert rows(
        warehouse.replace_table("a", original_df.selectExpr("id + 1 AS id"))
    ) == [(2,)]
    assert rows(warehouse.replace_table("a", ids(spark))) == []
    assert rows(warehouse.release(1)["a"]) == [(1,)]


def append(warehouse, df, key="id div 10"):
    changes = Changes(
        append={"a": df}, partition_by={"a": key}, n_rows={"a": df.count()}
    )
    return warehouse.publish_changes(warehouse.current(), changes)


def test_appends_accumulate_and_fragmented_bucket_is_compacted(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr("leafledger.sources.warehouse._MAX_FOLDERS", 3)
    releases = [
        append(warehouse, ids(spark, *batch))
        for batch in ([0, 1, 2, 3], [4], [5], [6], [7])
    ]
    latest = releases[-1]
    assert (rows(latest["a"]), latest.n_rows("a")) == ([(n,) for n in range(8)], 8)
    assert [len(release.folders("a")) for release in releases] == [1, 2, 3, 1, 2]
    with pytest.raises(ValueError, match="Cannot append"):
        warehouse.write(
            latest, Changes(append={"a": create_df(spark, "id string", [])})
        )


def test_update_rewrites_only_affected_buckets(spark):
    warehouse = Warehouse(spark, bucket_rows=0.01)
    before = append(warehouse, spark.range(100), key="abs(id) div 10")
    for values, n_rewritten in [
        ((5, 7), 10),
        ((15, 95, 500), 20),
        ((6,), 10),
        ((500,), 0),
    ]:
        negated_id = F.when(F.col("id").isin(*values), -F.col("id")).otherwise(
            F.col("id")
        )
        rewrite = Revision(
            ids(spark, *values),
            lambda df, new_id=negated_id: df.withColumn("id", new_id),
        )
        after = warehouse.publish_changes(before, Changes(revise={"a": rewrite}))
        assert (after.written_since(before).get("a", 0), after.n_rows("a")) == (
            n_rewritten,
            100,
        )
        assert len(after.folders("a") & before.folders("a")) == 10 - n_rewritten // 10
        before = after
    expected = sorted((-n if n in (5, 6, 7, 15, 95) else n,) for n in range(100))
    assert rows(warehouse.current()["a"]) == expected
    assert rows(warehouse.release(1)["a"]) == [(n,) for n in range(100)]


def test_growing_table_is_repartitioned_into_more_buckets(spark):
    warehouse = Warehouse(spark, bucket_rows=100)
    id_ranges = [(0, 100), (100, 200), (200, 300), (300, 400), (400, 3_000)]
    tables = [
        append(warehouse, spark.range(*id_range)).tables["a"] for id_range in id_ranges
    ]
    assert [table.n_buckets for table in tables] == [1, 1, 3, 3, 30]
    table = Warehouse(spark, warehouse.root).current().tables["a"]
    assert (
        rows(table.rows) == [(n,) for n in range(3_000)] and table.highest_id == 2_999
    )
    scanned_rows = rows(table.near(create_df(spark, "id int", [(42,)])))
    assert (42,) in scanned_rows and len(scanned_rows) < 300


def test_small_tables_share_one_write_and_keep_their_schemas(spark, warehouse):
    tables = {
        "a": create_df(
            spark, "id bigint, name string, _hidden int", [(1, "x", 0), (2, None, 0)]
        ),
        "b": create_df(spark, "height double, id bigint", [(1.5, 7)]),
        "empty": ids(spark),
        "clashing": create_df(spark, "ID string", [("text",)]),
    }
    changes = Changes(replace=tables).in_one_write("small")
    release = warehouse.publish_changes(warehouse.current(), changes)
    assert {name: rows(df) for name, df in warehouse.current().items()} == {
        name: rows(df.drop("_hidden")) for name, df in tables.items()
    }
    assert [release.tables[name].highest_id for name in tables] == [2, 7, None, None]
    a_dir, b_dir, conflicting_dir = (
        min(release.folders(name)).split("/")[1] for name in ("a", "b", "clashing")
    )
    assert a_dir == b_dir != conflicting_dir


def test_concurrent_write_from_stale_release_raises(spark, warehouse):
    base = warehouse.current()
    warehouse.replace_table("a", ids(spark, 1))
    with pytest.raises(ConcurrentReleaseError):
        warehouse.publish_changes(base, Changes(replace={"a": ids(spark, 2)}))


def test_create_missing_preserves_existing_tables(spark, warehouse):
    warehouse.replace_table("a", ids(spark, 1))
    release = warehouse.create_missing({"a": ID_SCHEMA, "b": ID_SCHEMA})
    assert (rows(release["a"]), rows(release["b"]), list(release.filled())) == (
        [(1,)],
        [],
        ["a"],
    )


def test_root_path_with_glob_characters_can_be_reopened(spark, tmp_path):
    root = tmp_path / "store [2024] {a,b}"
    Warehouse(spark, root).replace_table("a", ids(spark, 1))
    assert rows(Warehouse(spark, root).current()["a"]) == [(1,)]


def test_if_missing_returns_empty_df_only_for_missing_table(spark, tmp_path):
    assert rows(scan_table(spark, str(tmp_path / "none"), if_missing=ID_SCHEMA)) == []
    with pytest.raises(AnalysisException):
        scan_table(spark, str(tmp_path / "none"))
    ids(spark, 1).write.parquet(str(tmp_path / "ids"))
    with pytest.raises(AnalysisException):
        scan_table(spark, str(tmp_path / "ids"), ["unknown"], if_missing=ID_SCHEMA)


def test_delimited_text_round_trip_is_lossless(spark, tmp_path):
    cells = [None, "", " é ", 'say "a\tb"', "two\nlines", "back\\slash", "#1"]
    df = create_df(spark, "id bigint, cell string", list(enumerate(cells)))
    write_delimited(df, str(tmp_path / "out"))
    assert rows(read_delimited(spark, str(tmp_path / "out"), df.schema)) == rows(df)


def test_replaces_large_group_in_table_with_map_column(
    spark, warehouse, like_a_cluster
):
    df = spark.range(60).selectExpr(
        "id div 50 AS sheet", "id", "map('row', id) AS cells"
    )
    base = warehouse.replace_tables({"a": df})
    replacement_df = df.filter("id = 7")
    changes = replace_groups(base, "a", replacement_df.select("sheet"), replacement_df)
    actual = rows(warehouse.publish_changes(base, changes)["a"], "cells.row")
    assert actual == [(n,) for n in (7, *range(50, 60))]
