from collections import Counter

import pytest
from pyspark.sql import functions as F

from leafledger.operators.joins import (
    compute_salt_counts,
    filter_by_values,
    lookup,
    prefilter_by_keys,
    tiled_join,
)
from tests.support.tables import create_df, rows


@pytest.mark.parametrize("salted", [False, True])
def test_lookup_is_null_safe_left_join(spark, request, salted):
    if salted:
        request.getfixturevalue("like_a_cluster")
    keys = [("a", 1)] * 20 + [(None, 1)] * 10 + [("b", None), ("c", 3)]
    names = {
        ("a", 1): "hot",
        (None, 1): "nameless",
        ("b", None): "rare",
        ("d", 4): "unused",
    }
    fact_df = create_df(
        spark, "id int, k string, n int", [(i, *key) for i, key in enumerate(keys)]
    )
    lookup_df = create_df(
        spark, "k string, n bigint, name string", [(*k, v) for k, v in names.items()]
    )
    expected = [(i, *key, names.get(key)) for i, key in enumerate(keys)]
    assert rows(lookup(fact_df, lookup_df, ["k", "n"], ["id"])) == expected


@pytest.mark.usefixtures("like_a_cluster")
def test_lookup_spreads_hot_key_across_partitions(spark, settings, monkeypatch):
    settings("spark.sql.adaptive.coalescePartitions.enabled", "false")
    monkeypatch.setattr("leafledger.runtime.MAX_TASK_BYTES", 2_000)
    fact_df = spark.range(12_000).selectExpr("id", "if(id % 4 > 0, 0, id) AS key")
    lookup_df = spark.range(12_000).selectExpr("id AS key", "id + 1 AS value")
    counts_df = (
        lookup(fact_df, lookup_df, ["key"], ["id"])
        .groupBy(F.spark_partition_id())
        .agg(F.count("value"))
    )
    partition_sizes = [n for _, n in rows(counts_df)]
    assert sum(partition_sizes) == 12_000
    assert max(partition_sizes) < 4_000


def test_uniform_keys_are_not_salted(spark):
    fact_df = spark.range(10_000).selectExpr("id % 100 AS key", "id")
    assert compute_salt_counts(fact_df, [["key"], ["id"]]) == [{}, {}]


def test_salt_count_scales_with_hot_key_frequency(spark, settings):
    # 90,000 rows over 1,500 partitions average 60 each. One key has 13,000 rows; 1,100 keys have 70.
    settings("spark.sql.shuffle.partitions", "1500")
    fact_df = spark.range(90_000).selectExpr("if(id < 77000, id % 1100, -1) AS key")
    (salt_counts,) = compute_salt_counts(fact_df, [["key"]])
    assert Counter(salt_counts.values()) == {4: 1_100, 512: 1}


def test_prefilter_applies_only_to_small_key_sets(spark):
    stored_df = spark.range(1_000)
    assert rows(prefilter_by_keys(stored_df, spark.range(2))) == [(0,), (1,)]
    assert prefilter_by_keys(stored_df, spark.range(500)) is stored_df


@pytest.mark.parametrize("n_values", [0, 3, 1_500])
def test_filter_by_values_handles_small_and_large_value_sets(spark, n_values):
    values_df = create_df(
        spark, "id bigint", 2 * [(2 * n,) for n in range(n_values)] + [(None,)]
    )
    assert rows(filter_by_values(spark.range(4_000), values_df)) == [
        (2 * n,) for n in range(n_values)
    ]


def make_keyed_df(spark, column, row_counts):
    records = [(key, n) for key, count in row_counts.items() for n in range(count)]
    return create_df(spark, f"key string, {column} int", records)


def test_tiled_join_matches_inner_join(spark):
    left = make_keyed_df(
        spark, "a", {"both": 230, "left": 450, "right": 2, "lone": 300, None: 150}
    )
    right = make_keyed_df(
        spark, "b", {"both": 120, "left": 1, "right": 450, "other": 300, None: 150}
    )
    assert rows(tiled_join(left, right, ["key"])) == rows(left.join(right, "key"))


@pytest.mark.usefixtures("like_a_cluster")
@pytest.mark.parametrize(("n_left", "n_right"), [(2, 20_000), (20_000, 2)])
def test_tiled_join_balances_skew_on_either_side(spark, n_left, n_right):
    left = make_keyed_df(spark, "a", {"hot": n_left})
    right = make_keyed_df(spark, "b", {"hot": n_right})
    counts_df = tiled_join(left, right, ["key"]).groupBy(F.spark_partition_id()).count()
    partition_sizes = [n for _, n in rows(counts_df)]
    assert sum(partition_sizes) == 40_000
    assert max(partition_sizes) < 2 * 40_000 / spark.sparkContext.defaultParallelism
