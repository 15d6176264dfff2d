from collections import Counter

import pytest

from leafledger.operators.frequent import find_dominant_values, find_heavy_hitters
from leafledger.operators.joins import compute_salt_counts
from tests.support.costs import costs
from tests.support.tables import create_df, rows


@pytest.mark.parametrize("fan_in", [2, 256])
def test_dominant_values_match_exact_counts_for_any_merge_fan_in(
    spark, monkeypatch, fan_in
):
    monkeypatch.setattr("leafledger.operators.frequent._FAN_IN", fan_in)
    # With 20,000 rows and one_in=50, the frequency threshold is 400.
    value_counts = {
        None: 3_000,
        "hot": 6_000,
        "above": 401,
        "exactly": 400,
        "below": 399,
    }
    cells = [*Counter(value_counts).elements(), *map(str, range(9_800))]
    df = create_df(
        spark, "cell string, n int", [(cell, n) for n, cell in enumerate(cells)]
    )
    assert rows(
        find_dominant_values(df.repartition(7, "n"), ["n", "cell"], one_in=50)
    ) == [
        ("cell", value, value_counts[value], 20_000) for value in (None, "above", "hot")
    ]


def test_hot_key_detection_shuffles_one_summary_per_task_and_writes_nothing(spark):
    facts_df = spark.range(0, 300_000, 1, 6).selectExpr("if(id % 3 = 0, -1, id) AS key")
    with costs(spark) as metrics:
        (salt_counts,) = compute_salt_counts(facts_df, [["key"]])
    assert (len(salt_counts), metrics.rows_shuffled, metrics.rows_written) == (1, 6, 0)


def test_empty_table_has_no_heavy_hitters(spark):
    assert rows(find_heavy_hitters(spark.range(0), [["id"]], 8)) == []
