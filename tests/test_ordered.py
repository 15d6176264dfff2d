import random
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from leafledger.operators import ordered
from leafledger.operators.ordered import RunningAggregate
from tests.support.tables import timestamp_at, create_df, rows

SCHEMA = "sheet string, row bigint, label string, amount double"


def make_skewed_rows():
    """Build rows skewed toward one sheet, with runs of null labels that span whole range partitions."""
    rng = random.Random(3)
    sheet_sizes = {None: 4, "a": 3, "hot": 300, "z": 40, "é": 1}
    return [
        (
            sheet,
            row,
            rng.choice(["x", "y"]) if row % 131 == 2 else None,
            rng.choice([None, 1.5, -2.0]),
        )
        for sheet, size in sheet_sizes.items()
        for row in range(size)
    ]


def one_by_one(records):
    expected = []
    filled_label = None
    sums = {}
    previous_labels = {}
    for row_number, (sheet, row, label, amount) in enumerate(records, 1):
        filled_label = label or filled_label
        expected.append(
            (
                sheet,
                row,
                row_number,
                filled_label,
                sums.get(sheet, 0),
                previous_labels.get(sheet),
            )
        )
        sums[sheet] = sums.get(sheet, 0) + (amount or 0)
        previous_labels[sheet] = label or previous_labels.get(sheet)
    return expected


def run_ordered_scan(df, **options):
    aggregates = {
        "number": RunningAggregate("sum", F.lit(1)),
        "filled": RunningAggregate("last", df["label"]),
        "before": RunningAggregate(
            "sum", df["amount"], inclusive=False, per_group=True
        ),
        "previous": RunningAggregate(
            "last", df["label"], inclusive=False, per_group=True
        ),
    }
    result_df, totals = ordered.prefix_scan(
        df, ["row"], aggregates, group=["sheet"], **options
    )
    return rows(result_df, "sheet", "row", *aggregates), totals


@pytest.mark.usefixtures("like_a_cluster")
@pytest.mark.parametrize("keep", [False, True])
def test_prefix_scan_matches_sequential_scan(spark, keep):
    records = make_skewed_rows()
    actual, totals = run_ordered_scan(
        create_df(spark, SCHEMA, records[::-1]), keep=keep
    )
    assert actual == one_by_one(records)
    assert totals["number"] == len(records)


@pytest.mark.parametrize("keep", [False, True])
@pytest.mark.parametrize(
    "splits",
    [
        [("zz", 0)],
        [
            ("a", 0),
            ("b", 5),
            ("c", 5),
            ("hot", 0),
            ("hot", 7),
            ("hot", 7),
            ("hot", 999),
        ],
        [("hot", n) for n in range(0, 300, 25)],
    ],
)
def test_split_points_do_not_affect_results(spark, splits, keep):
    records = make_skewed_rows()
    splits = [{"sheet": sheet, "row": row} for sheet, row in splits]
    assert run_ordered_scan(
        create_df(spark, SCHEMA, records), splits=splits, keep=keep
    )[0] == one_by_one(records)


@pytest.mark.usefixtures("like_a_cluster")
def test_number_rows_spreads_hot_key_across_partitions(spark):
    df = spark.range(30_000).selectExpr(
        "if(id % 3 > 0, 'hot', string(id % 500)) AS sheet", "id"
    )
    numbered_df = ordered.number_rows(df, ["id"], partition_by=["sheet"])
    partition_sizes = [
        n for _, n in rows(numbered_df.groupBy(F.spark_partition_id()).count())
    ]
    assert max(partition_sizes) < 1.6 * 30_000 / spark.sparkContext.defaultParallelism


@pytest.mark.usefixtures("like_a_cluster")
def test_fill_down_propagates_any_type_across_partitions(spark):
    values = (
        timestamp_at(1.000001),
        date(2024, 2, 29),
        Decimal("0.123456789012345678"),
        b"\xff",
        float("inf"),
    )
    schema = "n int, a timestamp, b date, c decimal(38, 18), d binary, e double"
    df = create_df(spark, schema, [(0,), (1, *values), *[(n,) for n in range(2, 40)]])
    first, second, *rest = rows(ordered.fill_down(df, df.columns[1:], ["n"]))
    assert first[1:] == (None,) * 5
    assert all(row[1:] == second[1:] for row in rest)


def test_prefix_scan_handles_empty_input(spark):
    actual, totals = run_ordered_scan(create_df(spark, SCHEMA, []), keep=True)
    assert (actual, totals["number"]) == ([], None)


def test_preceding_sum_is_computed_per_sheet(spark):
    df = create_df(
        spark,
        SCHEMA,
        [("a", 1, None, 2.0), ("a", 2), ("a", 3, None, 4.0), ("b", 1, None, 8.0)],
    )
    result_df = ordered.preceding_sum(df, "amount", ["sheet"], ["row"], "before")
    assert [row[-1] for row in rows(result_df)] == [0.0, 2.0, 2.0, 0.0]


def test_total_row_equals_sum_of_all_preceding_rows(spark):
    records = [
        ("a", 1, None, 0.0),
        ("a", 2, "x", 2.0),
        ("a", 3, "y", None),
        ("a", 4, " ", 2.0),
        ("a", 5, None, 2.0),
        ("a", 6, "z", 6.0),
    ]
    df = create_df(spark, SCHEMA, records)
    result_df = ordered.detect_total_rows(df, ["label"], "amount", ["sheet"], ["row"])
    assert rows(result_df.filter("is_total"), "row") == [(1,), (4,)]


@pytest.mark.usefixtures("like_a_cluster")
def test_lower_median_returns_lower_middle_value(spark):
    groups = {
        "one": [5],
        "even": [1, 2, 3, 4],
        "ties": [7, 7, 7, 1, 9],
        "wide": list(range(101)),
    }
    df = create_df(
        spark,
        "name string, n int",
        [(g, n) for g, ns in groups.items() for n in [*ns, None]],
    )
    expected = [
        (g, sorted(ns)[(len(ns) - 1) // 2], len(ns)) for g, ns in sorted(groups.items())
    ]
    assert rows(ordered.lower_median(df, ["name"], "n")) == expected


def test_string_row_numbers_sort_numerically(spark):
    df = create_df(
        spark, "sheet string, row string", [("b", "2"), ("a", "10"), ("a", "9")]
    )
    assert [r.row for r in ordered.sort_source_order(df, df.columns).collect()] == [
        "9",
        "10",
        "2",
    ]
