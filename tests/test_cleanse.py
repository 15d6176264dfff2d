import math

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from leafledger.model.columns import DOUBLE, LONG, TEXT, schema
from leafledger.operators import cleanse
from tests.support.tables import create_df, rows

TARGET_SCHEMA = schema(id=LONG, height=DOUBLE, note=TEXT)


def test_drops_row_only_if_all_selected_columns_are_null(spark):
    df = create_df(
        spark,
        "a string, b string, other string",
        [(None, None, "x"), (" ", None, None)],
    )
    assert rows(cleanse.drop_blank_rows(df, ["a", "b"])) == [(" ", None, None)]


def test_nan_is_missing_but_zero_is_not(spark):
    df = create_df(
        spark, "text string, number double", [(" a  b ", 0.0), ("\t", math.nan)]
    )
    assert rows(cleanse.normalize_missing(df, df.columns)) == [
        (None, None),
        ("a  b", 0.0),
    ]
    assert rows(cleanse.normalize_missing(df, ["text"], collapse=True), "text") == [
        (None,),
        ("a b",),
    ]


@pytest.mark.parametrize(
    ("ignore_case", "left"), [(False, [(None,), ("Na",)]), (True, [(None,)] * 2)]
)
def test_nullifies_sentinels(spark, ignore_case, left):
    df = create_df(spark, "a string", [("NA",), ("Na",)])
    assert (
        rows(cleanse.nullify_sentinels(df, {"a": ["NA"]}, ignore_case=ignore_case))
        == left
    )


def test_flags_for_review_when_condition_is_true_or_null(spark):
    df = create_df(spark, "n int", [(None,), (1,), (9,)])
    flagged_df = cleanse.flag_needs_review(df, [F.expr("n > 5"), F.lit(False)])
    assert rows(flagged_df) == [(None, True), (1, False), (9, True)]


def test_uses_first_matching_reject_reason(spark):
    df = create_df(spark, "n int", [(1,), (5,), (9,)])
    result_df = cleanse.add_reject_reason(
        df, {"huge": F.expr("n > 8"), "big": F.expr("n > 4")}
    )
    assert rows(result_df) == [(1, None), (5, "big"), (9, "huge")]


def test_conform_to_schema_casts_columns_by_name(spark):
    numeric_df = create_df(spark, "note int, id double", [(7, 2.5), (None, -2.5)])
    assert rows(cleanse.conform_to_schema(numeric_df, TARGET_SCHEMA)) == [
        (None, -3),
        ("7", 3),
    ]
    string_df = create_df(
        spark, "id string, height string", [(" 1.5", "2"), (" ", None)]
    )
    assert rows(cleanse.conform_to_schema(string_df, TARGET_SCHEMA)) == [
        (None, None),
        (2, 2.0),
    ]


@pytest.mark.parametrize(
    ("column", "value"),
    [
        ("height double", math.nan),
        ("note double", math.nan),
        ("id string", "x"),
        ("id double", 1e30),
        ("height string", "NaN"),
    ],
)
def test_conform_to_schema_raises_on_invalid_cast(spark, column, value):
    with pytest.raises(PySparkException, match="is not a valid"):
        rows(
            cleanse.conform_to_schema(
                create_df(spark, column, [(value,)]), TARGET_SCHEMA
            )
        )


def test_conform_to_schema_rejects_unknown_column(spark):
    with pytest.raises(ValueError, match="no column colour"):
        cleanse.conform_to_schema(create_df(spark, "colour string", []), TARGET_SCHEMA)
