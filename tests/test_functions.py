import hypothesis
import pytest
from hypothesis import given, strategies
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from leafledger.functions import codes, numbers, text
from leafledger.model import vocabulary as words
from tests.support.tables import apply_to_cells


def assert_cell_outputs(spark, column_fn, cases):
    assert (
        apply_to_cells(
            spark, cases, lambda df: df.withColumn("out", column_fn("cell")), "out"
        )
        == cases
    )


@hypothesis.settings(max_examples=10, deadline=None, derandomize=True)
@given(
    strategies.lists(
        strategies.text(text.WHITE_SPACE + "ab~!é\x7f\x00\N{ZERO WIDTH SPACE}"),
        min_size=30,
    )
)
def test_whitespace_handling_matches_python(spark, cells):
    assert_cell_outputs(spark, text.trim, {cell: cell.strip() for cell in cells})
    assert_cell_outputs(
        spark,
        lambda name: text.trim(F.col(name)),
        {cell: cell.strip() for cell in cells},
    )
    assert_cell_outputs(
        spark, text.squeeze, {cell: " ".join(cell.split()) for cell in cells}
    )


def test_zero_and_na_are_not_blank(spark):
    assert_cell_outputs(
        spark,
        text.is_blank,
        {None: True, "": True, "\t\xa0": True, "0": False, "NA": False},
    )


def test_rewrite_rules_apply_sequentially(spark):
    rules = [
        text.RewriteRule("á", "b"),
        text.RewriteRule("b(.)", "$1", ignore_case=False),
    ]
    assert_cell_outputs(
        spark,
        lambda name: text.apply_rewrite_rules(F.col(name), rules),
        {"Áx By": "x By", None: None},
    )


def test_remark_rules_normalize_shorthand(spark):
    cases = {
        "c/ esp": "com esporófito",
        "C.ESP; cesp; c  esp": "com esporófito; com esporófito; com esporófito",
        "acro [ fotos ]": "acrocárpico",
        "c\tesp, c\vesp": "com esporófito, c\vesp",
        "macro; pleuro": "macro; pleurocárpico",
        "Poste de cimento": "cimento",
        "cimento de placa do pau-brasil; pau brasil": "cimento; pau brasil",
    }
    assert_cell_outputs(
        spark,
        lambda name: text.apply_rewrite_rules(F.col(name), words.REMARK_RULES),
        cases,
    )


def test_strip_integer_suffix_changes_only_integral_floats(spark):
    cases = {
        "1.0": "1",
        "-3.0": "-3",
        "007.0": "007",
        "2.5": "2.5",
        "2.00": "2.00",
        "1.0\n": "1.0\n",
    }
    assert_cell_outputs(spark, numbers.strip_integer_suffix, cases)


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parse_quantity_accepts_only_finite_decimals(spark, settings, ansi):
    settings("spark.sql.ansi.enabled", ansi)
    invalid_values = [
        None,
        "",
        "abc",
        "NaN",
        "inf",
        "1e999",
        "-1e999",
        "1d",
        "0x1p3",
        "1_000",
        "1,5",
        ".",
    ]
    cases = {" 2 ": 2.0, "-.5": -0.5, "+3.": 3.0, "1E2": 100.0} | dict.fromkeys(
        invalid_values
    )
    assert_cell_outputs(spark, numbers.parse_quantity, cases)


def test_parse_measurement_accepts_decimal_comma_and_nulls_known_errors(spark):
    cases = {"2,5": 2.5, "0": 0.0, "15124": None, "15125,0": None, "alta": None}
    assert_cell_outputs(
        spark,
        lambda name: numbers.parse_measurement(name, words.MISTYPED_HEIGHTS),
        cases,
    )


def test_rounds_half_away_from_zero_and_returns_null_on_overflow(spark):
    max_long = 2**63 - 1
    cases = {
        "2.5": 3,
        "-2.5": -3,
        str(max_long): max_long,
        str(max_long + 1): None,
        "-1e30": None,
    }
    cases |= {
        "9007199254740993.0": 2**53 + 1,
        f"{max_long}.0": max_long,
        f"{max_long}.5": None,
    }
    cases |= {
        "0.49999999999999999999": 0,
        "25e-1": 3,
        "1e-999999999": 0,
        "1e999999999": None,
    }
    assert_cell_outputs(spark, numbers.round_to_integer, cases)


@pytest.mark.parametrize("junk", ["A1", "1.5", "2147483648"])
def test_strict_integer_cast_raises_on_invalid_input(spark, junk):
    def cast_to_int(name):
        return numbers.cast_strict_integer(name, "int")

    assert_cell_outputs(spark, cast_to_int, {" +7": 7, " ": None, None: None})
    with pytest.raises(PySparkException, match=f"'{junk}' is not a whole number"):
        assert_cell_outputs(spark, cast_to_int, {junk: None})


def test_unknown_codes_pass_through(spark):
    cases = {"M": "Musgos", " m ": "Musgos", " Bryophyta ": "Bryophyta", None: None}
    assert_cell_outputs(
        spark, lambda name: codes.decode_codes(name, words.PHYLA), cases
    )


def test_categories_ignore_case_but_not_accents(spark):
    cases = {
        "EXÓTICO": "Exótica",
        "exotica": "exotica",
        " Nativa": "Nativa",
        None: None,
    }
    assert_cell_outputs(
        spark,
        lambda name: codes.canonicalize_categories(name, words.ORIGIN_SYNONYMS),
        cases,
    )


def test_split_multivalued_preserves_first_seen_order(spark):
    cases = {"b; a;\xa0b": ["b", "a"], ";;": [], "": [], None: []}
    assert_cell_outputs(spark, lambda name: codes.split_multivalued(name, ";"), cases)


def test_deduplicates_after_decoding(spark):
    cases = {
        "S+RZ+s": ["Solo", "Raiz de árvore"],
        "Solo + S+XYZ": ["Solo", "XYZ"],
        "+": [],
    }
    assert_cell_outputs(
        spark,
        lambda name: codes.split_decode_multivalued(name, "+", words.SUBSTRATES),
        cases,
    )
