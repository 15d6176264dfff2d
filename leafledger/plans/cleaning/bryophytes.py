"""Clean bryophyte (moss and liverwort) collection records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leafledger.functions.codes import (
    decode_codes,
    split_decode_multivalued,
    split_multivalued,
)
from leafledger.functions.numbers import cast_strict_integer
from leafledger.functions.text import apply_rewrite_rules, trim_to_null
from leafledger.model import vocabulary as words
from leafledger.model.columns import BRYOPHYTE_POSITION_COLUMNS
from leafledger.operators.cleanse import normalize_missing
from leafledger.operators.names import split_epithets
from leafledger.operators.ordered import fill_down

BLOCK_COLUMNS = ("plot", "sample", "substrate")
NAME_COLUMNS = ("phylum", "family", "genus", "epithet", "author")


def fill_down_blocks(staged: DataFrame) -> DataFrame:
    """Forward-fill plot, sample and substrate, which are set only on the first row of a block."""
    df = staged.withColumns(
        {
            "plot": apply_rewrite_rules(trim_to_null("plot"), words.PLOT_RULES),
            "sample": trim_to_null("sample"),
        }
    )
    df = normalize_missing(df, ["substrate"], collapse=True)
    return fill_down(df, BLOCK_COLUMNS, BRYOPHYTE_POSITION_COLUMNS)


def expand_remark_shorthand() -> Column:
    """Expand fieldwork abbreviations in the staged ``remark`` column."""
    return apply_rewrite_rules(trim_to_null("remark"), words.REMARK_RULES).alias(
        "remarks"
    )


def clean_bryophytes(staged: DataFrame) -> DataFrame:
    """Forward-fill block columns, expand remarks and cast the identification status to int.

    Codes are not decoded and names are not parsed.
    """
    df = normalize_missing(fill_down_blocks(staged), ["life_form", *NAME_COLUMNS])
    status = cast_strict_integer("identification_status", "int").alias(
        "identification_status"
    )
    return df.select(
        *BRYOPHYTE_POSITION_COLUMNS,
        *BLOCK_COLUMNS,
        "life_form",
        expand_remark_shorthand(),
        status,
        *NAME_COLUMNS,
    )


def prepare_bryophyte_taxa(clean: DataFrame) -> DataFrame:
    """Conform names to the taxonomy: decode the phylum and split qualifiers from the epithet."""
    return split_epithets(clean).withColumns(
        {
            "phylum": decode_codes("phylum", words.PHYLA),
            "infraspecific": F.expr("string(NULL)"),
        }
    )


def staged_bryophyte_taxa(staged: DataFrame) -> DataFrame:
    """Prepare taxon names directly from staged rows, for jobs that need no forward fill."""
    return prepare_bryophyte_taxa(normalize_missing(staged, NAME_COLUMNS))


def with_item_lists(clean: DataFrame) -> DataFrame:
    """Add the array columns ``substrates`` (decoded) and ``remark_items``."""
    substrates = split_decode_multivalued(
        "substrate", words.SUBSTRATE_SEPARATOR, words.SUBSTRATES
    )
    remark_items = split_multivalued("remarks", words.REMARK_SEPARATOR)
    return clean.withColumns({"substrates": substrates, "remark_items": remark_items})
