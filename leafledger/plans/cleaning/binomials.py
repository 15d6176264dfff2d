"""Derive binomial species names for jobs that ignore author, rank and qualifier."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leafledger.frames import union_by_name, with_column_evaluated_once
from leafledger.model.columns import POSITION_COLUMNS
from leafledger.operators.names import binomial, parse_taxon_names
from leafledger.plans.cleaning.bryophytes import staged_bryophyte_taxa
from leafledger.runtime import repartition_small_input


def with_binomial(staged_trees: DataFrame) -> DataFrame:
    """Add ``binomial``, parsed from ``species_raw``; null unless it has both genus and epithet."""
    return parse_taxon_names(
        repartition_small_input(staged_trees, POSITION_COLUMNS)
    ).withColumn("binomial", binomial())


def named_trees(staged_trees: DataFrame) -> DataFrame:
    """Return the tree rows that have a ``binomial``."""
    return with_binomial(staged_trees).filter("parse_status = 'ok'")


def named_bryophytes(staged: DataFrame) -> DataFrame:
    """Return the bryophyte rows that have a ``binomial``."""
    df = with_column_evaluated_once(
        staged_bryophyte_taxa(staged), "binomial", binomial()
    )
    return df.filter("binomial IS NOT NULL")


def count_binomials(*staged_trees: DataFrame) -> DataFrame:
    """Count the rows per ``binomial`` as ``n_rows``, parsing each distinct raw name only once."""
    raw_names = union_by_name(df.select("species_raw") for df in staged_trees)
    name_counts = raw_names.groupBy("species_raw").count()
    parsed = parse_taxon_names(name_counts).filter("parse_status = 'ok'")
    return parsed.groupBy(binomial().alias("binomial")).agg(
        F.expr("sum(count) AS n_rows")
    )
