"""Bryophyte community metrics over records with ``plot``, ``sample`` and ``binomial`` columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leafledger.operators.sets import find_cooccurring_pairs
from leafledger.runtime import materialize

_PLOT_KEY = ("source_file", "plot")


def plot_diversity(records: DataFrame) -> DataFrame:
    """Compute species richness, singleton count and Shannon index per file and plot."""
    unpivoted = records.selectExpr(
        *_PLOT_KEY, "stack(2, true, binomial, false, sample) AS (is_species, name)"
    )
    counts = (
        unpivoted.dropna(subset="name")
        .groupBy(*_PLOT_KEY, "is_species", "name")
        .count()
    )
    counts = counts.withColumn("n", F.expr("if(is_species, count, NULL)"))
    return counts.groupBy(*_PLOT_KEY).agg(
        F.expr("sum(n) AS n_records"),
        F.expr("count_if(NOT is_species) AS n_samples"),
        F.expr("count(n) AS richness"),
        F.expr("count_if(n = 1) AS n_singletons"),
        # The sum of p ln(1/p), rearranged to avoid a separate pass for the plot total.
        F.expr("if(count(n) = 1, 0D, ln(sum(n)) - sum(n * ln(n)) / sum(n)) AS shannon"),
    )


def species_cooccurrence(records: DataFrame) -> DataFrame:
    """Return species pairs that share at least two samples; a ``lift`` of 1 means independence."""
    sampled = records.dropna(subset=["plot", "sample"])
    sample_species = sampled.select(
        F.struct(*_PLOT_KEY, "sample").alias("sample"), "binomial"
    ).distinct()
    sample_species = materialize(sample_species, "samples")
    n_samples = sample_species.agg(F.count_distinct("sample")).scalar()
    pairs = find_cooccurring_pairs(sample_species).withColumnsRenamed(
        {"a": "binomial_a", "b": "binomial_b"}
    )
    return pairs.withColumn(
        "lift", F.expr("double(n_both)") * n_samples / F.expr("double(n_a) * n_b")
    )
