"""Predict missing life forms for bryophyte records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leafledger.functions.text import trim_to_null
from leafledger.model.columns import BRYOPHYTE_POSITION_COLUMNS
from leafledger.plans.cleaning.bryophytes import fill_down_blocks, staged_bryophyte_taxa
from leafledger.plans.learning.contexts import (
    data_split,
    build_training_examples,
    with_estimates,
)
from leafledger.runtime import materialize

_CONTEXTS = {
    "by_phylum": ["phylum"],
    "by_family": ["family"],
    "by_genus": ["genus"],
    "by_habitat": ["genus", "substrate"],
    "by_species": ["genus", "epithet"],
}


def predict_life_form(staged: DataFrame) -> DataFrame:
    """Predict the most frequent life form in the most specific context with enough evidence.

    The genus is used by default, falling back to higher ranks if it is missing or unseen in
    training. A species or (genus, substrate) context takes precedence only if its majority is at
    least two standard deviations above a 50/50 split. ``baseline`` uses only the genus, falling back
    to the overall mode.
    """
    df = staged_bryophyte_taxa(fill_down_blocks(staged)).withColumns(
        {"label": F.lower(trim_to_null("life_form")), "substrate": F.upper("substrate")}
    )
    features = ["phylum", "family", "genus", "epithet", "substrate"]
    df = df.select(
        *BRYOPHYTE_POSITION_COLUMNS,
        data_split("label").alias("data_split"),
        "label",
        *features,
    )
    df = materialize(df, "examples")

    label_counts = (
        build_training_examples(df, _CONTEXTS, "label")
        .groupBy("context", "code", "label")
        .count()
    )
    mode_label = "min_by(label, struct(-count, label)) AS label"
    is_significant = "2 * max(count) - sum(count) >= 2 * sqrt(sum(count)) AS is_clear"
    estimate = f"struct({mode_label}, {is_significant}) AS estimate"
    model = label_counts.groupBy("context", "code").agg(F.expr(estimate))
    return with_estimates(df, model, _CONTEXTS, BRYOPHYTE_POSITION_COLUMNS).selectExpr(
        *BRYOPHYTE_POSITION_COLUMNS,
        "data_split",
        "label",
        """coalesce(if(by_species.is_clear, by_species.label, NULL),
                    if(by_habitat.is_clear, by_habitat.label, NULL),
                    by_genus.label, by_family.label, by_phylum.label,
                    overall.label) AS predicted""",
        "coalesce(by_genus.label, overall.label) AS baseline",
    )


def compute_holdout_accuracy(predictions: DataFrame) -> DataFrame:
    """Compute the accuracy of the model and the baseline on the test split."""
    return predictions.filter("data_split = 'test'").selectExpr(
        "count(1) AS n_test",
        "avg(int(predicted = label)) AS accuracy",
        "avg(int(baseline = label)) AS baseline_accuracy",
    )
