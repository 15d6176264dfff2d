"""Detect tree height outliers and impute missing heights."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leafledger.model.columns import POSITION_COLUMNS
from leafledger.operators.joins import lookup
from leafledger.operators.names import parse_taxon_names
from leafledger.operators.ordered import lower_median
from leafledger.plans.learning.contexts import (
    data_split,
    build_training_examples,
    with_estimates,
)
from leafledger.runtime import materialize

_CONTEXTS = {
    "by_family": ["family"],
    "by_genus": ["genus"],
    "by_species": ["genus", "epithet"],
}
# Sample size at which a context's median has the same weight as the estimate from coarser contexts.
_SHRINKAGE_STRENGTH = {"by_family": 1, "by_genus": 1, "by_species": 10}
# Log heights are quantized to this many steps per unit, so a median needs only a bounded histogram.
_LOG_QUANTIZATION_STEPS = 1_000
_MAX_LOG = 709


def height_outliers(
    clean_beds: DataFrame, factor: float = 4.0, min_heights: int = 5
) -> DataFrame:
    """Return rows whose height is more than ``factor`` times above or below the genus median."""
    df = parse_taxon_names(clean_beds.filter("height_m IS NOT NULL")).filter(
        "genus IS NOT NULL"
    )
    df = materialize(df.select(*POSITION_COLUMNS, "genus", "height_m"), "heights")
    medians = lower_median(df, ["genus"], "height_m").toDF(
        "genus", "median_m", "n_heights"
    )
    with_medians = lookup(df, medians, ["genus"], POSITION_COLUMNS).filter(
        f"n_heights >= {min_heights}"
    )
    direction = f"""CASE WHEN height_m <= 0 OR height_m < median_m / {factor} THEN 'low'
                         WHEN height_m > median_m * {factor} THEN 'high' END"""
    return with_medians.withColumn("direction", F.expr(direction)).filter(
        "direction IS NOT NULL"
    )


def impute_heights(clean_beds: DataFrame) -> DataFrame:
    """Estimate every tree's height from the median log heights of its family, genus and species.

    Each rank's median is shrunk toward the estimate from the coarser ranks, with a weight that grows
    with its sample size. Medians are robust to centimetre values entered as metres. ``baseline_m``
    is the overall median.
    """
    df = parse_taxon_names(clean_beds).withColumn(
        "height_m", F.expr("if(height_m > 0, height_m, NULL)")
    )
    split = data_split("height_m").alias("data_split")
    df = df.select(*POSITION_COLUMNS, split, "height_m", "family", "genus", "epithet")
    df = materialize(df, "examples")

    examples = build_training_examples(
        df, _CONTEXTS, f"int(rint(ln(height_m) * {_LOG_QUANTIZATION_STEPS})) AS steps"
    )
    median = f"percentile_disc(0.5) WITHIN GROUP (ORDER BY steps) / {_LOG_QUANTIZATION_STEPS}"
    estimate = F.expr(f"struct({median} AS log_m, count(1) AS n) AS estimate")
    df = with_estimates(
        df,
        examples.groupBy("context", "code").agg(estimate),
        _CONTEXTS,
        POSITION_COLUMNS,
    )

    df = df.withColumn("log_m", F.expr("overall.log_m"))
    for name, strength in _SHRINKAGE_STRENGTH.items():
        adjustment = f"({name}.log_m - log_m) * {name}.n / ({name}.n + {strength})"
        df = df.withColumn("log_m", F.expr(f"log_m + coalesce({adjustment}, 0)"))
    return df.selectExpr(
        *POSITION_COLUMNS,
        "data_split",
        "height_m",
        f"exp(if(log_m > {_MAX_LOG}, {_MAX_LOG}, log_m)) AS predicted_m",
        "exp(overall.log_m) AS baseline_m",
    )


def compute_holdout_error(predictions: DataFrame) -> DataFrame:
    """Compute the mean absolute log error of the model and the baseline on the test split."""
    return predictions.filter("data_split = 'test'").selectExpr(
        "count(1) AS n_test",
        "avg(abs(ln(predicted_m) - ln(height_m))) AS error",
        "avg(abs(ln(baseline_m) - ln(height_m))) AS baseline_error",
    )
