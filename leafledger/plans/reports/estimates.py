"""Summaries of very large collections that shuffle sketches or partial counts instead of rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leafledger.frames import create_literal_df, union_by_name
from leafledger.functions.text import is_blank
from leafledger.operators.names import binomial, normalize_name_text

# 2^14 registers per sketch give a standard error under 1%.
_SKETCH_BITS = 14
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1_000


def approx_taxon_richness(clean_specimens: DataFrame) -> DataFrame:
    """Estimate distinct species and tag counts per family and for the whole collection."""
    sketches = clean_specimens.groupBy("family").agg(
        F.expr("count(1) AS n_rows"),
        F.hll_sketch_agg(binomial(), _SKETCH_BITS).alias("taxa"),
        F.hll_sketch_agg("registration_number", _SKETCH_BITS).alias("tags"),
    )
    scoped = sketches.selectExpr(
        "stack(2, 'family', family, 'all', NULL) AS (scope, family)",
        "n_rows",
        "taxa",
        "tags",
    )
    # Emit a grand total row even when the input is empty.
    zero_total = create_literal_df(
        scoped.sparkSession, [("all", None, 0)], scoped.schema[:3]
    )
    combined = union_by_name(
        [scoped.filter("scope = 'all' OR family IS NOT NULL"), zero_total]
    )
    return combined.groupBy("scope", "family").agg(
        F.expr("sum(n_rows) AS n_rows"),
        F.expr("hll_sketch_estimate(hll_union_agg(taxa, true)) AS approx_taxa"),
        F.expr("hll_sketch_estimate(hll_union_agg(tags, true)) AS approx_tags"),
    )


def approx_height_quantiles(clean_beds: DataFrame) -> DataFrame:
    """Compute the exact min and max and the approximate p10, p50 and p90 height per family."""
    percentiles_sql = (
        f"percentile_approx(height_m, array(0.1, 0.5, 0.9), {_QUANTILE_ACCURACY})"
    )
    return (
        clean_beds.filter("height_m > 0")
        .groupBy("family")
        .agg(
            F.expr("count(1) AS n_heights"),
            F.expr("min(height_m) AS min_m"),
            F.expr("max(height_m) AS max_m"),
            *(
                F.expr(f"{percentiles_sql}[{i}] AS p{percentile}_m")
                for i, percentile in enumerate((10, 50, 90))
            ),
        )
    )


def frequent_names(raw_names: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Return normalized names found in at least ``min_share`` of named rows, with exact counts."""
    spelling_counts = raw_names.groupBy("species_raw").count()
    name_counts = spelling_counts.groupBy(
        normalize_name_text("species_raw").alias("name_normalized")
    )
    name_counts = name_counts.agg(F.expr("sum(count) AS approx_rows"))
    n_total = raw_names.agg(F.count_if(~is_blank("species_raw"))).scalar()
    counts_with_total = name_counts.withColumn("n_total", n_total)
    return counts_with_total.filter(
        f"if(name_normalized <> '', approx_rows, NULL) >= {min_share} * n_total"
    )
