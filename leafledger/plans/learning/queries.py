"""Entry points that run the models on the tables in a data directory.

Holdout scores for each model and its baseline are logged and published to the warehouse at
``root``, which defaults to a new scratch directory.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from leafledger.plans.cleaning.trees import clean_bed_inventory
from leafledger.plans.learning import collections, heights, life_forms
from leafledger.sources.inputs import read_input
from leafledger.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def _publish_score(score: DataFrame, name: str, root: str | None) -> None:
    published = Warehouse(score.sparkSession, root).replace_table(name, score)
    log.info("%s: %s", name, published.first().asDict())


def predict_life_form(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Predict a life form for every bryophyte and publish the ``life_form_accuracy`` table."""
    predictions = life_forms.predict_life_form(
        read_input(spark, data_dir, "bryophyte_rows")
    )
    _publish_score(
        life_forms.compute_holdout_accuracy(predictions), "life_form_accuracy", root
    )
    return predictions.drop("baseline")


def impute_heights(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Estimate a height for every garden-bed tree and publish the ``height_error`` table."""
    predictions = heights.impute_heights(
        clean_bed_inventory(read_input(spark, data_dir, "bed_rows"))
    )
    _publish_score(heights.compute_holdout_error(predictions), "height_error", root)
    return predictions.drop("baseline_m")


def height_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the garden-bed trees whose height is an outlier for their genus."""
    return heights.height_outliers(
        clean_bed_inventory(read_input(spark, data_dir, "bed_rows"))
    )


def cluster_collections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the specimen files into eight clusters by genus composition."""
    return collections.cluster_collections(read_input(spark, data_dir, "specimen_rows"))
