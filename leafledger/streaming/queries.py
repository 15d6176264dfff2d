"""Entry points that run streaming jobs over all available input in a data directory.

When called again with the same warehouse ``root``, a job resumes from its checkpoint and
processes only new files.
"""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leafledger.model.columns import POSITION_COLUMNS
from leafledger.plans.staging.deliveries import summarize_staged_files
from leafledger.plans.staging.jobs import stage_workbooks
from leafledger.sources.inputs import read_input, stream_input
from leafledger.sources.warehouse import Warehouse
from leafledger.streaming import citations, specimens, workbooks
from leafledger.streaming.sink import run_available_now

STREAMED_SINCE = datetime(2024, 9, 1, tzinfo=UTC)


def stream_stage_workbooks(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Stage incoming workbooks and return a summary of each file's current version and rows."""
    warehouse = Warehouse(spark, root)
    run_available_now(
        workbooks.stage_workbooks(stream_input(spark, data_dir, "workbooks"), warehouse)
    )
    return summarize_staged_files(warehouse.current())


def backfill_streamed_workbooks(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    since: datetime = STREAMED_SINCE,
) -> DataFrame:
    """Stream workbooks modified at or after ``since``, then backfill older ones in a batch job.

    The backfill never overwrites newer versions, so the result matches `stream_stage_workbooks`.
    """
    warehouse = Warehouse(spark, root)
    is_recent = F.col("modified_at") >= since
    recent_df = stream_input(spark, data_dir, "workbooks").filter(is_recent)
    run_available_now(workbooks.stage_workbooks(recent_df, warehouse))
    backfill_df = read_input(spark, data_dir, "workbooks").filter(~is_recent)
    return summarize_staged_files(stage_workbooks(warehouse, backfill_df))


def stream_upsert_specimens(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Clean the staged specimens once, upsert the edit stream and return the current specimens."""
    warehouse = Warehouse(spark, root)
    staged_df = read_input(spark, data_dir, "specimen_rows")
    edits_df = stream_input(spark, data_dir, "specimen_edits")
    run_available_now(specimens.upsert_specimens(staged_df, edits_df, warehouse))
    return specimens.read_current_specimens(warehouse.current()).select(
        *POSITION_COLUMNS,
        "edit_id",
        "family",
        "genus",
        "epithet",
        "parse_status",
        "registration_number",
        "sector",
        "needs_review",
    )


def stream_species_registry(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Assign stable species ids as specimen rows arrive."""
    warehouse = Warehouse(spark, root)
    run_available_now(
        specimens.register_species(
            stream_input(spark, data_dir, "specimen_rows"), warehouse
        )
    )
    return warehouse.current()[specimens.SPECIES_REGISTRY]


def stream_daily_review_counts(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Count edits per day, deduplicating redelivered edits and including late arrivals."""
    warehouse = Warehouse(spark, root)
    run_available_now(
        specimens.count_daily_edits(
            stream_input(spark, data_dir, "specimen_edits"), warehouse
        )
    )
    return warehouse.current()[specimens.DAILY_EDITS]


def stream_control_sums(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Check whether the rows of each citation sheet sum to its closing total."""
    warehouse = Warehouse(spark, root)
    run_available_now(
        citations.track_control_sums(
            stream_input(spark, data_dir, "citation_rows"), warehouse
        )
    )
    return warehouse.current()[citations.CLOSING_TOTALS]
