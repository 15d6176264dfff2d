"""Incrementally validate the control sums of citation sheets as rows arrive in any order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from leafledger.functions.numbers import parse_quantity
from leafledger.model.columns import SHEET_COLUMNS
from leafledger.operators.joins import lookup
from leafledger.operators.ordered import is_total_candidate
from leafledger.sources.merges import merge_into_table
from leafledger.sources.warehouse import Changes, Release, Warehouse
from leafledger.streaming.sink import publish_batches

CLOSING_TOTALS = "closing_totals"


def track_control_sums(staged_df: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Track whether the total in each sheet's last row equals the sum of its other rows."""

    def merge_batch(base: Release, parts: DataFrame) -> Changes:
        return merge_into_table(
            base, CLOSING_TOTALS, parts, "source_file", _validate_control_sums
        )

    return publish_batches(
        staged_df, warehouse, "control-sums", merge_batch, _compute_partial_sums
    )


def _compute_partial_sums(batch: DataFrame) -> DataFrame:
    """Sum each sheet's item rows. Candidate totals stay separate, as one may be the last row."""
    df = batch.withColumn("quantity", parse_quantity("quantity"))
    is_candidate = is_total_candidate(["family", "species_raw"], "quantity")
    df = df.withColumn("total_row", F.when(is_candidate, df["source_row"]))
    return df.groupBy(*SHEET_COLUMNS, "total_row").agg(
        F.expr("count(1) AS n_rows"),
        F.expr("max(source_row) AS last_row"),
        F.expr("max(if(total_row IS NULL, NULL, quantity)) AS stated_total"),
        F.expr("sum(if(total_row IS NULL, quantity, NULL)) AS item_sum"),
    )


def _validate_control_sums(parts: DataFrame) -> DataFrame:
    """Merge the partial sums of each sheet and compare the result with its stated total.

    A stored result is treated as another partial sum. A total that is no longer the last row is
    counted as an item.
    """
    end_rows_df = parts.groupBy(*SHEET_COLUMNS).agg(F.expr("max(last_row) AS end_row"))
    non_final_total = "if(last_row < end_row, stated_total, NULL)"
    sheets_df = (
        lookup(parts, end_rows_df, SHEET_COLUMNS, ["last_row"])
        .groupBy(*SHEET_COLUMNS)
        .agg(
            F.expr("sum(n_rows) AS n_rows"),
            F.expr("max(last_row) AS last_row"),
            F.expr("max_by(stated_total, last_row) AS stated_total"),
            F.expr(
                f"coalesce(sum(item_sum), 0) + coalesce(sum({non_final_total}), 0) AS item_sum"
            ),
        )
    )
    verdict_sql = """CASE WHEN stated_total IS NULL THEN 'no_total'
                      WHEN stated_total = item_sum THEN 'match'
                      ELSE 'mismatch' END"""
    return sheets_df.withColumn("verdict", F.expr(verdict_sql))
