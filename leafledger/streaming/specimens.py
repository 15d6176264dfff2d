"""Streaming jobs for specimen rows and their edits."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from leafledger.frames import Tables, union_by_name
from leafledger.model.columns import POSITION_COLUMNS, SPECIES_KEY
from leafledger.model.store import SPECIES
from leafledger.operators.facts import assign_fact_ids
from leafledger.operators.merge import latest_per_key
from leafledger.plans.cleaning.trees import clean_specimens
from leafledger.plans.loading.taxa import tree_taxa
from leafledger.plans.maintenance.edits import EDIT_ORDER, get_latest_edits
from leafledger.sources.merges import merge_into_table
from leafledger.sources.warehouse import Changes, Release, Warehouse
from leafledger.streaming.sink import publish_batches

STAGED_SPECIMENS = "clean_specimens_as_staged"
EDITED_SPECIMENS = "clean_specimens_as_edited"
SPECIES_REGISTRY = "species_registry"
DAILY_EDITS = "daily_edit_counts"

_DAY_MICROS = 24 * 60 * 60 * 1_000_000


def upsert_specimens(
    staged_df: DataFrame, edits_df: DataFrame, warehouse: Warehouse
) -> DataStreamWriter:
    """Upsert edits into the cleaned specimen table; read it with `read_current_specimens`.

    The table is stored in two parts that are published together: the staged rows, written on the
    first run, and the latest version of each edited row. A batch never modifies the staged rows
    and rewrites only the buckets of edited rows that contain its source files.
    """
    if STAGED_SPECIMENS not in warehouse.current():
        warehouse.replace_table(STAGED_SPECIMENS, clean_specimens(staged_df))

    def clean_latest_edits(batch_df: DataFrame) -> DataFrame:
        return clean_specimens(get_latest_edits(batch_df), keep=EDIT_ORDER)

    def merge_batch(base: Release, batch_df: DataFrame) -> Changes:
        keep_latest = partial(latest_per_key, key=POSITION_COLUMNS, order=EDIT_ORDER)
        return merge_into_table(
            base, EDITED_SPECIMENS, batch_df, "source_file", keep_latest
        )

    return publish_batches(
        edits_df, warehouse, "specimen-edits", merge_batch, clean_latest_edits
    )


def read_current_specimens(release: Tables) -> DataFrame:
    """Read the cleaned specimens with all published edits applied, and their ``edit_id`` if any."""
    edited_df = release[EDITED_SPECIMENS]
    unedited_df = release[STAGED_SPECIMENS].join(
        edited_df, list(POSITION_COLUMNS), "anti"
    )
    return union_by_name([edited_df, unedited_df])


def register_species(staged_df: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Assign sequential ids to new species and track row counts and first and last load times."""

    def aggregate_batch(batch_df: DataFrame) -> DataFrame:
        taxa_df = tree_taxa(clean_specimens(batch_df, keep=["loaded_at"])).filter(
            SPECIES.is_named
        )
        return taxa_df.groupBy(*SPECIES_KEY).agg(
            F.expr("count(1) AS n_rows"),
            F.expr("min(loaded_at) AS first_loaded_at"),
            F.expr("max(loaded_at) AS last_loaded_at"),
        )

    def combine_aggregates(df: DataFrame) -> DataFrame:
        return df.groupBy(*SPECIES_KEY, "id").agg(
            F.expr("sum(n_rows) AS n_rows"),
            F.expr("min(first_loaded_at) AS first_loaded_at"),
            F.expr("max(last_loaded_at) AS last_loaded_at"),
        )

    def merge_batch(base: Release, species_df: DataFrame) -> Changes:
        assigned = assign_fact_ids(
            base.tables.get(SPECIES_REGISTRY), species_df, SPECIES_KEY, SPECIES_KEY
        )
        return merge_into_table(
            base,
            SPECIES_REGISTRY,
            assigned.rows,
            "coalesce(genus, epithet)",
            combine_aggregates,
        )

    return publish_batches(
        staged_df, warehouse, "species", merge_batch, aggregate_batch
    )


def count_daily_edits(edits_df: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Count edits per UTC day: in total, needing review, and received more than a day late.

    Every edit stays in the state store, so run this with `sink.start`, which keeps state off-heap.
    """
    flagged_df = clean_specimens(
        edits_df, keep=[*EDIT_ORDER, "received_at"]
    ).selectExpr(
        "edit_id",
        f"date_from_unix_date(int(floor(unix_micros(edited_at) / {_DAY_MICROS}))) AS edit_day",
        "needs_review",
        f"unix_micros(received_at) - unix_micros(edited_at) > {_DAY_MICROS} AS is_late",
        "current_timestamp() AS batch_time",
    )
    # Deduplicate via the state store: an edit is new only if all its copies are in the same batch.
    # Unlike `dropDuplicates`, an aggregation combines duplicates map-side, before the shuffle.
    deduplicated_df = flagged_df.groupBy(
        "edit_id", "edit_day", "needs_review", "is_late"
    ).agg(F.expr("min(batch_time) = max(batch_time) AS is_new"))

    def aggregate_batch(batch_df: DataFrame) -> DataFrame:
        return (
            batch_df.filter("is_new")
            .groupBy("edit_day")
            .agg(
                F.expr("count(1) AS n_edits"),
                F.expr("count_if(needs_review) AS n_needs_review"),
                F.expr("count_if(is_late) AS n_late"),
            )
        )

    def combine_aggregates(counts_df: DataFrame) -> DataFrame:
        return counts_df.groupBy("edit_day").agg(
            *(F.sum(name).alias(name) for name in counts_df.columns[1:])
        )

    def merge_batch(base: Release, counts_df: DataFrame) -> Changes:
        return merge_into_table(
            base, DAILY_EDITS, counts_df, "edit_day", combine_aggregates
        )

    return publish_batches(
        deduplicated_df, warehouse, "daily-edits", merge_batch, aggregate_batch
    )
