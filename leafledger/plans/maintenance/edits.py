"""Process the change data capture (CDC) feed of edited specimen rows.

Each edit contains the full row. Edits can arrive late, out of order and more than once, so they
are always ordered by their own timestamps and ids.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leafledger.frames import union_by_name
from leafledger.model.columns import POSITION_COLUMNS, SHEET_COLUMNS
from leafledger.model.layouts import SPECIMENS
from leafledger.operators.compare import diff_tables
from leafledger.operators.joins import prefilter_by_keys, split_by_bloom_filter
from leafledger.operators.merge import insert_ignore, latest_per_key, find_repeated_keys
from leafledger.operators.ordered import (
    RunningAggregate,
    prefix_scan,
    sample_split_points,
)
from leafledger.runtime import materialize

EDIT_ORDER = ("edited_at", "edit_id")
ARRIVAL_ORDER = ("received_at", "edit_id")

IDENTIFICATION_CELLS = ("family", "species_raw", "registration_number")
TRACKED_CELLS = ("species_raw", "registration_number", "sector")


def get_latest_edits(
    edits: DataFrame, columns: Sequence[str] = SPECIMENS.cells
) -> DataFrame:
    """Return the latest edit for each position."""
    return latest_per_key(
        edits.select(*POSITION_COLUMNS, *EDIT_ORDER, *columns),
        POSITION_COLUMNS,
        EDIT_ORDER,
    )


def materialize_edit_batch(
    edits: DataFrame, columns: Sequence[str] = IDENTIFICATION_CELLS
) -> DataFrame:
    """Materialize the given columns of the latest edits, ready to be upserted by position."""
    return materialize(get_latest_edits(edits, columns).drop(*EDIT_ORDER), "edits")


def classify_edit_outcomes(staged: DataFrame, batch: DataFrame) -> DataFrame:
    """Label each position in a batch as 'updated' or 'inserted', reading only the key columns."""
    positions = batch.select(*POSITION_COLUMNS)
    existing = prefilter_by_keys(
        staged.select(*POSITION_COLUMNS), positions
    ).withColumn("outcome", F.lit("updated"))
    return positions.join(existing, list(POSITION_COLUMNS), "left").fillna(
        {"outcome": "inserted"}
    )


def get_rows_to_append(staged: DataFrame, edits: DataFrame) -> DataFrame:
    """Return the first edit received for each position that is not yet staged."""
    new_rows = insert_ignore(
        staged, edits.drop("edited_at"), POSITION_COLUMNS, ARRIVAL_ORDER
    )
    return new_rows.select(*POSITION_COLUMNS, "edit_id", *SPECIMENS.cells)


def find_duplicate_edit_keys(edits: DataFrame, limit: int = 10) -> DataFrame:
    """Return the first ``limit`` duplicate positions in the feed, with the total number of them."""
    duplicates = find_repeated_keys(
        edits, POSITION_COLUMNS, F.expr("count(DISTINCT edit_id) AS n_edits")
    )
    first_keys = duplicates.orderBy(*POSITION_COLUMNS).limit(limit)
    collected_keys = first_keys.agg(
        F.sort_array(F.collect_list(F.struct(*first_keys.columns))).alias("keys")
    )
    return collected_keys.selectExpr("posexplode(keys) AS (place, key)").select(
        *(f"key.{name}" for name in POSITION_COLUMNS),
        F.expr("place + 1 AS key_no"),
        "key.n_rows",
        "key.n_edits",
        duplicates.agg(F.expr("count(1)")).scalar().alias("n_repeated_keys"),
    )


def diff_versions(staged: DataFrame, edits: DataFrame) -> DataFrame:
    """Return the rows that edits removed from or added to each sheet, ignoring row order."""
    after = materialize(get_latest_edits(edits), "edits")
    # Unedited rows are identical on both sides, so exclude them from the comparison.
    before = staged.join(after, list(POSITION_COLUMNS), "semi")
    content_columns = [*SHEET_COLUMNS, *SPECIMENS.cells]
    return diff_tables(
        before.select(content_columns),
        after.select(content_columns),
        ("removed", "added"),
    )


def build_specimen_history(
    staged: DataFrame, edits: DataFrame, columns: Sequence[str] = TRACKED_CELLS
) -> DataFrame:
    """Build an SCD Type 2 history of ``columns`` per position, with ``valid_from``/``valid_to``.

    Consecutive identical states collapse into one version, which also handles duplicate
    deliveries. Only edited positions are sorted, and their histories may be of any length.
    """
    state = F.struct(*columns).alias("state")
    edited_keys = edits.select(*POSITION_COLUMNS).distinct()
    maybe_edited, unedited = split_by_bloom_filter(
        staged.select(*POSITION_COLUMNS, state), edits.select(*POSITION_COLUMNS)
    )
    changes = edits.select(*POSITION_COLUMNS, *EDIT_ORDER, state)
    # Staged rows have a null edit timestamp, so they sort before their edits.
    states = union_by_name(
        [
            changes.distinct(),
            maybe_edited.join(edited_keys, list(POSITION_COLUMNS), "semi"),
        ]
    )

    splits = sample_split_points(changes, [*POSITION_COLUMNS, *EDIT_ORDER])
    lag_agg = {
        "previous": RunningAggregate(
            "last", F.expr("state"), inclusive=False, per_group=True
        )
    }
    states = prefix_scan(
        states, EDIT_ORDER, lag_agg, group=POSITION_COLUMNS, splits=splits, keep=True
    ).rows
    versions = states.filter("state IS DISTINCT FROM previous").drop("previous")
    version_agg = {"version_no": RunningAggregate("sum", F.lit(1), per_group=True)}
    versions = prefix_scan(
        versions,
        EDIT_ORDER,
        version_agg,
        group=POSITION_COLUMNS,
        splits=splits,
        keep=True,
    ).rows

    end_times = versions.selectExpr(
        *POSITION_COLUMNS, "version_no - 1 AS version_no", "edited_at AS valid_to"
    )
    all_unedited = union_by_name(
        [maybe_edited.join(edited_keys, list(POSITION_COLUMNS), "anti"), unedited]
    )
    all_unedited = all_unedited.withColumn("version_no", F.lit(1))
    return union_by_name(
        [
            versions.join(end_times, [*POSITION_COLUMNS, "version_no"], "left"),
            all_unedited,
        ]
    ).selectExpr(
        *POSITION_COLUMNS,
        "int(version_no) AS version_no",
        "state.*",
        "edited_at AS valid_from",
        "valid_to",
    )
