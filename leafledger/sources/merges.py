"""Upserts and merges that read and write only the affected buckets of a stored table.

A table that has no partition key yet is partitioned by the first key column.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leafledger.frames import quoted, union_by_name
from leafledger.operators.joins import null_safe_join, lookup
from leafledger.operators.merge import (
    validate_batch,
    find_matched_keys,
    filter_new_keys,
    update_by_key,
    upsert_by_key,
)
from leafledger.runtime import materialize
from leafledger.sources.warehouse import Changes, Release, Revision


def upsert_into(
    base: Release,
    name: str,
    updates: DataFrame,
    key: Sequence[str],
    initial: DataFrame | None = None,
) -> Changes:
    """Apply `upsert_by_key` per bucket, starting from ``initial`` if the table does not exist.

    A bucket is rewritten only if one of its values changes. New keys are appended, and replaying
    a batch writes nothing.
    """
    changes = Changes(partition_by={name: quoted(key[0])})
    if name not in base:
        initial_df = updates.limit(0) if initial is None else initial
        return changes | Changes(append={name: upsert_by_key(initial_df, updates, key)})
    updates = validate_batch(updates, base.tables[name].schema, key)
    candidates = base.tables[name].near(updates.select(*key))
    matched_keys = materialize(find_matched_keys(candidates, updates, key), "matched")
    inserts = filter_new_keys(matched_keys, updates, key)

    def upsert(existing: DataFrame) -> DataFrame:
        return union_by_name([update_by_key(existing, updates, key), inserts])

    return changes | Changes(
        revise={name: Revision(matched_keys.filter("_is_outdated"), upsert)}
    )


def merge_into_table(
    base: Release,
    name: str,
    rows: DataFrame,
    partition_by: str,
    combine: Callable[[DataFrame], DataFrame],
) -> Changes:
    """Merge rows into a table by applying ``combine`` to the union of existing and new rows.

    Rows that get combined must have the same value for the ``partition_by`` expression.
    """
    changes = Changes(partition_by={name: partition_by})
    if base.n_rows(name):
        changes.revise[name] = Revision(
            rows, lambda existing: combine(union_by_name([rows, existing]))
        )
    else:
        changes.append[name] = combine(rows)
    return changes


def replace_groups(
    base: Release, name: str, groups: DataFrame, rows: DataFrame
) -> Changes:
    """Delete the rows that match any of ``groups``, such as sheets, and insert ``rows``.

    Buckets that contain none of the groups are only appended to.
    """
    key = groups.columns
    changes = Changes(partition_by={name: quoted(key[0])})
    if not base.n_rows(name):
        return changes | Changes(append={name: rows})
    existing_groups = base.tables[name].near(groups).select(*key).distinct()
    existing_groups = materialize(
        null_safe_join(existing_groups, groups, key, "semi"), "groups"
    )

    def delete_and_insert(existing: DataFrame) -> DataFrame:
        # Skewed groups are salted with a hash of each row, and Spark cannot hash map columns.
        salt_columns = [
            column for column, dtype in existing.dtypes if "map<" not in dtype
        ]
        flagged = lookup(
            existing,
            existing_groups.withColumn("_goes", F.lit(True)),
            key,
            salt_columns,
        )
        return union_by_name([flagged.filter("_goes IS NULL").drop("_goes"), rows])

    return changes | Changes(
        revise={
            name: Revision(existing_groups, delete_and_insert, affected=existing_groups)
        }
    )
