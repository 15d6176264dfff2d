"""Keyed merges as pure functions: they return the new table and never delete a row."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from leafledger.frames import aggregate_sorted, quoted, union_by_name
from leafledger.operators.cleanse import conform_to_schema
from leafledger.operators.joins import null_safe_join, prefilter_by_keys
from leafledger.runtime import materialize_with_metrics


class DuplicateKeyError(ValueError):
    """Raised when a batch has multiple rows for the same key, making the merge ambiguous."""


def latest_per_key(
    df: DataFrame, key: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the latest row for each key. Map-side partial aggregation keeps hot keys cheap."""
    return _deduplicate_by_key(
        df, key, F.max_by(_payload_struct(df, key), F.struct(*order))
    )


def earliest_per_key(
    df: DataFrame, key: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the earliest row for each key; see `latest_per_key`."""
    return _deduplicate_by_key(
        df, key, F.min_by(_payload_struct(df, key), F.struct(*order))
    )


def _payload_struct(df: DataFrame, key: Sequence[str]) -> Column:
    return F.expr(
        f"struct({quoted(*(name for name in df.columns if name not in key))})"
    )


def _deduplicate_by_key(
    df: DataFrame, key: Sequence[str], agg_expr: Column
) -> DataFrame:
    return aggregate_sorted(df, key, agg_expr.alias("_row")).select(*key, "_row.*")


def find_repeated_keys(
    df: DataFrame, key: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return the duplicate keys, with ``n_rows`` and any additional aggregates."""
    return (
        df.groupBy(*key)
        .agg(F.expr("count(1) AS n_rows"), *aggregates)
        .filter("n_rows > 1")
    )


def sample_duplicate_keys(
    df: DataFrame, key: Sequence[str], limit: int = 10
) -> DataFrame:
    """Return the first ``limit`` duplicate keys in sort order, for use in error messages."""
    return find_repeated_keys(df, key).orderBy(*key).limit(limit)


def upsert_by_key(
    target: DataFrame, updates: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Insert new keys and, for existing ones, update only the columns present in the batch.

    Nulls in the batch overwrite existing values, and key matching is null-safe. See
    `validate_batch` for which batches are rejected.
    """
    updates = validate_batch(updates, target.schema, key)
    # Unlike a full outer join, this avoids shuffling the target when the batch is small.
    return union_by_name(
        [update_by_key(target, updates, key), filter_new_keys(target, updates, key)]
    )


def validate_batch(
    updates: DataFrame, schema: StructType, key: Sequence[str]
) -> DataFrame:
    """Strictly cast a batch to the target schema, and reject it if it has duplicate keys."""
    updates = conform_to_schema(updates, schema)
    if duplicates := sample_duplicate_keys(updates, key).drop("n_rows").collect():
        raise DuplicateKeyError(
            f"The batch repeats keys: {[tuple(row) for row in duplicates]}"
        )
    return updates


def update_by_key(
    target: DataFrame, updates: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Update matching target rows with the columns present in a validated batch."""
    changes = updates.select(*key, _payload_struct(updates, key).alias("_update"))
    assignments = {
        name: F.expr(f"if(_update IS NULL, {quoted(name)}, _update.{quoted(name)})")
        for name in updates.columns
        if name not in key
    }
    return (
        null_safe_join(target, changes, key, "left")
        .withColumns(assignments)
        .select(*target.columns)
    )


def find_matched_keys(
    target: DataFrame, updates: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the target keys found in a batch, with ``_is_outdated`` set if any value differs."""
    payload = _payload_struct(updates, key)
    existing = target.select(*key, payload.alias("_stored"))
    matched = null_safe_join(
        existing, updates.select(*key, payload.alias("_update")), key, "inner"
    )
    return matched.select(*key, F.expr("_stored <> _update AS _is_outdated"))


def find_changed_rows(
    target: DataFrame, source: DataFrame, key: Sequence[str]
) -> tuple[DataFrame, DataFrame | None]:
    """Materialize and return the new or updated rows, and the updated subset (None if empty)."""
    payload = _payload_struct(source, key)
    existing = prefilter_by_keys(target, source.select(*key)).select(
        *key, payload.alias("_stored")
    )
    delta = source.join(existing, list(key), "left").filter(
        ~F.equal_null("_stored", payload)
    )
    delta, metrics = materialize_with_metrics(
        delta.withColumn("_stored", F.isnotnull("_stored")),
        "changed",
        F.expr("any(_stored) AS has_updates"),
    )
    updates = (
        delta.filter("_stored").select(*source.columns)
        if metrics["has_updates"]
        else None
    )
    return delta.select(*source.columns), updates


def replace_by_key(
    target: DataFrame, source: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Upsert whole rows whose keys are already known to be unique."""
    unmatched = target.join(source.select(*key), list(key), "anti")
    return unmatched.select(*target.columns).unionByName(source)


def filter_new_keys(
    target: DataFrame, source: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the source rows whose key is not in the target, using null-safe matching."""
    # Semi join first to avoid shuffling all of the target's keys when the batch is small.
    existing_keys = null_safe_join(
        target.select(*key), source.select(*key), key, "semi"
    )
    return null_safe_join(source, existing_keys, key, "anti")


def insert_ignore(
    target: DataFrame, source: DataFrame, key: Sequence[str], order: Sequence[str] = ()
) -> DataFrame:
    """Return the rows to append: the first by ``order`` for each key not in the target."""
    payload_columns = [name for name in source.columns if name not in key]
    deduplicated = (
        earliest_per_key(source, key, order or payload_columns)
        if payload_columns
        else source.distinct()
    )
    return filter_new_keys(target, deduplicated, key)
