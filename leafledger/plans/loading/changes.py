"""Shared load logic: build and publish store changes from dimension ids and rows."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial, reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leafledger.frames import Tables
from leafledger.model.store import (
    PARTITION_KEYS,
    TABLES,
    TAXONOMY,
    get_constraints,
    primary_key,
)
from leafledger.operators.constraints import Constraint
from leafledger.operators.dimensions import (
    Dimension,
    DimensionEntries,
    DimensionRegistry,
    to_dimension_table,
    get_or_create_dimensions,
    compute_dimension_deltas,
    resolve_hierarchy,
)
from leafledger.operators.facts import ROW_NO, Batch, is_small_batch
from leafledger.operators.joins import split_by_bloom_filter
from leafledger.operators.merge import (
    find_changed_rows,
    replace_by_key,
    filter_new_keys,
)
from leafledger.operators.ordered import even_split_points
from leafledger.partitions import get_stored_table
from leafledger.plans.loading.checks import validate_load
from leafledger.plans.loading.taxa import TAXON
from leafledger.runtime import coalesce_small_partitions, in_parallel, scratch_scope
from leafledger.sources.warehouse import Changes, Release, Revision, Warehouse

Load = Callable[[Tables], Changes]


def publish_load(
    base: Release, changes: Changes, constraints: Sequence[Constraint] | None = None
) -> Release:
    """Write a load and publish it atomically, only if the written rows satisfy the constraints.

    ``constraints`` defaults to the store's constraints; see `validate_load`.
    """
    draft = base.warehouse.write(base, Changes(partition_by=PARTITION_KEYS) | changes)
    validate_load(
        base, draft, get_constraints(TABLES) if constraints is None else constraints
    )
    return base.warehouse.publish(draft)


def run_load(warehouse: Warehouse, load: Load) -> Release:
    """Run a load against the stored tables and publish the result."""
    base = warehouse.create_missing(TABLES)
    with scratch_scope(warehouse.spark):
        return publish_load(base, load(base.filled()))


def register_rows(
    stored: Tables, rows: DataFrame, last_row_no: int, dimensions: Sequence[Dimension]
) -> dict[Dimension, DimensionEntries]:
    """Get or create entries in the taxonomy and other dimensions for the keys in numbered rows."""
    # Deduplicate first, so each taxon is expanded into its ranks once rather than once per row.
    other_key_columns = [
        name for dim in dimensions if dim not in TAXONOMY for name in dim.key
    ]
    grouping_sets = [list(key) for key in (TAXON, other_key_columns) if key]
    distinct_keys = rows.groupingSets(grouping_sets, *TAXON, *other_key_columns).agg(
        F.min(ROW_NO).alias(ROW_NO)
    )
    split_points = even_split_points(rows, ROW_NO, last_row_no)
    return get_or_create_dimensions(
        stored, distinct_keys, dimensions, [ROW_NO], split_points
    )


def build_dimension_table(
    registry: DimensionRegistry, dimension: Dimension
) -> DataFrame:
    """Build a dimension table for writing, coalescing partitions to avoid small files."""
    return coalesce_small_partitions(
        to_dimension_table(resolve_hierarchy(registry, dimension), dimension)
    )


def build_dimension_changes(stored: Tables, registry: DimensionRegistry) -> Changes:
    """Append new dimension entries, rewriting a bucket only if a parent reference in it changes."""
    changes = Changes()
    for dimension, (inserts, updates) in compute_dimension_deltas(
        stored, registry
    ).items():
        if updates is None:
            changes.append[dimension.table] = coalesce_small_partitions(inserts)
            changes.n_rows[dimension.table] = registry[dimension].n_new
        else:
            changes.revise[dimension.table] = _build_upsert_revision(
                updates, updates.union(inserts), ["id"]
            )
    return changes.in_one_write("entries")


def _build_upsert_revision(
    updates: DataFrame, rows: DataFrame, key: Sequence[str]
) -> Revision:
    return Revision(
        updates,
        lambda stored: coalesce_small_partitions(replace_by_key(stored, rows, key)),
        rows.select(*key),
    )


def build_upsert_changes(
    stored: Tables,
    tables: Tables,
    known_keys: DataFrame | None = None,
    n_known: int | None = None,
) -> Changes:
    """Upsert whole rows by primary key. A bucket is rewritten only if one of its rows changes.

    Incoming rows are compared against their target buckets or, if given, only against the buckets
    of ``known_keys``, the keys known to be stored already. If ``n_known`` indicates a small batch,
    a Bloom filter prunes the stored rows so that unrelated ones are not shuffled.
    """

    def upsert(name: str, rows: DataFrame) -> Changes:
        key = primary_key(name)
        table = get_stored_table(stored, name)
        candidates = table.near(rows if known_keys is None else known_keys)
        if n_known and is_small_batch(n_known, table):
            candidates = split_by_bloom_filter(
                candidates, known_keys.select(*key)
            ).candidates
        delta, updates = find_changed_rows(candidates, rows, key)
        if updates is None:
            return Changes(append={name: delta})
        return Changes(revise={name: _build_upsert_revision(updates, delta, key)})

    jobs = [
        partial(upsert, name, rows) for name, rows in tables.items() if name in stored
    ]
    table_changes = (
        in_parallel(next(iter(tables.values())).sparkSession, jobs) if jobs else []
    )
    return reduce(or_, table_changes, Changes(append=dict(tables)))


def build_fact_changes(
    stored: Tables, batch: Batch, tables: Tables, bridges: Tables
) -> Changes:
    """Upsert facts by id and append their bridge rows. Only existing facts are looked up."""
    row_counts = Changes(
        n_rows=dict.fromkeys([*tables, *bridges], batch.n_known + batch.n_new)
    )
    if not batch.n_known:
        return row_counts | Changes(append={**tables, **bridges})
    known_keys = batch.facts.filter("is_known").selectExpr(
        "origin_file", "id", "id AS id_occurrence"
    )
    fact_changes = build_upsert_changes(stored, tables, known_keys, batch.n_known)
    return row_counts | fact_changes | build_bridge_changes(stored, bridges, known_keys)


def build_bridge_changes(
    stored: Tables, bridges: Tables, known_keys: DataFrame | None = None
) -> Changes:
    """Append bridge rows that are not stored yet; see `build_upsert_changes` for ``known_keys``."""
    changes = Changes(append=dict(bridges))
    for name in bridges.keys() & stored.keys():
        existing = get_stored_table(stored, name).near(
            bridges[name] if known_keys is None else known_keys
        )
        changes.append[name] = filter_new_keys(
            existing, bridges[name], primary_key(name)
        )
    return changes
