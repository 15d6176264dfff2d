"""Cell-level change log between two releases of the store.

Curators use it to review a load, and it can keep a replica of the store in sync. Folders are
immutable, so those shared by both releases are skipped and the cost scales with the number of
buckets written between the releases.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from leafledger.frames import create_literal_df
from leafledger.model.store import TABLES, primary_key
from leafledger.operators.compare import changed_cells, near_differences
from leafledger.operators.joins import join_in_blocks
from leafledger.runtime import fits_broadcast, materialize
from leafledger.sources.warehouse import Release


def build_change_log(before: Release, after: Release) -> DataFrame:
    """Return the `changed_cells` of the normalized tables. Reverted changes are not included."""
    changed_tables = [
        name for name in TABLES if before.folders(name) != after.folders(name)
    ]
    # If nothing changed, diff an arbitrary table so the empty log still has a schema.
    keys = {name: primary_key(name) for name in changed_tables or ["species"]}
    old = {name: _read_unshared_folders(name, before, after) for name in keys}
    new = {name: _read_unshared_folders(name, after, before) for name in keys}
    for name, key in keys.items():
        old[name], new[name] = _drop_unchanged_rows(old[name], new[name], key)
    return changed_cells(old, new, keys)


def _drop_unchanged_rows(
    old: DataFrame, new: DataFrame, key: list[str]
) -> list[DataFrame]:
    """Drop unchanged rows, which make up most of a rewritten bucket, before the cell-level diff."""
    if old.dtypes != new.dtypes or fits_broadcast(old):
        return [old, new]
    old, new = near_differences(old, new)
    old_rows = old.selectExpr(*key, "struct(*) AS was")
    new_rows = new.selectExpr(*key, "struct(*) AS now")
    changed = (
        join_in_blocks(old_rows, [new_rows], key, "full")
        .filter("NOT was <=> now")
        .select("was", "now")
    )
    changed = materialize(changed, "changed")
    return [
        changed.filter(f"{side} IS NOT NULL").select(f"{side}.*")
        for side in ("was", "now")
    ]


def _read_unshared_folders(
    table_name: str, release: Release, other: Release
) -> DataFrame:
    if table_name not in release:
        return create_literal_df(release.warehouse.spark, [], TABLES[table_name])
    table = release.tables[table_name]
    return table.shown(
        table.read(release.folders(table_name) - other.folders(table_name))
    )
