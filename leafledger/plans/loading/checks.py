"""Incremental validation of the unique and foreign key constraints of a load.

The base release already satisfies its constraints, so validation mostly reads the written rows:
a written row can only duplicate a key in its own bucket, an id above the previous maximum is new
to every bucket, and a table whose row count equals the size of its id range contains every id in
that range. When none of these shortcuts applies, the other table's key columns are scanned, so the
result is always exact. Foreign keys of unchanged rows can only break if a parent id was removed,
which is detected from the rewritten buckets.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leafledger.frames import union_by_name, union_with_tag
from leafledger.model.store import PARTITION_KEYS, partition_columns
from leafledger.operators.constraints import (
    Constraint,
    ForeignKey,
    UniqueKey,
    enforce_constraints,
)
from leafledger.partitions import bucket_of_folder
from leafledger.sources.warehouse import Release

# Release marker that maps each table to the highest id imported from a legacy database.
INHERITED_IDS = "inherited_ids"


def validate_load(
    base: Release, draft: Release, constraints: Sequence[Constraint]
) -> None:
    """Raise `ConstraintViolation` if the rows written since ``base`` violate any constraint.

    Legacy rows are not validated; they only determine which keys and ids already exist. An
    existing id must stay in its bucket, so a previously assigned id is never reused.
    """
    validator = _LoadValidator(base, draft)
    for key in constraints:
        if draft.folders(key.table) - base.folders(key.table):
            (
                validator.add_unique
                if isinstance(key, UniqueKey)
                else validator.add_link
            )(key)
    validator.add_links_to_lost_ids(
        [key for key in constraints if isinstance(key, ForeignKey)]
    )
    enforce_constraints(validator.written, validator.keys, validator.settled)


class _LoadValidator:
    """Narrows each constraint to the smallest set of rows needed to validate it."""

    def __init__(self, base: Release, draft: Release) -> None:
        self._base, self._draft = base, draft
        self._inherited = draft.marks.get(INHERITED_IDS, {})
        self._searched: dict[str, set[str]] = {}
        self._parents: dict[str, DataFrame] = {}
        self.written: dict[str, DataFrame] = {}
        self.keys: list[Constraint] = []

    @property
    def settled(self) -> dict[str, DataFrame]:
        existing = {
            name: self._taken(name, folders) for name, folders in self._searched.items()
        }
        return {
            name: union_by_name(dfs) for name, dfs in existing.items() if dfs
        } | self._parents

    def add_unique(self, key: UniqueKey) -> None:
        self._add(key)
        name = key.table
        table = self._draft.tables[key.table]
        folders_to_scan = self._kept_folders(name)
        written_buckets = set(map(bucket_of_folder, self._new_folders(name)))
        same_bucket_folders = folders_to_scan.intersection(
            table.folders_in(written_buckets)
        )
        has_default_partitioning = (
            name in PARTITION_KEYS and table.key == PARTITION_KEYS[name]
        )
        if has_default_partitioning and set(partition_columns(name)) <= set(
            key.columns
        ):
            folders_to_scan = same_bucket_folders
        elif folders_to_scan != same_bucket_folders and list(key.columns) == ["id"]:
            folders_to_scan = same_bucket_folders
            self._keep_old_ids_in_place(key)
        self._searched.setdefault(name, set()).update(folders_to_scan)

    def add_link(self, key: ForeignKey) -> None:
        table = self._draft.tables[key.table]
        is_bigint = table.schema[key.column].dataType.simpleString() == "bigint"
        if is_bigint and key.column.partition("_")[0] == "id":
            fk_range = table.id_ranges.get(key.column)
            if fk_range is None or (
                key.parent_column == "id" and self._has_all(key.parent, *fk_range)
            ):
                return
        self._add(replace(key, parent=key.name))
        bounds_df = self.written[key.table].selectExpr(
            f"min({key.column})", f"max({key.column})"
        )
        parent_df = self._draft[key.parent]
        self._parents[key.name] = parent_df.filter(
            parent_df[key.parent_column].between(*bounds_df.first())
        )

    def add_links_to_lost_ids(self, keys: Sequence[ForeignKey]) -> None:
        """Add checks for unchanged rows that reference ids removed from rewritten buckets."""
        targets_by_key = {
            key: f"{key.parent}.{key.parent_column}"
            for key in keys
            if self._replaced_folders(key.parent) and self._kept_folders(key.table)
        }
        if not targets_by_key:
            return
        removed_ids = {
            target: self._lost_ids(key) for key, target in targets_by_key.items()
        }
        bounds = (
            union_with_tag(removed_ids, "target")
            .groupBy("target")
            .agg(F.array(F.min("id"), F.max("id")))
        )
        bounds = dict(bounds.collect())
        for key, target in targets_by_key.items():
            if target in bounds:
                self._add_orphans(key, removed_ids[target], *bounds[target])

    def _lost_ids(self, key: ForeignKey) -> DataFrame:
        name = key.parent
        old_df = self._base.tables[name].read(self._replaced_folders(name))
        new_df = self._draft.tables[name].read(self._new_folders(name))
        return (
            old_df.join(new_df, key.parent_column, "anti")
            .select(key.parent_column)
            .toDF("id")
        )

    def _add_orphans(
        self, key: ForeignKey, removed_ids_df: DataFrame, min_id: int, max_id: int
    ) -> None:
        check_name = f"{key.name}_orphaned"
        parent_df = self._draft[key.parent]
        child_df = self._draft.tables[key.table].read(self._kept_folders(key.table))
        fk_df = (
            child_df.select(key.column)
            .toDF("id")
            .filter(F.col("id").between(min_id, max_id))
        )
        self.written[check_name] = fk_df.distinct().join(removed_ids_df, "id", "semi")
        in_range = parent_df[key.parent_column].between(min_id, max_id)
        self._parents[f"{check_name}_by"] = parent_df.filter(in_range)
        self.keys.append(
            ForeignKey(
                check_name, check_name, "id", f"{check_name}_by", key.parent_column
            )
        )

    def _has_all(self, name: str, min_id: int, max_id: int) -> bool:
        table = self._draft.tables[name]
        first_id, last_id = table.id_ranges.get("id", (1, 0))
        is_contiguous = (
            name not in self._inherited and table.n_rows == last_id - first_id + 1
        )
        return is_contiguous and first_id <= min_id and max_id <= last_id

    def _keep_old_ids_in_place(self, key: UniqueKey) -> None:
        """Require every written id up to the previous maximum to come from a replaced folder."""
        base_table = self._base.tables[key.table]
        check_name = f"{key.name}_reused"
        self.written[check_name] = self.written[key.table].filter(
            f"id <= {base_table.highest_id}"
        )
        self._parents[key.name] = base_table.read(self._replaced_folders(key.table))
        self.keys.append(ForeignKey(check_name, check_name, "id", key.name))

    def _add(self, key: Constraint) -> None:
        if key.table not in self.written:
            written_df = self._draft.tables[key.table].read(
                self._new_folders(key.table)
            )
            if key.table in self._inherited:
                written_df = written_df.filter(
                    f"id > {self._inherited[key.table]} OR id IS NULL"
                )
            self.written[key.table] = written_df
        self.keys.append(key)

    def _new_folders(self, name: str) -> set[str]:
        return self._draft.folders(name) - self._base.folders(name)

    def _kept_folders(self, name: str) -> set[str]:
        return self._draft.folders(name) & self._base.folders(name)

    def _replaced_folders(self, name: str) -> set[str]:
        return self._base.folders(name) - self._draft.folders(name)

    def _taken(self, name: str, folders: Collection[str]) -> list[DataFrame]:
        table = self._draft.tables[name]
        dfs = [table.read(folders)] if folders else []
        if name in self._inherited:
            is_inherited = f"id <= {self._inherited[name]}"
            dfs.append(table.read(self._new_folders(name)).filter(is_inherited))
        return dfs
