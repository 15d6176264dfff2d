"""Write-audit-publish for groups of Parquet tables that are committed atomically.

Rows are always written to new, partitioned folders, and updates are copy-on-write: changing a row
rewrites its whole bucket. A release becomes visible when its manifest, a small file listing the
folders of every table, is renamed into place. A run that fails before then leaves nothing visible
to readers. Nothing is overwritten or deleted, so earlier releases stay readable.
"""

from __future__ import annotations

import json
import logging
import math
import uuid
from collections import Counter, defaultdict
from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import partial
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from leafledger.frames import Tables, create_literal_df
from leafledger.model.columns import LONG, TEXT, schema
from leafledger.operators.constraints import Constraint, enforce_constraints
from leafledger.operators.joins import split_by_bloom_filter
from leafledger.partitions import (
    TableAppend,
    StoredTable,
    StoredTables,
    append_rows,
    bucket_of_folder,
    have_compatible_schemas,
)
from leafledger.runtime import (
    hadoop_path,
    coalesce_small_partitions,
    in_parallel,
    input_bytes,
    escape_glob_path,
    new_scratch_path,
)

log = logging.getLogger(__name__)

BUCKET_ROWS = 2_000_000

# A bucket that accumulates more folders than this is compacted into one.
_MAX_FOLDERS = 32
# Copying rows does not compact files, so buckets averaging more files than this are fully shuffled.
_MAX_FILES = 64
# A shared write pads each row with the other tables' columns. Above this many rows, a separate job
# is cheaper.
_MAX_SHARED_ROWS = 1_000_000
# Estimated stored size of a row, used when the row count is unknown.
_ROW_BYTES = 32
_MANIFEST_FIELDS = ("key", "n_buckets", "folders", "n_rows", "n_written", "id_ranges")


class ConcurrentReleaseError(RuntimeError):
    """Another run published first, so this run's ids and rows may be stale."""


class Revision(NamedTuple):
    """A rewrite of the buckets that ``keys``, a DataFrame with the table's key columns, maps to.

    ``rewrite`` receives all rows of those buckets and returns their replacements. Returned rows
    that belong to other buckets are appended there. If it changes only rows that match a row of
    ``affected`` on all its columns, most other rows bypass it and are copied without a shuffle.
    """

    keys: DataFrame
    rewrite: Callable[[DataFrame], DataFrame]
    affected: DataFrame | None = None


@dataclass
class Changes:
    """A job's change set: tables to replace, append to or partly rewrite, and progress markers.

    ``partition_by`` maps tables to partition keys, as SQL expressions; a table without one has a
    single bucket. ``n_rows`` holds the estimated number of rows to write per table, where known.
    Tables with the same label in ``shared_writes`` are written together, unless they are large.
    """

    replace: dict[str, DataFrame] = field(default_factory=dict)
    append: dict[str, DataFrame] = field(default_factory=dict)
    revise: dict[str, Revision] = field(default_factory=dict)
    marks: dict[str, Any] = field(default_factory=dict)
    partition_by: dict[str, str] = field(default_factory=dict)
    n_rows: dict[str, int] = field(default_factory=dict)
    shared_writes: dict[str, str] = field(default_factory=dict)

    @property
    def tables(self) -> list[str]:
        return [*self.replace, *self.append, *self.revise]

    def only(self, names: Collection[str]) -> Changes:
        """Return only the changes to the given tables, without progress markers."""
        operations = self.replace, self.append, self.revise
        filtered = (
            {name: op[name] for name in op if name in names} for op in operations
        )
        return Changes(
            *filtered, {}, self.partition_by, self.n_rows, self.shared_writes
        )

    def in_one_write(self, label: str) -> Changes:
        """Group the replaced and appended tables so they share one Spark job and its broadcasts."""
        return self | Changes(
            shared_writes=dict.fromkeys([*self.replace, *self.append], label)
        )

    def __or__(self, other: Changes) -> Changes:
        """Merge two change sets; ``other`` takes precedence where both change the same table."""
        retained = self.only(set(self.tables) - set(other.tables))
        return Changes(
            retained.replace | other.replace,
            retained.append | other.append,
            retained.revise | other.revise,
            self.marks | other.marks,
            self.partition_by | other.partition_by,
            self.n_rows | other.n_rows,
            self.shared_writes | other.shared_writes,
        )


def _group_tables_by_write(changes: Changes) -> list[list[str]]:
    shared = defaultdict(dict)
    standalone = list(changes.revise)
    for name, df in (changes.replace | changes.append).items():
        label = changes.shared_writes.get(name)
        is_small = changes.n_rows.get(name, 0) <= _MAX_SHARED_ROWS
        if (
            label
            and is_small
            and have_compatible_schemas([*shared[label].values(), df])
        ):
            shared[label][name] = df
        else:
            standalone.append(name)
    return [*map(list, shared.values()), *([name] for name in standalone)]


class Release(StoredTables):
    """A consistent snapshot of all tables, keyed by name."""

    def __init__(
        self,
        warehouse: Warehouse,
        number: int,
        tables: Mapping[str, StoredTable],
        marks: dict[str, Any],
    ) -> None:
        super().__init__(tables)
        self.warehouse = warehouse
        self.number = number
        self.marks = marks

    def changed_since(self, previous: Release) -> list[str]:
        """List the tables that were rewritten or appended to since a previous release."""
        return [name for name in self if self.folders(name) != previous.folders(name)]

    def written_since(self, previous: Release) -> dict[str, int]:
        """Count the rows written to each table since a previous release, omitting zero counts."""
        previous_counts = Counter(
            {name: table.n_written for name, table in previous.tables.items()}
        )
        counts = {
            name: table.n_written - previous_counts[name]
            for name, table in self.tables.items()
        }
        return {name: n_rows for name, n_rows in counts.items() if n_rows > 0}

    def without(self, names: Collection[str]) -> Release:
        tables = {
            name: table for name, table in self.tables.items() if name not in names
        }
        return Release(self.warehouse, self.number, tables, self.marks)

    def filled(self) -> Release:
        """Exclude empty tables, so that a job can skip joining against them."""
        return self.without([name for name in self if not self.n_rows(name)])

    def load_counts(self) -> DataFrame:
        """Return ``n_rows`` per ``table_name``, using the counts recorded at write time."""
        counts = [(name, self.n_rows(name)) for name in self]
        return create_literal_df(
            self.warehouse.spark, counts, schema(table_name=TEXT, n_rows=LONG)
        )


class Warehouse:
    """A single-writer table store on any filesystem that Spark can access."""

    def __init__(
        self,
        spark: SparkSession,
        root: str | None = None,
        bucket_rows: int | None = None,
    ) -> None:
        """Open the warehouse at ``root``, or create a new one in shared scratch space.

        A table with a partition key gets about one bucket per ``bucket_rows`` rows. It is
        repartitioned once its buckets average over twice that, so the cost of processing a bucket
        is independent of table size.
        """
        self.spark = spark
        self.root = str(root or new_scratch_path(spark, "warehouse")).rstrip("/")
        self.bucket_rows = bucket_rows or BUCKET_ROWS
        self._files, self._releases = hadoop_path(spark, f"{self.root}/releases")

    def current(self) -> Release:
        """Return the latest published release, or an empty release for a new warehouse."""
        _, pattern = hadoop_path(
            self.spark, f"{escape_glob_path(self.root)}/releases/*.json"
        )
        manifests = self._files.globStatus(pattern)
        if not manifests:
            return self.release(0)
        # Glob results are sorted by name, and the names are zero-padded release numbers.
        return self.release(
            int(manifests[len(manifests) - 1].getPath().getName().removesuffix(".json"))
        )

    def release(self, number: int) -> Release:
        """Return a published release by number. Release 0 is the empty initial state."""
        if number == 0:
            return Release(self, 0, {}, {})
        stream = self._files.open(self._release_file(number))
        try:
            manifest = json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()
        tables = {
            name: self._table(StructType.fromJson(entry.pop("schema")), **entry)
            for name, entry in manifest["tables"].items()
        }
        return Release(self, number, tables, manifest["marks"])

    def write(self, base: Release, changes: Changes) -> Release:
        """Write changes on top of ``base`` and return a draft visible only to the caller."""

        def write_group(names: Sequence[str]) -> dict[str, StoredTable]:
            appended = append_rows(
                {name: self._addition(base, changes, name) for name in names}
            )
            return {
                name: self._in_shape(name, table) for name, table in appended.items()
            }

        draft = Release(self, base.number + 1, base.tables, base.marks | changes.marks)
        writes = (
            partial(write_group, names) for names in _group_tables_by_write(changes)
        )
        for written in in_parallel(self.spark, writes):
            draft.tables |= written
        for name, n_rows in draft.written_since(base).items():
            log.info("Wrote %d rows to %s", n_rows, name)
        return draft

    def write_side_by_side(
        self, base: Release, jobs: Iterable[Callable[[], Changes]]
    ) -> Release:
        """Run jobs that change disjoint tables in parallel, calling `write` as each one returns."""

        def run_job(job: Callable[[], Changes]) -> tuple[Changes, Release]:
            changes = job()
            return changes, self.write(base, changes)

        draft = self.write(base, Changes())
        for changes, written in in_parallel(
            self.spark, (partial(run_job, job) for job in jobs)
        ):
            draft.tables |= {name: written.tables[name] for name in changes.tables}
            draft.marks |= changes.marks
        return draft

    def publish(self, draft: Release) -> Release:
        """Commit a draft, raising if another run has published since its base release.

        Simultaneous commits are detected only on filesystems such as HDFS, where a rename fails
        if the destination exists. Object stores do not guarantee this.
        """
        tables = {
            name: {"schema": table.schema.jsonValue()}
            | {f: getattr(table, f) for f in _MANIFEST_FIELDS}
            for name, table in draft.tables.items()
        }
        pending_path = self._releases.suffix(f"/{uuid.uuid4().hex}.pending")
        stream = self._files.create(pending_path, False)
        try:
            stream.write(json.dumps({"tables": tables, "marks": draft.marks}).encode())
        finally:
            stream.close()
        manifest_path = self._release_file(draft.number)
        if self._files.exists(manifest_path) or not self._files.rename(
            pending_path, manifest_path
        ):
            raise ConcurrentReleaseError(
                f"Release {draft.number} of {self.root} already exists."
            )
        log.info("Published release %d of %s", draft.number, self.root)
        return draft

    def publish_changes(self, base: Release, changes: Changes) -> Release:
        """Write and publish changes without checking constraints."""
        return self.publish(self.write(base, changes))

    def publish_checked(
        self, base: Release, changes: Changes, constraints: Sequence[Constraint]
    ) -> Release:
        """Write changes, audit the full tables, and publish only if every constraint holds."""
        draft = self.write(base, changes)
        enforce_constraints(draft, constraints)
        return self.publish(draft)

    def replace_tables(self, tables: Tables) -> Release:
        """Fully refresh tables. If any write fails, readers still see all previous versions."""
        return self.publish_changes(self.current(), Changes(replace=dict(tables)))

    def replace_table(self, name: str, df: DataFrame) -> DataFrame:
        """Fully refresh one table and return its published contents."""
        return self.replace_tables({name: df})[name]

    def create_missing(self, schemas: Mapping[str, StructType]) -> Release:
        """Create any missing tables as empty tables, leaving existing ones unchanged."""
        base = self.current()
        missing = {
            name: self._table(schemas[name]) for name in schemas if name not in base
        }
        if not missing:
            return base
        return self.publish(
            Release(self, base.number + 1, base.tables | missing, base.marks)
        )

    def _release_file(self, number: int) -> Any:
        return self._releases.suffix(f"/{number:012d}.json")

    def _table(self, columns: StructType, **manifest_fields: Any) -> StoredTable:
        return StoredTable(self.spark, self.root, columns, **manifest_fields)

    def _n_buckets(self, n_rows: int) -> int:
        return max(1, math.ceil(n_rows / self.bucket_rows))

    def _addition(self, base: Release, changes: Changes, name: str) -> TableAppend:
        """Express any change as the retained part of a table plus the rows to append to it."""
        table, passthrough_df = base.tables.get(name, self._table(StructType())), None
        if name in changes.replace:
            table = self._table(table.schema, n_written=table.n_written)
            df = changes.replace[name]
        elif name in changes.append:
            df = changes.append[name]
        else:
            keys, rewrite, affected = changes.revise[name]
            buckets = table.buckets_of(keys)
            table, existing_df = table.take_out(buckets)
            if affected is not None and 0 < len(
                existing_df.inputFiles()
            ) <= _MAX_FILES * len(buckets):
                existing_df, passthrough_df = split_by_bloom_filter(
                    existing_df, affected
                )
            df = rewrite(existing_df)

        if table.n_buckets == 1:
            table = replace(table, key=changes.partition_by.get(name, table.key))
        if name in changes.replace or not base.n_rows(name):
            n_rows = changes.n_rows.get(name)
            if n_rows is None and table.key:
                n_rows = (input_bytes(df) or 0) // _ROW_BYTES
            n_buckets = self._n_buckets(n_rows) if table.key else 1
            return TableAppend(
                replace(table, schema=df.schema, n_buckets=n_buckets), df
            )
        expected_dtypes = {
            column.name: column.dataType.simpleString() for column in table.schema
        }
        if dict(df.dtypes) != expected_dtypes:
            raise ValueError(f"Cannot append {df.dtypes} to {name}: {expected_dtypes}")
        return TableAppend(table, df, passthrough_df)

    def _in_shape(self, name: str, table: StoredTable) -> StoredTable:
        """Repartition a table whose buckets are oversized, or else compact fragmented buckets."""
        folder_counts = Counter(map(bucket_of_folder, table.folders))
        fragmented_buckets = {
            bucket for bucket, n in folder_counts.items() if n > _MAX_FOLDERS
        }
        needs_repartition = table.n_rows > 2 * table.n_buckets * self.bucket_rows
        if not (table.key and (needs_repartition or fragmented_buckets)):
            return table
        retained, df = table.take_out(
            folder_counts if needs_repartition else fragmented_buckets
        )
        if needs_repartition:
            retained = replace(retained, n_buckets=self._n_buckets(table.n_rows))
        return append_rows(
            {name: TableAppend(retained, coalesce_small_partitions(df))}
        )[name]
