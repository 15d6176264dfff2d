"""Parquet tables partitioned by a hash bucket of a key, so that jobs can prune partitions.

Each write creates a new folder containing standard ``_table=name/_bucket=n`` partition folders. A
table is a list of those partitions. Columns prefixed with ``_`` are internal to loads and are
hidden from readers.
"""

from __future__ import annotations

import uuid
from collections.abc import Collection, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import cached_property, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from leafledger.frames import Tables, create_literal_df, quoted
from leafledger.runtime import (
    MAX_TASKS,
    hadoop_path,
    escape_glob_path,
    write_with_metrics,
)

_TABLE = "_table"
_BUCKET = "_bucket"


@dataclass(frozen=True)
class StoredTable:
    """A table's partition folders and the statistics collected while writing them.

    Attributes:
        key: The SQL expression that is hashed to assign a row to one of ``n_buckets``.
        n_written: Cumulative number of rows written, including those in rewritten buckets.
        id_ranges: The minimum and maximum value ever written to ``id`` and each ``id_`` column.
    """

    spark: SparkSession
    root: str
    schema: StructType
    key: str | None = None
    n_buckets: int = 1
    folders: Sequence[str] = ()
    n_rows: int = 0
    n_written: int = 0
    id_ranges: Mapping[str, Sequence[int]] = field(default_factory=dict)

    @cached_property
    def rows(self) -> DataFrame:
        return self.read(self.folders)

    @property
    def highest_id(self) -> int | None:
        return self.id_ranges.get("id", [None])[-1]

    @property
    def bucket_of_row(self) -> str:
        if self.n_buckets == 1:
            return "0L"
        # Cast the key to string so that its hash does not depend on its data type in a batch.
        return f"pmod(xxhash64(string({self.key})), {self.n_buckets})"

    def read(self, folders: Collection[str]) -> DataFrame:
        if not folders:
            return create_literal_df(self.spark, [], self.schema)
        paths = (escape_glob_path(f"{self.root}/{folder}") for folder in folders)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def shown(self, df: DataFrame) -> DataFrame:
        """Drop this table's internal columns from ``df``."""
        internal_columns = [
            column for column in self.schema.names if column.startswith("_")
        ]
        return df.drop(*internal_columns) if internal_columns else df

    def buckets_of(self, keys: DataFrame) -> set[int]:
        """Return the buckets that ``keys`` hash to. Only the key columns are required."""
        return {
            bucket
            for (bucket,) in keys.selectExpr(self.bucket_of_row).distinct().collect()
        }

    def folders_in(self, buckets: Collection[int]) -> list[str]:
        return [
            folder for folder in self.folders if bucket_of_folder(folder) in buckets
        ]

    def near(self, keys: DataFrame) -> DataFrame:
        """Read only the buckets that ``keys`` hash to, without listing any other partition."""
        if self.n_buckets == 1:
            return self.rows
        return self.read(self.folders_in(self.buckets_of(keys)))

    def take_out(self, buckets: Collection[int]) -> tuple[StoredTable, DataFrame]:
        """Return the table with the given buckets removed, and the rows of those buckets."""
        removed = set(self.folders_in(buckets))
        remaining = [folder for folder in self.folders if folder not in removed]
        df = self.read(removed)
        n_remaining = (
            0 if not remaining else self.n_rows - (df.count() if removed else 0)
        )
        return replace(self, folders=remaining, n_rows=n_remaining), df


class UnbucketedTable(NamedTuple):
    """Adapter for using any DataFrame as a `StoredTable`. Every lookup requires a full scan."""

    rows: DataFrame

    @property
    def schema(self) -> StructType:
        return self.rows.schema

    @property
    def highest_id(self) -> int | None:
        return self.rows.agg(F.max("id")).first()[0]

    def near(self, keys: DataFrame) -> DataFrame:
        return self.rows


class StoredTables(Mapping[str, DataFrame]):
    """A mapping of table names to DataFrames, with internal columns hidden."""

    def __init__(self, tables: Mapping[str, StoredTable]) -> None:
        self.tables = dict(tables)

    def __getitem__(self, name: str) -> DataFrame:
        return self.tables[name].shown(self.tables[name].rows)

    def __contains__(self, name: object) -> bool:
        return name in self.tables

    def __iter__(self) -> Iterator[str]:
        return iter(self.tables)

    def __len__(self) -> int:
        return len(self.tables)

    def n_rows(self, name: str) -> int:
        return self.tables[name].n_rows if name in self.tables else 0

    def folders(self, name: str) -> set[str]:
        return set(self.tables[name].folders if name in self.tables else ())


def get_stored_table(tables: Tables, name: str) -> StoredTable | UnbucketedTable | None:
    """Return the named table, with bucket metadata if available, or None if it does not exist."""
    if name not in tables:
        return None
    return (
        tables.tables[name]
        if isinstance(tables, StoredTables)
        else UnbucketedTable(tables[name])
    )


def bucket_of_folder(folder: str) -> int:
    return int(folder.rpartition("=")[2])


class TableAppend(NamedTuple):
    """Rows to append to a table, plus any already bucketed rows ``copied`` from its partitions."""

    table: StoredTable
    rows: DataFrame
    copied: DataFrame | None = None


def have_compatible_schemas(dfs: Iterable[DataFrame]) -> bool:
    """Return whether each column name has a single data type across the DataFrames."""
    columns = {column for df in dfs for column in df.dtypes}
    return len(columns) == len({name.lower() for name, _ in columns})


def append_rows(appends: Mapping[str, TableAppend]) -> dict[str, StoredTable]:
    """Append rows to one or more tables in a single partitioned write.

    Tables written together share a file schema; the other tables' columns are null and never read.
    """
    (name, first), *others = appends.items()
    spark = first.table.spark
    root = first.table.root
    folder = f"data/{uuid.uuid4().hex}"
    if others:
        df = _stack_with_buckets(appends)
        partition_columns = [_TABLE, _BUCKET]
        target = folder
    elif first.table.n_buckets > 1:
        # The writer sorts by partition columns, which is much faster for a single numeric column.
        df = _stack_with_buckets(appends).drop(_TABLE)
        partition_columns = [_BUCKET]
        target = f"{folder}/{_TABLE}={name}"
    else:
        df = first.rows
        partition_columns = []
        target = f"{folder}/{_TABLE}={name}/{_BUCKET}=0"
        df = df if first.copied is None else df.unionByName(first.copied)

    def build_metrics_sql(name: str, new_df: DataFrame) -> str:
        table_filter = f"{_TABLE} = '{name}'" if others else "true"
        values = (
            f"if({table_filter}, {quoted(column)}, NULL)"
            for column in _id_columns(new_df)
        )
        ranges = "".join(f", array(min({value}), max({value}))" for value in values)
        return f"struct(count_if({table_filter}){ranges})"

    metrics = ", ".join(
        build_metrics_sql(name, append.rows) for name, append in appends.items()
    )
    metrics = write_with_metrics(
        df,
        f"{root}/{target}",
        F.expr(f"struct({metrics}) AS seen"),
        by=partition_columns,
    )
    written_folders = (
        _list_subfolders(spark, root, folder) if partition_columns else [target]
    )

    tables = {}
    for (name, (table, new_df, _)), (n_rows, *ranges) in zip(
        appends.items(), metrics["seen"]
    ):
        table_folders = [
            path for path in written_folders if n_rows and f"/{_TABLE}={name}/" in path
        ]
        ranges = {
            column: [
                min(bounds := [*new_range, *table.id_ranges.get(column, ())]),
                max(bounds),
            ]
            for column, new_range in zip(_id_columns(new_df), ranges, strict=True)
            if new_range[0] is not None
        }
        tables[name] = replace(
            table,
            folders=[*table.folders, *table_folders],
            n_rows=table.n_rows + n_rows,
            n_written=table.n_written + n_rows,
            id_ranges={**table.id_ranges, **ranges},
        )
    return tables


def _id_columns(df: DataFrame) -> list[str]:
    return [
        name
        for name, dtype in df.dtypes
        if dtype == "bigint" and name.partition("_")[0] == "id"
    ]


def _stack_with_buckets(appends: Mapping[str, TableAppend]) -> DataFrame:
    """Union the appends with table and bucket columns, clustering each bucket into few tasks."""
    columns = dict(
        column for append in appends.values() for column in append.rows.dtypes
    )
    null_exprs = {
        name: f"CAST(NULL AS {dtype}) AS {quoted(name)}"
        for name, dtype in columns.items()
    }

    def add_partition_columns(
        name: str, table: StoredTable, df: DataFrame
    ) -> DataFrame:
        present = set(df.columns)
        data_exprs = (
            quoted(c) if c in present else null_expr
            for c, null_expr in null_exprs.items()
        )
        partition_exprs = f"'{name}' AS {_TABLE}", f"{table.bucket_of_row} AS {_BUCKET}"
        return df.selectExpr(*partition_exprs, *data_exprs)

    def prepare_append(
        name: str, table: StoredTable, df: DataFrame, copied: DataFrame | None
    ) -> DataFrame:
        df = add_partition_columns(name, table, df)
        # Unlike a repartition, a rebalance splits a bucket with a hot key across several tasks.
        n_tasks = min(table.n_buckets, MAX_TASKS)
        df = df.hint("rebalance", n_tasks, _BUCKET) if n_tasks > 1 else df
        return (
            df
            if copied is None
            else df.union(add_partition_columns(name, table, copied))
        )

    return reduce(
        DataFrame.union,
        (prepare_append(name, *append) for name, append in appends.items()),
    )


def _list_subfolders(spark: SparkSession, root: str, folder: str) -> list[str]:
    fs, pattern = hadoop_path(
        spark, f"{escape_glob_path(root)}/{folder}/{_TABLE}=*/{_BUCKET}=*"
    )
    paths = (status.getPath().toString() for status in fs.globStatus(pattern))
    return [path[path.rindex(folder) :] for path in paths]
