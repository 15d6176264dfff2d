"""Fact tables keyed by source origin, with their subtype and bridge tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from leafledger.frames import quoted, union_by_name
from leafledger.operators.dimensions import (
    Dimension,
    DimensionEntries,
    DimensionRegistry,
    latest_id_by_name,
)
from leafledger.operators.joins import (
    Lookup,
    join_in_blocks,
    null_safe_join,
    measured,
    prefilter_by_keys,
    resolve_foreign_keys,
    split_by_bloom_filter,
)
from leafledger.operators.merge import find_repeated_keys
from leafledger.operators.ordered import (
    Record,
    RunningAggregate,
    prefix_scan,
    sample_split_points,
)
from leafledger.partitions import StoredTable, UnbucketedTable
from leafledger.runtime import fits_broadcast, in_parallel, materialize_with_metrics

ROW_NO = "row_no"

StoredFacts = StoredTable | UnbucketedTable | None


@dataclass(frozen=True)
class Batch:
    """A materialized batch. Every row has a ``row_no``, and fact rows also have an ``id``."""

    rows: DataFrame
    last_row_no: int
    n_known: int = 0
    n_new: int = 0

    @property
    def facts(self) -> DataFrame:
        return self.rows.filter("is_fact")


def number_batch(rows: DataFrame, order: Sequence[str]) -> Batch:
    """Add row numbers to a batch that only feeds dimensions and bridges and needs no fact ids."""
    numbered_df, totals = prefix_scan(
        rows, order, {ROW_NO: RunningAggregate("sum", F.lit(1))}, keep=True
    )
    return Batch(numbered_df.withColumn("is_fact", F.lit(False)), totals[ROW_NO] or 0)


def assign_fact_ids(
    stored: StoredFacts | DataFrame,
    rows: DataFrame,
    origin: Sequence[str],
    order: Sequence[str],
    is_fact: Column | None = None,
    splits: Sequence[Record] | None = None,
    scope: str = "true",
) -> Batch:
    """Assign each fact the id stored for its origin, or the next available id in source order.

    Combines `lookup_existing_ids` and `assign_new_ids`. Rows where ``is_fact`` is false stay in the
    batch but do not consume an id. Id assignment is not safe with concurrent writers. ``splits``
    can supply split points for ``order``, computed from a DataFrame that is cheaper to sample.
    """
    if isinstance(stored, DataFrame):
        stored = UnbucketedTable(stored)
    max_ids, existing_id_dfs = {"true": stored.highest_id if stored else None}, []
    if stored and splits is None and list(origin) == list(order):
        # The shuffle that numbers the rows also co-locates them with their stored ids.
        stored, existing_id_dfs = None, [
            read_stored_origins(stored, rows, origin, scope)
        ]
    if splits is None:
        splits = sample_split_points(
            union_by_name(df.select(*order) for df in (rows, *existing_id_dfs)), order
        )
    rows = rows.withColumn("is_fact", F.lit(True) if is_fact is None else is_fact)
    return assign_new_ids(
        lookup_existing_ids(stored, rows, origin, scope),
        order,
        max_ids,
        splits,
        existing_id_dfs,
    )


def lookup_existing_ids(
    stored: StoredFacts, rows: DataFrame, origin: Sequence[str], scope: str = "true"
) -> DataFrame:
    """Add the highest stored ``id`` for each row's origin, or null if there is no match."""
    if stored is None:
        return rows.withColumn("id", F.expr("bigint(NULL)"))
    candidates_df = read_stored_origins(stored, rows, origin, scope)
    return null_safe_join(
        rows, latest_id_by_name(candidates_df, origin), origin, "left"
    )


def read_stored_origins(
    stored: StoredTable | UnbucketedTable,
    rows: DataFrame,
    origin: Sequence[str],
    scope: str = "true",
) -> DataFrame:
    """Return the origin and ``id`` of the stored facts that may match rows in the batch.

    Only the buckets the batch touches are read. Before any shuffle, their rows are filtered by
    ``scope`` and to the source files in the batch, identified by the first ``origin`` column.
    """
    batch_size = F.expr("coalesce(sum(count), 0) AS size")
    files_df, metrics = materialize_with_metrics(
        rows.groupBy(origin[0]).count(), "origins", batch_size
    )
    pruned_df = prefilter_by_keys(
        stored.near(rows).filter(scope), files_df.drop("count")
    ).select(*origin, "id")
    return (
        split_by_bloom_filter(pruned_df, rows.select(*origin)).candidates
        if is_small_batch(metrics["size"], stored)
        else pruned_df
    )


def is_small_batch(n_rows: int, stored: StoredFacts) -> bool:
    """Return whether ``n_rows`` is known to be less than half the stored table's row count."""
    return isinstance(stored, StoredTable) and 2 * n_rows < stored.n_rows


def assign_new_ids(
    rows: DataFrame,
    order: Sequence[str],
    max_ids: Mapping[str, int | None],
    splits: Sequence[Record],
    existing_id_dfs: Sequence[DataFrame] = (),
) -> Batch:
    """Assign ids in ``order`` to the ``is_fact`` rows that have none, in a single shuffle.

    ``max_ids`` has one entry per id sequence, mapping the SQL condition that selects its rows to
    the highest id assigned so far. A row first reuses the highest ``id`` in ``existing_id_dfs``
    with the same ``order`` values. Those ids share the shuffle, so ``splits`` should cover them.
    """

    def merge_existing_ids(
        combined_df: DataFrame, order_key_window: WindowSpec
    ) -> DataFrame:
        if existing_id_dfs:
            combined_df = combined_df.withColumn(
                "id", F.max("id").over(order_key_window)
            )
            combined_df = combined_df.filter("_is_stored IS NULL").drop("_is_stored")
        return combined_df.withColumn("is_known", F.isnotnull("id"))

    rows = union_by_name(
        [rows, *(df.withColumn("_is_stored", F.lit(True)) for df in existing_id_dfs)]
    )
    sequences = {f"_new_{n}": condition for n, condition in enumerate(max_ids)}
    counter_conditions = {"_known": "is_known"} | {
        n: f"NOT is_known AND ({c})" for n, c in sequences.items()
    }
    counters = {
        n: RunningAggregate("sum", F.expr(f"int(is_fact AND {c})"))
        for n, c in counter_conditions.items()
    }
    counters[ROW_NO] = RunningAggregate("sum", F.lit(1))
    numbered_df, totals = prefix_scan(
        rows, order, counters, splits=splits, keep=True, merge=merge_existing_ids
    )

    next_id_cases = (
        f"WHEN {c} THEN {name} + {max_ids[c] or 0}" for name, c in sequences.items()
    )
    fact_id = F.expr(
        f"if(is_fact, coalesce(id, CASE {' '.join(next_id_cases)} END), NULL)"
    )
    return Batch(
        numbered_df.withColumn("id", fact_id).drop(*counter_conditions),
        last_row_no=totals[ROW_NO] or 0,
        n_known=totals["_known"] or 0,
        n_new=sum(totals[name] or 0 for name in sequences),
    )


def fact_table(
    facts_df: DataFrame, schema: StructType, registry: DimensionRegistry
) -> DataFrame:
    """Project facts to ``schema``, resolving only the dimension ids that it contains.

    Missing columns are filled with null. The registry must contain every entry the facts reference.
    For dimensions too large to broadcast, facts that have a ``row_no`` are joined on their keys
    alone, which keeps adjacent rows co-located.
    """
    referenced_dims = [
        dimension for dimension in registry if dimension.id_column in schema.names
    ]
    sizing_tasks = (
        partial(measured, registry[dimension].by_key.table)
        for dimension in referenced_dims
    )
    lookup_dfs = dict(
        zip(
            referenced_dims,
            in_parallel(facts_df.sparkSession, sizing_tasks),
            strict=True,
        )
    )
    large_dims = [
        dim
        for dim in referenced_dims
        if ROW_NO in facts_df.columns and not fits_broadcast(lookup_dfs[dim])
    ]
    direct_lookups = [
        Lookup(lookup_dfs[dim], dim.key, stored=True)
        for dim in referenced_dims
        if dim not in large_dims
    ]
    resolved_df = resolve_foreign_keys(facts_df, direct_lookups, ["id"])
    foreign_key_dfs = [
        _resolve_dimension_ids(facts_df, dimension, lookup_dfs[dimension])
        for dimension in large_dims
    ]
    resolved_df = join_in_blocks(resolved_df, foreign_key_dfs, [ROW_NO], "left")
    return resolved_df.selectExpr(
        *(
            (
                quoted(field.name)
                if field.name in resolved_df.columns
                else f"CAST(NULL AS {field.dataType.simpleString()}) AS {quoted(field.name)}"
            )
            for field in schema
        )
    )


def _resolve_dimension_ids(
    facts_df: DataFrame, dimension: Dimension, lookup_df: DataFrame
) -> DataFrame:
    """Return the ``row_no`` and dimension id of each fact that references the dimension.

    Every referenced key exists in ``lookup_df``. So if a check finds no hash collisions among its
    keys, joining on the hash is equivalent to joining on the key and far faster to shuffle and sort.
    """
    fact_keys_df = facts_df.filter(dimension.is_named).select(ROW_NO, *dimension.key)
    key = dimension.key
    key_hash = _key_hash(key).alias("_code")
    hashed_df = lookup_df.select(dimension.id_column, key_hash)
    if find_repeated_keys(hashed_df, ["_code"]).isEmpty():
        fact_keys_df = fact_keys_df.select(ROW_NO, key_hash)
        lookup_df = hashed_df
        key = ["_code"]
    resolved_df = resolve_foreign_keys(
        fact_keys_df, [Lookup(lookup_df, key, stored=True)], [ROW_NO]
    )
    return resolved_df.select(ROW_NO, dimension.id_column)


def _key_hash(key: Sequence[str]) -> Column:
    # Cast to string for a type-independent hash. xxhash64 skips nulls, so hash null flags too.
    string_columns = [F.col(quoted(name)).cast("string") for name in key]
    return F.xxhash64(*string_columns, *map(F.isnull, string_columns))


def split_supertype(
    facts_df: DataFrame,
    schemas: Mapping[str, StructType],
    registry: DimensionRegistry,
    filters_by_table: Mapping[str, Column] | None = None,
) -> dict[str, DataFrame]:
    """Split facts into a base table and subtype tables that share the fact id.

    ``filters_by_table`` selects the facts for each table. By default every table gets all facts.
    """
    return {
        name: fact_table(
            facts_df.filter(filters_by_table[name]) if filters_by_table else facts_df,
            schema,
            registry,
        )
        for name, schema in schemas.items()
    }


def build_bridge(
    facts_df: DataFrame,
    array_column: str,
    entries: DimensionEntries,
    fact_id_column: str,
) -> DataFrame:
    """Build a bridge table pairing each fact id with the id of each distinct array element."""
    (key_column,) = entries.dimension.key
    exploded_df = facts_df.selectExpr(
        f"id AS {quoted(fact_id_column)}",
        f"explode(array_distinct({quoted(array_column)})) AS {quoted(key_column)}",
    )
    return (
        resolve_foreign_keys(exploded_df, [entries.by_key], [fact_id_column])
        .drop(key_column)
        .dropna()
    )
