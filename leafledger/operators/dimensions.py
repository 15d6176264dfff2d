"""Dimension tables with dense, stable surrogate ids assigned in source order.

Each stored entry holds its full natural key, including parent names, and is bucketed by name.
A batch can therefore look up its entries, and a parent's children, without a full table scan.
"""

from __future__ import annotations

from collections.abc import Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property, partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leafledger.frames import Tables, aggregate_sorted, quoted, union_by_name
from leafledger.operators.joins import (
    Lookup,
    filter_by_values,
    null_safe_join,
    measured,
    resolve_foreign_keys,
)
from leafledger.operators.ordered import (
    Record,
    RunningAggregate,
    prefix_scan,
    sample_split_points,
)
from leafledger.partitions import StoredTable, StoredTables
from leafledger.runtime import (
    coalesce_small_partitions,
    in_parallel,
    materialize,
    materialize_with_metrics,
)

FIRST_SEEN = "first_seen"
_DIMENSION = "_dimension"
_PARENT_ID_CHANGED = "ids.before <> ids.after"


@dataclass(frozen=True, eq=False)
class Dimension:
    """Defines how batch rows map to the entries of a dimension table.

    ``columns`` maps the table's own key columns to batch columns. The natural key also includes
    each parent's *name* rather than its id, so all levels of a hierarchy resolve in a single pass.
    A row references an entry if any batch column in ``named_by`` (by default the dimension's own
    columns) is non-null.
    """

    table: str
    columns: Mapping[str, str]
    parents: Sequence[Dimension] = ()
    named_by: Sequence[str] = ()

    @property
    def id_column(self) -> str:
        """The foreign key column that other tables use to reference this dimension."""
        return f"id_{self.table}"

    @property
    def name_columns(self) -> list[str]:
        return list(self.columns.values())

    @property
    def key(self) -> list[str]:
        return [
            name
            for dimension in (*self.parents, self)
            for name in dimension.name_columns
        ]

    @property
    def is_named(self) -> str:
        not_null_conditions = (
            f"{quoted(name)} IS NOT NULL" for name in self.named_by or self.name_columns
        )
        return f"({' OR '.join(not_null_conditions)})"

    @property
    def stored_names(self) -> dict[str, str]:
        """The stored name of each key column. Parent columns are hidden with a ``_`` prefix."""
        parent_columns = {
            name: f"_{name}" for parent in self.parents for name in parent.name_columns
        }
        return parent_columns | {source: name for name, source in self.columns.items()}

    @property
    def filed_under(self) -> Sequence[str]:
        """The bucketing columns. The first non-null one determines an entry's bucket."""
        return self.named_by or self.name_columns

    @property
    def partition_key(self) -> str:
        bucket_exprs = (
            f"string({quoted(self.stored_names[name])})" for name in self.filed_under
        )
        return f"coalesce({', '.join(bucket_exprs)})"


@dataclass(frozen=True)
class DimensionEntries:
    """The stored and new entries of a dimension after processing a batch.

    Both DataFrames contain ``id`` and the natural key. New entries also have ``first_seen``, the
    position of their first occurrence in batch order. When read from a warehouse, ``stored`` has
    only the entries the batch references; when read from plain DataFrames it has all of them.
    """

    dimension: Dimension
    stored: DataFrame | None
    new: DataFrame
    n_new: int

    @cached_property
    def all(self) -> DataFrame:
        """The union of stored and new entries, with an ``is_new`` flag."""
        new_df = self.new.withColumn("is_new", F.lit(True))
        if self.stored is None:
            return new_df
        return union_by_name([self.stored.withColumn("is_new", F.lit(False)), new_df])

    @cached_property
    def by_key(self) -> Lookup:
        """Lookup from natural key to id. Duplicate stored keys resolve to the highest id."""
        dimension = self.dimension
        if self.stored is None:
            ids_df = self.new.select("id", *dimension.key)
        else:
            ids_df = latest_id_by_name(
                self.all.filter(dimension.is_named), dimension.key
            )
        return Lookup(
            ids_df.withColumnRenamed("id", dimension.id_column), dimension.key
        )

    @cached_property
    def by_name(self) -> Lookup:
        """Lookup from unqualified name, which may exist under several parents, to highest id."""
        dimension = self.dimension
        if not dimension.parents:
            return self.by_key
        entries_df = self.all.filter(dimension.is_named)
        name_columns = dimension.name_columns
        return Lookup(
            latest_id_by_name(entries_df, name_columns, dimension.id_column),
            name_columns,
        )


DimensionRegistry = Mapping[Dimension, DimensionEntries]


def latest_id_by_name(
    entries_df: DataFrame, name_columns: Sequence[str], id_column: str = "id"
) -> DataFrame:
    """Return the highest ``id`` for each name, so that joins on the name do not fan out."""
    return entries_df.groupBy(*name_columns).agg(
        F.expr(f"max(id) AS {quoted(id_column)}")
    )


def first_seen_distinct(
    df: DataFrame, key: Sequence[str], order: Sequence[str], weight: str = "1"
) -> DataFrame:
    """Return each distinct key with the ``order`` columns of its first row and an ``n_rows`` count.

    ``weight`` is a SQL expression for the number of rows that each input row represents.
    """
    first_position = F.expr(f"min(struct({quoted(*order)})) AS _first")
    aggregated_df = aggregate_sorted(
        df, key, first_position, F.expr(f"sum({weight}) AS n_rows")
    )
    return aggregated_df.select(*key, "_first.*", "n_rows")


def get_or_create_dimensions(
    stored: Tables,
    rows: DataFrame,
    dimensions: Sequence[Dimension],
    order: Sequence[str],
    splits: Sequence[Record] | None = None,
    sums: Sequence[str] = (),
) -> dict[Dimension, DimensionEntries]:
    """Get or create the entries of several dimensions in a single pass over a batch.

    Stored entries keep their ids. New keys get consecutive ids in order of first appearance,
    starting after the highest stored id, or at 1. Key matching is exact and null-safe. A table
    missing from ``stored`` is treated as empty. ``splits`` can supply precomputed split points for
    ``order``. New entries also include the per-key total of each column in ``sums``.
    """
    if splits is None:
        splits = sample_split_points(rows, order)
    first_seen_splits = [
        {FIRST_SEEN: split if len(order) > 1 else split[order[0]]} for split in splits
    ]
    batch_keys_df = _stack_distinct_keys(rows, dimensions, order, sums)
    return _extend_dimensions(
        stored, batch_keys_df, dimensions, first_seen_splits, sums
    )


def _extend_dimensions(
    stored: Tables,
    batch_keys_df: DataFrame,
    dimensions: Sequence[Dimension],
    splits: Sequence[Record],
    sums: Sequence[str] = (),
) -> dict[Dimension, DimensionEntries]:
    """Assign surrogate ids to the stacked, distinct batch keys that are not stored yet."""
    stored_dims = {i: dim for i, dim in enumerate(dimensions) if dim.table in stored}
    existing_df = None
    max_ids = {}
    new_keys_df = batch_keys_df
    if stored_dims:
        key = [_DIMENSION, *_all_key_columns(dimensions)]
        if isinstance(stored, StoredTables):
            batch_keys_df = materialize(batch_keys_df, "named-keys")
            existing_df = _read_matching_entries(
                stored, stored_dims, batch_keys_df.select(*key), _parents(dimensions)
            )
            max_ids = {
                dim.table: stored.tables[dim.table].highest_id
                for dim in stored_dims.values()
            }
        else:
            existing_df, max_ids = _stack_stored_entries(
                stored, stored_dims, batch_keys_df.select(*key)
            )
        new_keys_df = null_safe_join(
            batch_keys_df, existing_df.drop("id").distinct(), key, "anti"
        )

    counters = {
        f"_number_{i}": RunningAggregate("sum", F.expr(f"int({_DIMENSION} = {i})"))
        for i in range(len(dimensions))
    }
    numbered_df, new_counts = prefix_scan(
        new_keys_df, [FIRST_SEEN], counters, splits=splits, keep=True
    )

    registry = {}
    for i, dimension in enumerate(dimensions):
        dim_filter = f"{_DIMENSION} = {i}"
        key_columns = [quoted(name) for name in dimension.key]
        max_id = max_ids.get(dimension.table)
        new_id_expr = f"_number_{i} + {max_id or 0} AS id"
        registry[dimension] = DimensionEntries(
            dimension,
            stored=(
                None
                if max_id is None
                else existing_df.filter(dim_filter).selectExpr("id", *key_columns)
            ),
            new=numbered_df.filter(dim_filter).selectExpr(
                new_id_expr, *key_columns, FIRST_SEEN, *sums
            ),
            n_new=new_counts[f"_number_{i}"] or 0,
        )
    return registry


def _all_key_columns(dimensions: Iterable[Dimension]) -> list[str]:
    return list(
        dict.fromkeys(name for dimension in dimensions for name in dimension.key)
    )


def _parents(dimensions: Iterable[Dimension]) -> list[Dimension]:
    return list(
        dict.fromkeys(
            parent for dimension in dimensions for parent in dimension.parents
        )
    )


def get_or_create_from_arrays(
    stored: Tables, rows: DataFrame, array_column: str, dimension: Dimension
) -> DimensionEntries:
    """Extend a single-column dimension with array elements, assigning ids in code-point order."""
    return get_or_create_from_lists(stored, rows, {dimension: array_column})[dimension]


def get_or_create_from_lists(
    stored: Tables, rows: DataFrame, lists: Mapping[Dimension, str]
) -> dict[Dimension, DimensionEntries]:
    """Apply `get_or_create_from_arrays` to several dimensions and their array columns at once."""
    if not lists:
        return {}
    exploded_df = union_by_name(
        rows.selectExpr(
            f"{i} AS {_DIMENSION}", f"explode({quoted(column)}) AS {FIRST_SEEN}"
        )
        for i, column in enumerate(lists.values())
    )
    key_exprs = (
        f"if({_DIMENSION} = {i}, {FIRST_SEEN}, NULL) AS {quoted(*dimension.key)}"
        for i, dimension in enumerate(lists)
    )
    batch_keys_df = exploded_df.dropna().distinct().selectExpr("*", *key_exprs)
    return _extend_dimensions(
        stored,
        batch_keys_df,
        list(lists),
        sample_split_points(exploded_df, [FIRST_SEEN]),
    )


def _stack_distinct_keys(
    rows: DataFrame,
    dimensions: Sequence[Dimension],
    order: Sequence[str],
    sums: Sequence[str],
) -> DataFrame:
    """Stack the distinct keys of all dimensions, with nulls in other dimensions' key columns."""
    key = _all_key_columns(dimensions)
    # A single numeric position, unlike a struct, lets Spark use hash instead of sort aggregation.
    position_expr = quoted(*order) if len(order) == 1 else f"struct({quoted(*order)})"
    grouping_ids = [
        int("".join("0" if n in dim.key else "1" for n in key), 2) for dim in dimensions
    ]
    index_cases = " ".join(
        f"WHEN {grouping_id} THEN {i}" for i, grouping_id in enumerate(grouping_ids)
    )
    not_null_cases = " ".join(
        f"WHEN {i} THEN {dim.is_named}" for i, dim in enumerate(dimensions)
    )
    return (
        rows.withColumn("_place", F.expr(position_expr))
        .groupingSets([dimension.key for dimension in dimensions], *key)
        .agg(
            F.expr(f"CASE grouping_id() {index_cases} END AS {_DIMENSION}"),
            F.expr(f"min(_place) AS {FIRST_SEEN}"),
            *(F.sum(name).alias(name) for name in sums),
        )
        .filter(f"CASE {_DIMENSION} {not_null_cases} END")
    )


def _read_matching_entries(
    stored: StoredTables,
    stored_dims: Mapping[int, Dimension],
    batch_keys_df: DataFrame,
    parents: Collection[Dimension],
) -> DataFrame:
    """Read the batch's buckets and materialize the entries whose key hash matches a batch key.

    Parents are matched on their unqualified name, since the highest id for that name is also
    needed. Hash collisions are harmless because full keys are compared afterwards.
    """

    def read_candidates(i: int, dimension: Dimension) -> DataFrame:
        dim_keys_df = batch_keys_df.filter(f"{_DIMENSION} = {i}").select(*dimension.key)
        pruned_df = stored.tables[dimension.table].near(
            dim_keys_df.withColumnsRenamed(dimension.stored_names)
        )
        return _select_stored_keys(pruned_df, dimension).withColumn(
            _DIMENSION, F.lit(i)
        )

    def get_hash_columns(dimension: Dimension) -> str:
        columns = dimension.name_columns if dimension in parents else dimension.key
        return quoted(_DIMENSION, *columns)

    candidate_dfs = in_parallel(
        batch_keys_df.sparkSession,
        (partial(read_candidates, *item) for item in stored_dims.items()),
    )
    hash_cases = " ".join(
        f"WHEN {i} THEN xxhash64({get_hash_columns(dim)})"
        for i, dim in stored_dims.items()
    )
    key_hash = F.expr(f"CASE {_DIMENSION} {hash_cases} END AS _key_hash")
    entries_df = union_by_name([batch_keys_df.limit(0), *candidate_dfs])
    # Align the column types first: equal keys only have equal hashes if their types match.
    batch_hashes_df = (
        entries_df.drop("id").limit(0).unionByName(batch_keys_df).select(key_hash)
    )
    matched_df = entries_df.select("*", key_hash).join(
        batch_hashes_df, "_key_hash", "semi"
    )
    return materialize(matched_df.drop("_key_hash"), "stored-keys")


def _select_stored_keys(
    rows: DataFrame, dimension: Dimension, *extra_columns: str
) -> DataFrame:
    key_exprs = (
        f"{quoted(column)} AS {quoted(name)}"
        for name, column in dimension.stored_names.items()
    )
    return rows.selectExpr("id", *key_exprs, *extra_columns)


def _stack_stored_entries(
    stored: Tables, stored_dims: Mapping[int, Dimension], template_df: DataFrame
) -> tuple[DataFrame, Record]:
    """Union plain dimension DataFrames with ``template_df``'s schema and get each one's max id."""
    key_dfs = [
        get_natural_keys(stored, dim).withColumn(_DIMENSION, F.lit(i))
        for i, dim in stored_dims.items()
    ]
    max_id_metrics = [
        F.expr(f"max(if({_DIMENSION} = {i}, id, NULL)) AS {quoted(dim.table)}")
        for i, dim in stored_dims.items()
    ]
    return materialize_with_metrics(
        union_by_name([*key_dfs, template_df.limit(0)]), "stored-keys", *max_id_metrics
    )


def get_natural_keys(stored: Tables, dimension: Dimension) -> DataFrame:
    """Return the ``id`` and natural key of every stored entry."""
    if isinstance(stored, StoredTables):
        table = stored.tables[dimension.table]
        if set(dimension.stored_names.values()) <= set(table.schema.names):
            return _select_stored_keys(table.rows, dimension)
    return with_parent_names(stored, dimension).select("id", *dimension.key)


def with_parent_names(stored: Tables, dimension: Dimension) -> DataFrame:
    """Join parent names to rebuild natural keys. Null or dangling foreign keys give null names."""
    entries_df = stored[dimension.table].withColumnsRenamed(dict(dimension.columns))
    lookups = []
    for parent in dimension.parents:
        if parent.table in stored:
            parent_df = stored[parent.table].select("id", *parent.columns)
            parent_df = parent_df.toDF(parent.id_column, *parent.name_columns)
            lookups.append(Lookup(parent_df, [parent.id_column]))
        else:
            entries_df = entries_df.withColumns(
                dict.fromkeys(parent.name_columns, F.lit(None))
            )
    return resolve_foreign_keys(entries_df, lookups, ["id"])


def resolve_hierarchy(registry: DimensionRegistry, dimension: Dimension) -> DataFrame:
    """Add parent foreign keys to stored and new entries, using the highest id per parent name."""
    parent_lookups = [registry[parent].by_name for parent in dimension.parents]
    return resolve_foreign_keys(registry[dimension].all, parent_lookups, ["id"])


def to_dimension_table(entries_df: DataFrame, dimension: Dimension) -> DataFrame:
    """Project resolved entries to the stored schema: ids, own columns and hidden parent names."""
    name_pairs = sorted(
        dimension.stored_names.items(), key=lambda pair: pair[1].startswith("_")
    )
    columns = (f"{quoted(source)} AS {quoted(name)}" for source, name in name_pairs)
    return entries_df.selectExpr(
        "id", *(quoted(p.id_column) for p in dimension.parents), *columns
    )


class DimensionDelta(NamedTuple):
    """The rows to insert into a dimension, and any stored rows with updated foreign keys."""

    new: DataFrame
    relinked: DataFrame | None


def compute_dimension_deltas(
    stored: StoredTables, registry: DimensionRegistry
) -> dict[Dimension, DimensionDelta]:
    """Compute the inserts and updates for each dimension that a batch changes.

    New entries are inserted. When a parent name gets a higher id, its stored children are updated
    to reference it. They are looked up by that name, so children of other parents are untouched.
    """
    parents = _parents(registry)
    parent_ids_df, changed_tables = (
        _resolve_parent_ids(registry, parents) if parents else (None, [])
    )

    def set_parent_ids(
        entries_df: DataFrame, dimension: Dimension, target_parents: Sequence[Dimension]
    ) -> DataFrame:
        join_keys = {
            f"_name_{n}": F.expr(_qualified_name_expr(parent))
            for n, parent in enumerate(target_parents)
        }
        lookups = [
            Lookup(parent_ids_df.toDF(name, f"{name}_ids"), [name])
            for name in join_keys
        ]
        if lookups:
            entries_df = resolve_foreign_keys(
                entries_df.withColumns(join_keys), lookups, ["id"]
            )
        for name, parent in zip(join_keys, target_parents, strict=True):
            current_id = (
                parent.id_column if parent.id_column in entries_df.columns else "NULL"
            )
            parent_id = F.expr(f"coalesce({name}_ids.after, {current_id})")
            entries_df = entries_df.withColumn(parent.id_column, parent_id)
        return to_dimension_table(entries_df, dimension)

    def relink_children(dimension: Dimension) -> DataFrame | None:
        changed_parents = [
            parent for parent in dimension.parents if parent.table in changed_tables
        ]
        if not changed_parents or dimension.table not in stored:
            return None
        children_df = union_by_name(
            _read_children_to_relink(
                stored.tables[dimension.table], dimension, p, parent_ids_df
            )
            for p in changed_parents
        )
        children_df = (
            children_df.distinct() if len(changed_parents) > 1 else children_df
        )
        return materialize(
            set_parent_ids(children_df, dimension, changed_parents), "relinked"
        )

    updates = {dimension: relink_children(dimension) for dimension in registry}
    return {
        dimension: DimensionDelta(
            set_parent_ids(entries.new, dimension, dimension.parents),
            updates[dimension],
        )
        for dimension, entries in registry.items()
        if entries.n_new or updates[dimension] is not None
    }


def _qualified_name_expr(dimension: Dimension) -> str:
    return f"'{dimension.table} ' || {quoted(*dimension.name_columns)}"


def _resolve_parent_ids(
    registry: DimensionRegistry, parents: Sequence[Dimension]
) -> tuple[DataFrame, list[str]]:
    """Return each name's highest ``ids`` before and after a batch, and the tables with changes.

    All parents share one DataFrame so that a single broadcast can serve every hierarchy level.
    """
    name_dfs = (
        registry[parent].all.selectExpr(
            "id", "is_new", f"{_qualified_name_expr(parent)} AS name"
        )
        for parent in parents
    )
    max_ids = F.expr(
        "struct(max(if(is_new, NULL, id)) AS before, max(id) AS after) AS ids"
    )
    parent_ids_df = (
        coalesce_small_partitions(union_by_name(name_dfs))
        .filter("name IS NOT NULL")
        .groupBy("name")
        .agg(max_ids)
    )
    if all(registry[parent].stored is None for parent in parents):
        return measured(parent_ids_df), []
    changed_tables = F.expr(
        f"collect_set(if({_PARENT_ID_CHANGED}, substring_index(name, ' ', 1), NULL)) AS tables"
    )
    parent_ids_df, metrics = materialize_with_metrics(
        parent_ids_df, "parent-ids", changed_tables
    )
    return parent_ids_df, metrics["tables"]


def _read_children_to_relink(
    table: StoredTable,
    dimension: Dimension,
    parent: Dimension,
    parent_ids_df: DataFrame,
) -> DataFrame:
    """Read the stored child entries of the parent names whose highest id has changed."""
    (name_column,), prefix = parent.name_columns, f"{parent.table} "
    changed_names_df = parent_ids_df.filter(
        f"{_PARENT_ID_CHANGED} AND startswith(name, '{prefix}')"
    ).selectExpr(
        f"substr(name, {len(prefix) + 1}) AS {quoted(dimension.stored_names[name_column])}"
    )
    if dimension.filed_under[0] == name_column:
        # This column alone determines the bucket, so the other key columns can be null.
        candidates_df = table.near(union_by_name([changed_names_df, table.read([])]))
    else:
        candidates_df = table.rows
    return _select_stored_keys(
        filter_by_values(candidates_df, changed_names_df),
        dimension,
        *(p.id_column for p in dimension.parents),
    )


def enrich_dimension(
    dimension_df: DataFrame, lookup_df: DataFrame, join_key: str
) -> DataFrame:
    """Left join the columns of a lookup table, which must be unique on ``join_key``."""
    lookup_columns = [name for name in lookup_df.columns if name != join_key]
    return dimension_df.join(lookup_df, join_key, "left").select(
        *dimension_df.columns, *lookup_columns
    )
