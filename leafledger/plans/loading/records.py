"""Load individual records of any kind.

A record is keyed by its source and its position in the source file, so loads are idempotent.
Records are never deleted: a row removed from its sheet remains in the store.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial
from itertools import starmap

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leafledger.frames import Tables, union_by_name
from leafledger.model.columns import ORIGIN_COLUMNS, POSITION_COLUMNS
from leafledger.model.store import TABLES, TAXONOMY, rejected_table
from leafledger.operators.constraints import ConstraintViolation
from leafledger.operators.dimensions import (
    Dimension,
    DimensionRegistry,
    get_or_create_from_lists,
)
from leafledger.operators.facts import (
    Batch,
    StoredFacts,
    assign_fact_ids,
    build_bridge,
    assign_new_ids,
    split_supertype,
    read_stored_origins,
)
from leafledger.operators.ordered import sample_split_points
from leafledger.plans.cleaning.jobs import pending_load_marker
from leafledger.plans.loading.changes import (
    build_dimension_changes,
    build_fact_changes,
    register_rows,
    run_load,
    build_upsert_changes,
)
from leafledger.plans.loading.taxa import TAXON
from leafledger.runtime import coalesce_small_partitions, in_parallel
from leafledger.sources.warehouse import Changes, Release, Warehouse

log = logging.getLogger(__name__)

ItemLists = Mapping[Dimension, str]

IDENTIFICATION = (*TAXON, "identification_qualifier")
# SQLSTATE prefixes for data exceptions and for errors raised explicitly by a query.
_DATA_ERROR_SQLSTATES = ("22", "P0001")
_SOURCE_NO = "source_no"
_POSITION_TO_ORIGIN = dict(zip(POSITION_COLUMNS, ORIGIN_COLUMNS, strict=True))


@dataclass(frozen=True, eq=False)
class RecordKind:
    """Configuration for loading the clean rows of one source into the store.

    Attributes:
        source: The name of the source.
        tables: The fact table that holds its ids and origins, followed by any detail tables.
        prepare: Adds taxon columns to clean rows, plus ``reject_reason`` if rows can be rejected.
        details: Additional columns of the prepared rows that the store needs.
        finish: Final transformation applied to the fact rows.
        dimensions: The dimensions it references besides the taxonomy.
        item_lists: Its array columns, keyed by the dimension that a bridge table links them to.
        legends: Builds the dimension tables that have attributes beyond their keys.
    """

    source: str
    tables: Sequence[str]
    prepare: Callable[[DataFrame], DataFrame]
    details: Sequence[str]
    finish: Callable[[DataFrame], DataFrame] = lambda facts: facts
    dimensions: Sequence[Dimension] = ()
    item_lists: ItemLists = field(default_factory=dict)
    legends: Callable[[DimensionRegistry], Tables] = lambda registry: {}


def load_records(
    warehouse: Warehouse, clean: Mapping[RecordKind, DataFrame]
) -> Release:
    """Load the clean tables of several sources in the given order, each one atomically.

    Ids are assigned as if the sources were loaded sequentially, but all sources share one release,
    so every table is matched, written and validated once. On a constraint violation or data error,
    the load falls back to one source at a time, which publishes the sources before the failing
    one. Any other error is raised immediately. Rejected rows are not assigned ids, but their
    values are still added to the dimensions.
    """
    try:
        return run_load(warehouse, partial(_build_load_changes, clean=clean))
    except (ConstraintViolation, PySparkException) as error:
        if len(clean) == 1 or not _is_data_error(error):
            raise
        log.warning(
            "Loading the sources one by one, since together they failed: %s", error
        )
    return load_one_by_one(warehouse, clean)


def _is_data_error(error: ConstraintViolation | PySparkException) -> bool:
    if isinstance(error, ConstraintViolation):
        return True
    return (error.getSqlState() or "").startswith(_DATA_ERROR_SQLSTATES)


def load_one_by_one(
    warehouse: Warehouse, clean: Mapping[RecordKind, DataFrame]
) -> Release:
    """Run `load_records` with one release per source, so an interrupted run keeps completed ones."""
    return [load_records(warehouse, {kind: df}) for kind, df in clean.items()][-1]


def assign_record_ids(
    stored: StoredFacts, prepared_df: DataFrame, columns: Sequence[str]
) -> Batch:
    """Assign ids to non-rejected rows, keeping the origin columns and the given ``columns``."""
    df = _select_with_origin(prepared_df, columns)
    return assign_fact_ids(stored, df, ORIGIN_COLUMNS, ORIGIN_COLUMNS, F.col("is_fact"))


def _select_with_origin(prepared_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    origin_exprs = (f"{name} AS {alias}" for name, alias in _POSITION_TO_ORIGIN.items())
    if "reject_reason" not in prepared_df.columns:
        return prepared_df.selectExpr(*origin_exprs, *columns, "true AS is_fact")
    rejection_exprs = "reject_reason", "isnull(reject_reason) AS is_fact"
    return prepared_df.selectExpr(*origin_exprs, *columns, *rejection_exprs)


def _assign_ids_across_sources(
    stored: Release, sources: Mapping[RecordKind, DataFrame]
) -> Batch:
    """Assign ids to all sources at once. Sources with the same fact table share an id sequence."""

    def read_existing_origins(source_no: int, kind: RecordKind) -> DataFrame:
        is_shared_table = "origin_source" in TABLES[kind.tables[0]].names
        source_filter = (
            f"origin_source = '{kind.source}'" if is_shared_table else "true"
        )
        origins_df = read_stored_origins(
            stored.tables[kind.tables[0]], sources[kind], ORIGIN_COLUMNS, source_filter
        )
        return origins_df.withColumn(_SOURCE_NO, F.lit(source_no))

    sort_columns = [_SOURCE_NO, *ORIGIN_COLUMNS]
    existing_dfs = in_parallel(
        stored.warehouse.spark,
        (
            partial(read_existing_origins, n, kind)
            for n, kind in enumerate(sources)
            if kind.tables[0] in stored
        ),
    )
    split_points = sample_split_points(
        union_by_name(
            df.select(*sort_columns) for df in (*sources.values(), *existing_dfs)
        ),
        sort_columns,
    )
    max_id_by_filter = {
        _source_filter_for_table(table, sources): (
            stored.tables[table].highest_id if table in stored else None
        )
        for table in (kind.tables[0] for kind in sources)
    }
    incoming_df = union_by_name(sources.values()).withColumn(
        "id", F.expr("bigint(NULL)")
    )
    return assign_new_ids(
        incoming_df, sort_columns, max_id_by_filter, split_points, existing_dfs
    )


def _source_filter_for_table(table: str, kinds: Iterable[RecordKind]) -> str:
    source_nos = (
        str(source_no) for source_no, kind in enumerate(kinds) if table in kind.tables
    )
    return f"{_SOURCE_NO} IN ({', '.join(source_nos)})"


def build_bridge_tables(
    batch: Batch, array_columns: ItemLists, registry: DimensionRegistry
) -> dict[str, DataFrame]:
    """Build the bridge tables that link each occurrence to the elements of its array columns."""
    return {
        f"occurrence_{dim.table}": build_bridge(
            batch.facts, column, registry[dim], "id_occurrence"
        )
        for dim, column in array_columns.items()
    }


def _build_load_changes(
    stored: Release, clean: Mapping[RecordKind, DataFrame]
) -> Changes:
    def prepare_source(source_no: int, kind: RecordKind) -> DataFrame:
        columns = [f"{source_no} AS {_SOURCE_NO}", *IDENTIFICATION, *kind.details]
        return _select_with_origin(kind.prepare(clean[kind]), columns)

    run_parallel = partial(in_parallel, stored.warehouse.spark)
    sources = dict(
        zip(
            clean,
            run_parallel(partial(prepare_source, *args) for args in enumerate(clean)),
        )
    )
    batch = _assign_ids_across_sources(stored, sources)

    dimensions = [
        *TAXONOMY,
        *dict.fromkeys(dim for kind in clean for dim in kind.dimensions),
    ]
    array_columns = {
        dimension: column
        for kind in clean
        for dimension, column in kind.item_lists.items()
    }
    scalar_registry, array_registry = run_parallel(
        [
            partial(register_rows, stored, batch.rows, batch.last_row_no, dimensions),
            partial(get_or_create_from_lists, stored, batch.rows, array_columns),
        ]
    )
    fact_changes, dimension_changes, rejection_changes = run_parallel(
        [
            lambda: build_fact_changes(
                stored,
                batch,
                _build_fact_tables(batch, clean, scalar_registry),
                build_bridge_tables(batch, array_columns, array_registry),
            ),
            partial(
                _build_dimension_changes,
                stored,
                clean,
                scalar_registry | array_registry,
            ),
            partial(_build_rejection_changes, batch, sources),
        ]
    )
    clear_pending = Changes(
        marks={pending_load_marker(kind.source): False for kind in clean}
    )
    return (
        fact_changes.in_one_write("facts")
        | (dimension_changes | rejection_changes).in_one_write("entries")
        | clear_pending
    )


def _build_fact_tables(
    batch: Batch, kinds: Collection[RecordKind], registry: DimensionRegistry
) -> Tables:
    def build_source_facts(source_no: int, kind: RecordKind) -> DataFrame:
        source_df = batch.facts.filter(f"{_SOURCE_NO} = {source_no}")
        # A literal source number lets Spark prune this source from the other sources' tables.
        source_columns = {
            "origin_source": F.lit(kind.source),
            _SOURCE_NO: F.lit(source_no),
        }
        return kind.finish(source_df).withColumns(source_columns)

    schemas = {name: TABLES[name] for kind in kinds for name in kind.tables}
    table_filters = {
        name: F.expr(_source_filter_for_table(name, kinds)) for name in schemas
    }
    return split_supertype(
        union_by_name(starmap(build_source_facts, enumerate(kinds))),
        schemas,
        registry,
        table_filters,
    )


def _build_dimension_changes(
    stored: Release, kinds: Collection[RecordKind], registry: DimensionRegistry
) -> Changes:
    """Insert new dimension rows, and upsert the batch's rows in dimensions that have attributes."""
    enriched_tables = {
        name: df for kind in kinds for name, df in kind.legends(registry).items()
    }
    key_only_registry = {
        dim: entries
        for dim, entries in registry.items()
        if dim.table not in enriched_tables
    }
    row_counts = dict.fromkeys(enriched_tables, 0) | {
        dim.table: entries.n_new for dim, entries in registry.items()
    }
    return (
        build_dimension_changes(stored, key_only_registry)
        | build_upsert_changes(stored, enriched_tables)
        | Changes(n_rows=row_counts)
    )


def _build_rejection_changes(
    batch: Batch, sources: Mapping[RecordKind, DataFrame]
) -> Changes:
    position_exprs = [
        f"{origin} AS {name}" for name, origin in _POSITION_TO_ORIGIN.items()
    ]
    tables = {
        rejected_table(kind.source): coalesce_small_partitions(
            batch.rows.filter(f"NOT is_fact AND {_SOURCE_NO} = {source_no}")
        ).selectExpr(*position_exprs, "family", "reject_reason")
        for source_no, (kind, df) in enumerate(sources.items())
        if "reject_reason" in df.columns
    }
    n_rejected = batch.last_row_no - batch.n_known - batch.n_new
    return Changes(replace=tables, n_rows=dict.fromkeys(tables, n_rejected))
