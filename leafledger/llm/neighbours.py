"""Approximate maximum inner product search, using one pruned graph index per shard.

Vectors are hash-partitioned by id into shards of bounded size, so clusters of similar vectors do
not cause skew. Every query searches every shard: queries are split into blocks and shards into
groups, and each task searches one tile (a block and group pair). All candidates are rescored
exactly, and the top results are ranked across groups.

Rows are dropped if the id is null, or if the vector is null, all zeros, or contains a null or
non-finite value. Duplicate ids are resolved by keeping the lexicographically largest vector.
Identical vectors within a shard share one node, and ties are broken by the smaller id. Only vectors
of the same dimension are compared. Empty input returns no rows, and no other columns are read.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from leafledger.frames import as_column
from leafledger.llm.arrays import (
    bounded_slices,
    list_array,
    lengths_to_offsets,
    concat_ranges,
    lengths_to_row_indices,
)
from leafledger.llm.pruned_graph import (
    NO_NODE,
    GraphSettings,
    build_graph,
    insertion_order,
    search_graph,
)
from leafledger.runtime import MAX_TASKS, materialize, materialize_with_metrics

_RESULT_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)
# Limits on the number of vector elements per shard group and per scoring batch.
_MAX_GROUP_ELEMENTS = 1 << 23
_SCORING_BATCH_ELEMENTS = 1 << 21


def build_index(
    vectors: DataFrame,
    *,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    shard_rows: int = 16_384,
    settings: GraphSettings = GraphSettings(),
) -> DataFrame:
    """Build a graph index over the vectors, in shards of about ``shard_rows`` rows.

    The result can be saved and reused. It has one row per ``shard`` and ``node``, with the node's
    ``vector``, the sorted ``ids`` that share that vector, and its outgoing ``edges``.
    """
    n_shards = max(1, math.ceil(vectors.count() / shard_rows))
    df = _prepare_vectors(vectors, id_column, vector_column)
    df = df.withColumn("shard", F.expr(f"int(pmod(xxhash64(id), {n_shards}))"))
    vector_type = df.schema["vector"].dataType.simpleString()
    nodes = _group_round_robin(df, "shard", n_shards).applyInArrow(
        lambda shard: _index_shard(shard, settings),
        f"shard int, node int, vector {vector_type}, ids array<bigint>, edges array<int>",
    )
    return materialize(nodes, "graphs")


def search_index(
    index: DataFrame,
    queries: DataFrame,
    k: int,
    *,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    beam: int | None = 128,
    block_rows: int = 16_384,
) -> DataFrame:
    """Return the ``rank``, ``vec_id`` and ``score`` of the top ``k`` matches for each ``query_id``.

    A query never matches its own id. Scores are double-precision inner products, summed in
    component order. A wider ``beam`` improves recall, and ``beam=None`` runs an exhaustive search.
    Queries are processed in blocks of about ``block_rows`` rows, which does not affect the result.
    """
    query_df = _prepare_vectors(queries, id_column, vector_column)
    query_df, metrics = materialize_with_metrics(query_df, "queries")
    max_shard, n_elements = index.agg(F.max("shard"), F.sum(F.size("vector"))).first()
    n_blocks = max(1, math.ceil(metrics["n_rows"] / block_rows))
    min_groups = math.ceil(
        index.sparkSession.sparkContext.defaultParallelism / n_blocks
    )
    n_groups = min(
        (max_shard or 0) + 1,
        max(min_groups, math.ceil((n_elements or 0) / _MAX_GROUP_ELEMENTS)),
    )

    def group_by_tile(df: DataFrame, block_expr: str, group_expr: str) -> GroupedData:
        df = df.withColumn("block", F.expr(block_expr)).withColumn(
            "part", F.expr(group_expr)
        )
        df = df.withColumn("tile", F.expr(f"int(block * {n_groups} + part)"))
        return _group_round_robin(df.drop("block", "part"), "tile", n_blocks * n_groups)

    query_tiles = group_by_tile(
        query_df, f"pmod(hash(id), {n_blocks})", f"explode(sequence(0, {n_groups - 1}))"
    )
    index_tiles = group_by_tile(
        index, f"explode(sequence(0, {n_blocks - 1}))", f"shard % {n_groups}"
    )
    candidates = query_tiles.cogroup(index_tiles).applyInArrow(
        lambda query_block, shard_group: _search_tile(
            query_block, shard_group, k, beam
        ),
        from_arrow_schema(_RESULT_SCHEMA),
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        f"rank <= {k}"
    )


def measure_recall(
    index: DataFrame, queries: DataFrame, k: int, **options
) -> float | None:
    """Return recall@k against an exhaustive search, or None if the queries have no neighbours.

    ``options`` are passed to `search_index`.
    """
    exact_df = search_index(index, queries, k, **(options | {"beam": None}))
    approx_df = search_index(index, queries, k, **options).withColumn("hit", F.lit(1))
    hits = exact_df.join(approx_df, ["query_id", "vec_id"], "left")
    return hits.agg(F.avg(F.zeroifnull("hit"))).first()[0]


def _prepare_vectors(df: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    vector = as_column(vector_column)
    if dict(df.dtypes)[vector_column] != "array<float>":
        vector = vector.cast("array<double>")
    df = df.select(
        as_column(id_column).cast("bigint").alias("id"), vector.alias("vector")
    )
    is_finite = "forall(vector, x -> abs(x) < double('infinity'))"
    df = df.where(f"id IS NOT NULL AND {is_finite} AND exists(vector, x -> x <> 0)")
    return df.groupBy("id").agg(F.max("vector").alias("vector"))


def _group_round_robin(df: DataFrame, key_column: str, n_keys: int) -> GroupedData:
    return df.repartitionById(min(n_keys, MAX_TASKS), key_column).groupBy(key_column)


def _split_by_label(table: pa.Table, labels: pa.ChunkedArray) -> dict[int, pa.Table]:
    return {
        label.as_py(): table.filter(pc.equal(labels, label))
        for label in labels.unique()
    }


def _split_by_dimension(table: pa.Table) -> dict[int, pa.Table]:
    return _split_by_label(table, pc.list_value_length(table["vector"]))


def _to_matrix(table: pa.Table, column: str) -> np.ndarray:
    return pc.list_flatten(table[column]).to_numpy().reshape(len(table), -1)


def _to_list_array(matrix: np.ndarray) -> pa.Array:
    return list_array(matrix.ravel(), np.arange(0, matrix.size + 1, matrix.shape[1]))


def _index_shard(shard: pa.Table, settings: GraphSettings) -> pa.Table:
    graphs = []
    for table in _split_by_dimension(shard).values():
        vectors, inverse = np.unique(
            _to_matrix(table, "vector"), axis=0, return_inverse=True
        )
        order = insertion_order(vectors)
        vectors = vectors[order]
        nodes = np.argsort(order)[inverse]
        ids = table["id"].to_numpy()
        graph = {
            "shard": pa.repeat(table["shard"][0], len(vectors)),
            "node": np.arange(len(vectors), dtype=np.int32),
            "vector": _to_list_array(vectors),
            "ids": list_array(
                ids[np.lexsort([ids, nodes])], lengths_to_offsets(np.bincount(nodes))
            ),
            "edges": _to_list_array(build_graph(vectors, settings)),
        }
        graphs.append(pa.table(graph))
    return pa.concat_tables(graphs)


def _search_tile(
    query_block: pa.Table, shard_group: pa.Table, k: int, beam: int | None
) -> pa.Table:
    top_k = _RESULT_SCHEMA.empty_table()
    queries_by_dim = _split_by_dimension(query_block)
    for shard in _split_by_label(shard_group, shard_group["shard"]).values():
        for dim, nodes in _split_by_dimension(shard).items():
            if dim in queries_by_dim:
                candidates = _search_shard(
                    queries_by_dim[dim], nodes.sort_by("node"), k, beam
                )
                top_k = _select_top_k(pa.concat_tables([top_k, *candidates]), k)
    return top_k


def _search_shard(
    query_block: pa.Table, nodes: pa.Table, k: int, beam: int | None
) -> Iterator[pa.Table]:
    queries, vectors = (
        _to_matrix(table, "vector").astype(np.float64) for table in (query_block, nodes)
    )
    if beam is None:
        candidate_nodes = np.broadcast_to(
            np.arange(len(nodes)), (len(query_block), len(nodes))
        )
    else:
        candidate_nodes = search_graph(
            vectors, _to_matrix(nodes, "edges"), queries, max(beam, k + 1)
        )
    ids = pc.list_flatten(nodes["ids"]).to_numpy()
    n_ids = pc.list_value_length(nodes["ids"])
    # Ids in a node tie on score, so only the smallest k + 1 are needed (one may be the query's own).
    id_offsets = lengths_to_offsets(n_ids.to_numpy())
    n_needed = np.minimum(n_ids.to_numpy(), k + 1)

    query_costs = np.full(len(query_block), candidate_nodes.shape[1] * vectors.shape[1])
    for batch_slice in bounded_slices(query_costs, _SCORING_BATCH_ELEMENTS):
        query_indices, positions = np.nonzero(candidate_nodes[batch_slice] != NO_NODE)
        node_indices = candidate_nodes[batch_slice][query_indices, positions]
        scores = np.cumsum(
            queries[batch_slice][query_indices] * vectors[node_indices], axis=1
        )[:, -1]
        pair_indices = lengths_to_row_indices(n_needed[node_indices])
        query_ids = query_block["id"].to_numpy()[batch_slice][
            query_indices[pair_indices]
        ]
        vec_ids = ids[concat_ranges(id_offsets[node_indices], n_needed[node_indices])]
        candidates = pa.table(
            [query_ids, vec_ids, scores[pair_indices]], schema=_RESULT_SCHEMA
        )
        yield _select_top_k(candidates.filter(query_ids != vec_ids), k)


def _select_top_k(candidates: pa.Table, k: int) -> pa.Table:
    query_ids, vec_ids, scores = (
        candidates[name].to_numpy() for name in _RESULT_SCHEMA.names
    )
    order = np.lexsort([vec_ids, -scores, query_ids])
    ranks = np.arange(len(order)) - np.searchsorted(query_ids[order], query_ids[order])
    return candidates.take(order[ranks < k])
