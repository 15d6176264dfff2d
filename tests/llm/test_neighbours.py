from functools import reduce
from operator import add, mul

import numpy as np
import pytest

from leafledger.llm.neighbours import build_index, measure_recall, search_index
from leafledger.llm.pruned_graph import (
    NO_NODE,
    GraphSettings,
    build_graph,
    insertion_order,
    invert_vectors,
    robust_prune,
    search_graph,
)
from leafledger.llm.queries import nearest_neighbours
from tests.support.tables import create_df, read_records, rows

VECTOR_SCHEMA = "vec_id bigint, embedding array<double>"


def brute_force_knn(vectors, query_ids, k):
    def get_top_k(query_id):
        candidate_ids = (
            n
            for n in vectors
            if n != query_id and len(vectors[n]) == len(vectors[query_id])
        )
        return sorted(
            (-reduce(add, map(mul, vectors[query_id], vectors[n])), n)
            for n in candidate_ids
        )[:k]

    return [
        (q, rank, n, -neg_score)
        for q in query_ids
        for rank, (neg_score, n) in enumerate(get_top_k(q), 1)
    ]


def generate_unit_vectors(kind, n=3_000):
    rng = np.random.default_rng(0)
    points = rng.normal(size=(n, 24))
    if kind == "lengths":
        return points * rng.lognormal(0, 0.7, (n, 1))
    if kind == "clusters":
        return points[rng.integers(0, 40, n)] + 0.15 * points
    if kind == "crowd":
        points[::3] = points[0] + 0.05 * points[::3]
    return points / np.linalg.norm(points, axis=1, keepdims=True)


@pytest.mark.parametrize("alpha", [1.0, 1.2, 2.0])
def test_robust_prune_matches_reference(alpha):
    points = invert_vectors(np.random.default_rng(1).normal(size=(60, 3)))
    nodes = np.arange(60)
    settings = GraphSettings(degree=12, alpha=alpha)
    pruned_edges = robust_prune(
        points, nodes, np.tile([NO_NODE, *nodes], (60, 1)), settings
    )
    distances = np.linalg.norm(points[:, None, :3] - points[:, :3], axis=2)
    for node, edges in enumerate(pruned_edges.tolist()):
        expected = []
        for candidate in np.argsort(distances[node, :-1])[1:].tolist():
            if all(
                alpha * distances[neighbour, candidate] > distances[node, candidate]
                for neighbour in expected
            ):
                expected.append(candidate)
        assert [edge for edge in edges if edge != NO_NODE] == expected[:12]


@pytest.mark.parametrize("kind", ["sphere", "lengths", "clusters", "crowd"])
def test_graph_search_has_high_recall(kind):
    vectors = generate_unit_vectors(kind)
    vectors = vectors[insertion_order(vectors)]
    queries = vectors[40::20]
    retrieved = search_graph(
        vectors, build_graph(vectors, GraphSettings()), queries, 128
    )
    ground_truth = np.argsort(-queries @ vectors.T)[:, :20]
    assert (
        np.mean([np.isin(*pair) for pair in zip(ground_truth, retrieved, strict=True)])
        > 0.95
    )


def test_search_across_shards_and_blocks_matches_brute_force(spark):
    points = generate_unit_vectors("lengths", 900)
    points[::3] = 3 * points[0]
    vectors = dict(enumerate(points.tolist()))
    vectors_df = create_df(spark, VECTOR_SCHEMA, list(vectors.items()))
    index = build_index(vectors_df, shard_rows=200)
    queries_df = vectors_df.filter("vec_id % 20 = 0")
    shard_sizes = rows(
        index.selectExpr("shard", "size(ids) AS n").groupBy("shard").sum("n")
    )
    assert (
        sum(n for _, n in shard_sizes) == 900 and max(n for _, n in shard_sizes) < 230
    )

    expected = brute_force_knn(vectors, range(0, 900, 20), 20)
    assert rows(search_index(index, queries_df, 20, beam=None)) == expected
    assert rows(search_index(index, queries_df, 20, block_rows=12)) == expected


def test_recall_is_fraction_of_true_neighbours_retrieved(spark):
    vectors = dict(enumerate(generate_unit_vectors("sphere", 600).tolist()))
    vectors_df = create_df(spark, VECTOR_SCHEMA, list(vectors.items()))
    index = build_index(vectors_df, settings=GraphSettings(3, 4))
    queries_df = vectors_df.filter("vec_id < 30")
    retrieved = rows(search_index(index, queries_df, 5, beam=6), "query_id", "vec_id")
    n_hits = sum(
        (q, n) in retrieved for q, _, n, _ in brute_force_knn(vectors, range(30), 5)
    )
    assert n_hits < 150
    assert measure_recall(index, queries_df, 5, beam=6) == pytest.approx(n_hits / 150)


def test_ignores_invalid_vectors_and_breaks_ties_by_smallest_id(spark):
    valid = {
        -20: [1.0, 0.0],
        0: [1.0, 0.0],
        1: [-1e-200, 0.0],
        2: [1e150, 2.0],
        3: [1.0, -5.0],
    }
    valid |= {4: [1.0, 2.0, 3.0], 5: [1.0, 1.0, 1.0], 6: [7.0]}
    invalid = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
    ]
    records = [
        *valid.items(),
        *enumerate(invalid, 10),
        (None, [1.0, 1.0]),
        (3, [0.5, 9.0]),
    ]
    vectors_df = create_df(spark, VECTOR_SCHEMA, records + records[:2])
    vectors_df = vectors_df.selectExpr("*", "1 id", "2 shard", "3 tile")
    index = build_index(vectors_df)
    assert rows(search_index(index, vectors_df, 20)) == brute_force_knn(
        valid, valid, 20
    )
    assert rows(search_index(index, vectors_df.limit(0), 20)) == []
    assert rows(search_index(build_index(vectors_df.limit(0)), vectors_df, 20)) == []


def test_sample_embedding_neighbours_and_scores_match_brute_force(spark, medium_dir):
    vectors = {
        row["vec_id"]: row["embedding"]
        for row in read_records(medium_dir, "embeddings")
    }
    expected = brute_force_knn(vectors, [n for n in sorted(vectors) if n % 20 == 0], 20)
    assert rows(nearest_neighbours(spark, medium_dir)) == expected
