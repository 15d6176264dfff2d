"""Connected components and chain resolution in a logarithmic number of iterations."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leafledger.operators.joins import Lookup, lookup, resolve_foreign_keys
from leafledger.runtime import materialize, materialize_with_metrics

_MAX_SINGLE_TASK_EDGES = 200_000
_HOPS_PER_PASS = 3


def connected_components(
    edges: DataFrame, max_local_edges: int = _MAX_SINGLE_TASK_EDGES
) -> DataFrame:
    """Map each linked ``node`` of a two-column edge list to its ``component``'s representative.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): every node merges into the
    neighbour with the lowest hash, which shrinks even a long chain by a constant factor per pass.
    Once at most ``max_local_edges`` edges remain, a single task labels them with union-find.
    """
    edges, n_edges = _simplify_edges(edges.toDF("a", "b"))
    contractions = []
    while not contractions or n_edges > max_local_edges:
        representatives = materialize(
            _pick_representatives(edges, seed=len(contractions)), "leaders"
        )
        endpoint_lookups = [
            Lookup(representatives.toDF(end, f"new_{end}"), [end]) for end in "ab"
        ]
        contracted = resolve_foreign_keys(edges, endpoint_lookups, ["a", "b"])
        edges, n_edges = _simplify_edges(
            contracted.selectExpr("new_a AS a", "new_b AS b")
        )
        contractions.append(representatives)

    labels = _label_in_single_task(edges) if n_edges else contractions.pop()
    for representatives in reversed(contractions):
        final_labels = materialize(labels.toDF("component", "final"), "components")
        labels = lookup(representatives, final_labels, ["component"], ["node"])
        labels = labels.selectExpr("node", "coalesce(final, component) AS component")
    return labels


def _simplify_edges(edges: DataFrame) -> tuple[DataFrame, int]:
    canonical = edges.filter("a <> b").selectExpr(
        "least(a, b) AS a", "greatest(a, b) AS b"
    )
    edges, metrics = materialize_with_metrics(canonical.distinct(), "edges")
    return edges, metrics["n_rows"]


def _pick_representatives(edges: DataFrame, seed: int) -> DataFrame:
    def build_priority(node: str) -> str:
        return f"struct(xxhash64({seed}, {node}) AS draw, {node} AS node)"

    candidates = edges.selectExpr(
        "explode(array(a, b)) AS node",
        f"least({build_priority('a')}, {build_priority('b')}) AS offer",
    )
    return candidates.groupBy("node").agg(F.expr("min(offer).node AS component"))


def _label_in_single_task(edges: DataFrame) -> DataFrame:
    """Label components with union-find. The caller must check that the edges fit in one task."""

    def union_find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parent = {}

        def find_root(node):
            while parent.setdefault(node, node) != node:
                parent[node] = node = parent[parent[node]]
            return node

        table = pa.Table.from_batches(list(batches))
        for a, b in zip(table["a"].to_pylist(), table["b"].to_pylist(), strict=True):
            parent[find_root(a)] = find_root(b)
        yield pa.record_batch(
            [list(parent), [find_root(node) for node in parent]], table.schema
        )

    return (
        edges.coalesce(1).mapInArrow(union_find, edges.schema).toDF("node", "component")
    )


def resolve_chains(links: DataFrame) -> DataFrame:
    """Resolve each id in a two-column table of unique ids and successors to the end of its chain.

    Returns ``id``, ``target``, ``n_steps`` and ``ending``: 'end' if ``target`` has no successor,
    'dangling' if it is not in the table, or 'cycle'. Uses pointer jumping: each pass follows the
    pointers computed by the previous one, so the distance covered grows geometrically.
    """
    chains = links.toDF("id", "next").selectExpr(
        "id",
        "coalesce(next, id) AS target",
        "bigint(next IS NOT NULL) AS n_steps",
        "if(next IS NULL, 'end', NULL) AS ending",
    )
    n_unresolved = None
    while True:
        pointers = chains.selectExpr(
            "id AS via", "struct(target, n_steps, ending) AS onward"
        )
        for _ in range(_HOPS_PER_PASS):
            keyed_chains = chains.withColumn(
                "via", F.expr("if(ending IS NULL, target, id)")
            )
            chains = lookup(keyed_chains, pointers, ["via"], ["id"]).selectExpr(
                "id",
                "if(ending IS NULL, coalesce(onward.target, target), target) AS target",
                "n_steps + if(ending IS NULL, coalesce(onward.n_steps, 0), 0) AS n_steps",
                "coalesce(ending, if(onward IS NULL, 'dangling', onward.ending)) AS ending",
            )
        unresolved_metric = F.expr("count_if(ending IS NULL) AS n_open")
        chains, metrics = materialize_with_metrics(chains, "chains", unresolved_metric)
        # An acyclic chain resolves at least one more id per pass, so no progress implies cycles.
        if metrics["n_open"] in (0, n_unresolved):
            return chains.fillna({"ending": "cycle"})
        n_unresolved = metrics["n_open"]
