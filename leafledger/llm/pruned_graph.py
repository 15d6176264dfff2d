"""Graph index for a single shard of vectors (Subramanya et al., 2019).

Vectors are inserted in batches. A greedy search from a few entry points finds candidate neighbours
for each vector. Robust pruning then drops a candidate if a nearer, already selected neighbour is
much closer to it, which keeps edge directions diverse. Each selected edge is also added in reverse,
subject to pruning.

The inner product is not a distance metric, so the graph is built on vectors inverted in the unit
sphere, x / |x|^2, and then searched by inner product (Zhou et al., 2019). Inversion brings the
high-norm vectors, which are the best matches for most queries, close together. It has no effect
when all vectors have the same norm.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from leafledger.llm.arrays import mark_run_starts, concat_ranges, lengths_to_row_indices

# Sentinel for a missing edge or candidate. Point arrays end with a padding row for this index.
NO_NODE = -1

_N_ENTRY_POINTS = 32
# Target number of elements in the working arrays of one batch.
_BATCH_ELEMENTS = 1 << 20
# During construction, a node can grow to this multiple of the degree before it is pruned again.
_SLACK = 2
# Norms, relative to the largest, are clamped to this minimum so that inversion fits in float32.
_MIN_NORM = 1e-6


class GraphSettings(NamedTuple):
    """Maximum out-``degree``, construction ``beam`` width and pruning relaxation factor ``alpha``."""

    degree: int = 48
    beam: int = 64
    alpha: float = 1.2


def insertion_order(vectors: np.ndarray) -> np.ndarray:
    """Return a shuffled order with the highest-norm vectors first, so they become entry points."""
    order = np.random.default_rng(0).permutation(len(vectors))
    norms = np.linalg.norm(_scale_to_unit_ball(vectors)[order], axis=1)
    top_indices = np.argsort(-norms, kind="stable")[: _N_ENTRY_POINTS // 2]
    return np.append(order[top_indices], np.delete(order, top_indices))


def build_graph(vectors: np.ndarray, settings: GraphSettings) -> np.ndarray:
    """Return each node's out-edges. Vectors must be distinct, non-zero and in `insertion_order`."""
    points = invert_vectors(vectors)
    n_nodes = len(vectors)
    degree = settings.degree
    edges = np.full((n_nodes, _SLACK * degree), NO_NODE, np.int32)
    n_inserted = min(n_nodes, _N_ENTRY_POINTS)
    entry_nodes = np.arange(n_inserted)
    _add_edges(
        points, edges, entry_nodes, np.tile(entry_nodes, (n_inserted, 1)), settings
    )
    while n_inserted < n_nodes:
        # Nodes in the same batch cannot find each other, so keep batches small relative to the graph.
        batch = np.arange(n_inserted, min(n_nodes, n_inserted + n_inserted // 8))
        candidates = _beam_search(
            points, edges[:, :degree], _build_probes(points[batch]), settings.beam
        )
        _add_edges(points, edges, batch, candidates, settings)
        _add_reverse_edges(points, edges, batch, settings)
        n_inserted += len(batch)
    overfull_nodes = np.flatnonzero(edges[:, degree] != NO_NODE)
    _add_edges(points, edges, overfull_nodes, edges[overfull_nodes], settings)
    return edges[:, :degree]


def search_graph(
    vectors: np.ndarray, edges: np.ndarray, queries: np.ndarray, beam: int
) -> np.ndarray:
    """Return the ``beam`` visited nodes with the largest inner product for each query."""
    points = _augment_vectors(_scale_to_unit_ball(vectors), 1)
    return _beam_search(
        points, edges, _augment_vectors(-_normalize_vectors(queries), 2)[:-1], beam
    )


def invert_vectors(vectors: np.ndarray) -> np.ndarray:
    """Invert vectors in the unit sphere, then append half the squared norm and a 1 to each."""
    norms = np.maximum(np.linalg.norm(_scale_to_unit_ball(vectors), axis=1), _MIN_NORM)
    return _augment_vectors(
        _normalize_vectors(vectors) / norms[:, None], 0.5 / norms**2, 1
    )


def _build_probes(points: np.ndarray) -> np.ndarray:
    """Build probes whose dot product with an `invert_vectors` point is half the squared distance."""
    return np.concatenate([-points[..., :-2], points[..., [-1, -2]]], axis=-1)


def _scale_to_unit_ball(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max()
    return scaled / np.linalg.norm(scaled, axis=1).max()


def _normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _augment_vectors(vectors: np.ndarray, *columns: np.ndarray | float) -> np.ndarray:
    extra_columns = (np.broadcast_to(column, len(vectors)) for column in columns)
    return np.pad(np.column_stack([vectors, *extra_columns]), ((0, 1), (0, 0))).astype(
        np.float32
    )


def _beam_search(
    points: np.ndarray, edges: np.ndarray, probes: np.ndarray, beam: int
) -> np.ndarray:
    """Return the ``beam`` visited points with the smallest dot product for each probe.

    Each probe repeatedly expands the best unexpanded node in its beam until none remain.
    All probes in a batch advance in lockstep.
    """
    batch_size = max(1, _BATCH_ELEMENTS // (edges.shape[1] * points.shape[1]))
    batches = (
        probes[start : start + batch_size]
        for start in range(0, len(probes), batch_size)
    )
    return np.concatenate(
        [_search_batch(points, edges, batch, beam) for batch in batches]
    )


def _search_batch(
    points: np.ndarray, edges: np.ndarray, probes: np.ndarray, beam: int
) -> np.ndarray:
    # Each beam entry is packed into one int64 sort key: distance, node, and a low "expanded" bit.
    empty_entry = np.iinfo(np.int64).max
    beams = np.full((len(probes), beam), empty_entry)
    visited = np.zeros((len(probes), len(points)), bool)
    visited[:, NO_NODE] = True

    active = np.arange(len(probes))
    candidates = np.tile(
        np.arange(min(len(points) - 1, _N_ENTRY_POINTS)), (len(probes), 1)
    )
    while len(active):
        flat_indices = (active * len(points))[:, None] + candidates
        was_visited = visited.ravel().take(flat_indices)
        visited.ravel()[flat_indices] = True
        products = np.matmul(points.take(candidates, axis=0), probes[active, :, None])[
            :, :, 0
        ]
        distances = np.abs(products).view(np.int32).astype(np.int64)
        entries = np.where(was_visited, empty_entry, distances << 32 | candidates << 1)
        merged = np.sort(np.concatenate([beams[active], entries], axis=1))[:, :beam]

        rows = np.arange(len(active))
        best = (merged & 1).argmin(axis=1)
        selected = merged[rows, best]
        merged[rows, best] |= 1
        beams[active] = merged
        is_active = selected & 1 == 0
        active = active[is_active]
        candidates = edges[selected[is_active].astype(np.int32) >> 1]
    return beams.astype(np.int32) >> 1


def robust_prune(
    points: np.ndarray,
    nodes: np.ndarray,
    candidates: np.ndarray,
    settings: GraphSettings,
) -> np.ndarray:
    """Select each node's out-edges from its row of distinct candidates, nearest first.

    A candidate is pruned if ``alpha`` times its distance to an already selected neighbour is at
    most its distance to the node.
    """
    rows = np.arange(len(nodes))[:, None]
    distances = np.matmul(points[candidates], _build_probes(points[nodes])[:, :, None])[
        :, :, 0
    ]
    distances[(candidates == NO_NODE) | (candidates == nodes[:, None])] = np.inf
    order = np.argsort(distances, axis=1)
    candidates = candidates[rows, order]
    distances = distances[rows, order]

    candidate_points = points[candidates]
    not_occluded = (
        settings.alpha**2
        * np.matmul(candidate_points, _build_probes(candidate_points).mT)
        > distances[:, None]
    )
    keep_mask = np.isfinite(distances)
    for pos in range(candidates.shape[1] - 1):
        keep_mask[:, pos + 1 :] &= (
            not_occluded[:, pos, pos + 1 :] | ~keep_mask[:, pos, None]
        )
    selected = np.where(keep_mask, candidates, NO_NODE)[
        rows, np.argsort(~keep_mask, axis=1, kind="stable")
    ]
    return selected[:, : settings.degree]


def _add_edges(
    points: np.ndarray,
    edges: np.ndarray,
    nodes: np.ndarray,
    candidates: np.ndarray,
    settings: GraphSettings,
) -> None:
    n_candidates = candidates.shape[1]
    batch_size = max(
        1, _BATCH_ELEMENTS // (n_candidates * max(n_candidates, points.shape[1]))
    )
    for batch_slice in (
        slice(start, start + batch_size) for start in range(0, len(nodes), batch_size)
    ):
        selected = robust_prune(
            points, nodes[batch_slice], candidates[batch_slice], settings
        )
        edges[nodes[batch_slice]] = NO_NODE
        edges[nodes[batch_slice], : selected.shape[1]] = selected


def _add_reverse_edges(
    points: np.ndarray, edges: np.ndarray, batch: np.ndarray, settings: GraphSettings
) -> None:
    """Add the reverse of every new edge, and prune target nodes that exceed their edge capacity."""
    rows, cols = np.nonzero(edges[batch] != NO_NODE)
    sources = batch[rows]
    targets = edges[sources, cols]
    order = np.argsort(targets, kind="stable")
    sources = sources[order]
    targets = targets[order]
    capacity = edges.shape[1]
    while len(targets):
        starts = np.flatnonzero(mark_run_starts(targets))
        n_added = np.minimum(np.diff(starts, append=len(targets)), settings.degree)
        nodes = targets[starts]
        added_indices = concat_ranges(starts, n_added)
        padded_edges = np.pad(
            edges[nodes], ((0, 0), (0, n_added.max())), constant_values=NO_NODE
        )
        n_edges = (padded_edges != NO_NODE).sum(axis=1)
        padded_edges[
            lengths_to_row_indices(n_added), concat_ranges(n_edges, n_added)
        ] = sources[added_indices]
        edges[nodes] = padded_edges[:, :capacity]
        is_overfull = padded_edges[:, capacity] != NO_NODE
        _add_edges(
            points, edges, nodes[is_overfull], padded_edges[is_overfull], settings
        )
        sources = np.delete(sources, added_indices)
        targets = np.delete(targets, added_indices)
