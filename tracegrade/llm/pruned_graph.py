"""Batched construction and search of one shard's directed neighbour graph (Vamana; Subramanya et al., 2019).

``edges`` holds one adjacency list per point, padded with -1. Points are ranked for a query by ``points @ query``.
Augmenting each point with minus half its squared norm, and the query with 1, makes this a ranking by Euclidean distance.
"""

from __future__ import annotations

import numpy as np

_BATCH_SIZE = 256
_NUM_ENTRY_POINTS = 32
_EXPANSIONS_PER_STEP = 4


def beam_search(
    points: np.ndarray, edges: np.ndarray, queries: np.ndarray, beam_width: int
) -> np.ndarray:
    """Return the top ``beam_width`` visited points for each query, best first and padded with -1.

    The search stops once every point in the beam has been expanded.
    """
    batches = (
        queries[start : start + _BATCH_SIZE]
        for start in range(0, len(queries), _BATCH_SIZE)
    )
    return np.concatenate(
        [_search_batch(points, edges, batch, beam_width) for batch in batches]
    )


def build_graph(
    points: np.ndarray, degree: int, beam_width: int, alpha: float
) -> np.ndarray:
    """Build the graph in two passes: insert the points in growing batches, then search and prune again for each.

    ``points`` must be in random order. A greedy search finds each point's candidate neighbours, robust pruning keeps
    at most ``degree``, and each of those gets a reverse edge. The first pass prunes strictly, and the second is relaxed
    by ``alpha``.
    """
    augmented = np.column_stack([points, -(points**2).sum(axis=1) / 2])
    queries = np.column_stack([points, np.ones(len(points), points.dtype)])
    # Reserve spare capacity in each row so that not every reverse edge triggers pruning.
    edges = np.full((len(points), degree + degree // 2), -1, np.int32)
    for inserting, relaxation in ((True, 1.0), (False, alpha)):
        start = int(inserting)
        while start < len(points):
            nodes = np.arange(
                start,
                min(
                    start + (min(start, _BATCH_SIZE) if inserting else _BATCH_SIZE),
                    len(points),
                ),
            )
            candidates = _search_batch(
                augmented[:start] if inserting else augmented,
                edges,
                queries[nodes],
                beam_width,
            )
            _update_edges(
                points,
                edges,
                nodes,
                np.hstack([candidates, edges[nodes]]),
                degree,
                relaxation,
            )
            _add_reverse_edges(points, edges, nodes, degree, relaxation)
            start += len(nodes)
    return edges


def robust_prune(
    points: np.ndarray,
    nodes: np.ndarray,
    candidates: np.ndarray,
    degree: int,
    alpha: float,
) -> np.ndarray:
    """Select up to ``degree`` neighbours for each node from its candidates, nearest first.

    A candidate is skipped if it is ``alpha`` times closer to a selected neighbour than to the node. A strict pass
    (alpha = 1) runs first, so that a dense cluster cannot fill the slots needed by edges leading out of it.
    """
    offsets = points[candidates] - points[nodes, None]
    gram = offsets @ offsets.transpose(0, 2, 1)
    sq_dists = np.einsum("ijj->ij", gram)
    rows = np.arange(len(nodes))
    counts = np.zeros(len(nodes), int)
    selected = np.full((len(nodes), degree), -1, np.int32)
    min_sq_dists = np.where(
        (candidates < 0) | (candidates == nodes[:, None]), -np.inf, np.inf
    ).astype(points.dtype)
    for relaxation in sorted({1.0, alpha}):
        while (
            active := rows[
                (eligible := relaxation**2 * min_sq_dists > sq_dists).any(axis=1)
                & (counts < degree)
            ]
        ).size:
            nearest = np.where(eligible[active], sq_dists[active], np.inf).argmin(
                axis=1
            )
            selected[active, counts[active]] = candidates[active, nearest]
            counts[active] += 1
            pair_sq_dists = (
                sq_dists[active]
                + sq_dists[active, nearest, None]
                - 2 * gram[active, nearest]
            )
            pair_sq_dists[candidates[active] == candidates[active, nearest, None]] = (
                -np.inf
            )
            min_sq_dists[active] = np.minimum(min_sq_dists[active], pair_sq_dists)
    return selected


def _search_batch(
    points: np.ndarray, edges: np.ndarray, queries: np.ndarray, beam_width: int
) -> np.ndarray:
    num_entries = min(len(points), _NUM_ENTRY_POINTS)
    # The -1 padding indexes the extra last column, so it always counts as visited.
    visited = np.zeros((len(queries), len(points) + 1), bool)
    visited[:, :num_entries] = visited[:, -1] = True
    beam = np.full((len(queries), beam_width), -1, np.int32)
    scores = np.full(beam.shape, -np.inf, points.dtype)
    frontier = np.zeros(beam.shape, bool)
    active, new_nodes = np.arange(len(queries)), np.tile(
        np.arange(num_entries, dtype=np.int32), (len(queries), 1)
    )
    while active.size:
        rows, columns = np.nonzero(new_nodes >= 0)
        new_scores = np.full(new_nodes.shape, -np.inf, points.dtype)
        new_scores[rows, columns] = np.einsum(
            "ij,ij->i", points[new_nodes[rows, columns]], queries[active[rows]]
        )
        top_k = (
            np.arange(len(active))[:, None],
            np.argsort(-np.hstack([scores[active], new_scores]), axis=1)[
                :, :beam_width
            ],
        )
        for state, new_values in (
            (beam, new_nodes),
            (scores, new_scores),
            (frontier, new_nodes >= 0),
        ):
            state[active] = np.hstack([state[active], new_values])[top_k]
        active = active[frontier[active].any(axis=1)]
        new_nodes = np.hstack(
            [
                _expand_frontier(edges, beam, frontier, visited, active)
                for _ in range(_EXPANSIONS_PER_STEP)
            ]
        )
    return beam


def _expand_frontier(
    edges: np.ndarray,
    beam: np.ndarray,
    frontier: np.ndarray,
    visited: np.ndarray,
    active: np.ndarray,
) -> np.ndarray:
    """Expand each active query's best frontier point and return its unvisited neighbours (none if already expanded)."""
    positions = frontier[active].argmax(axis=1)
    frontier[active, positions] = False
    neighbours = edges[beam[active, positions]]
    unvisited = np.where(visited[active[:, None], neighbours], -1, neighbours)
    visited[active[:, None], neighbours] = True
    return unvisited


def _update_edges(
    points: np.ndarray,
    edges: np.ndarray,
    nodes: np.ndarray,
    candidates: np.ndarray,
    degree: int,
    alpha: float,
) -> None:
    for start in range(0, len(nodes), _BATCH_SIZE):
        batch = slice(start, start + _BATCH_SIZE)
        edges[nodes[batch], :degree] = robust_prune(
            points, nodes[batch], candidates[batch], degree, alpha
        )
        edges[nodes[batch], degree:] = -1


def _add_reverse_edges(
    points: np.ndarray, edges: np.ndarray, nodes: np.ndarray, degree: int, alpha: float
) -> None:
    """Add the reverse of every edge from ``nodes``, and prune the adjacency lists that would overflow."""
    sources = np.repeat(nodes, edges.shape[1])
    targets = edges[nodes].ravel()
    new_edge_idx = np.flatnonzero(
        (targets >= 0) & (edges[targets] != sources[:, None]).all(axis=1)
    )
    new_edge_idx = new_edge_idx[np.argsort(targets[new_edge_idx], kind="stable")]
    unique_targets, first_idx, rows, counts = np.unique_all(targets[new_edge_idx])
    out_degrees = (edges[unique_targets] >= 0).sum(axis=1)
    extended_edges = np.pad(
        edges[unique_targets], ((0, 0), (0, counts.max(initial=0))), constant_values=-1
    )
    extended_edges[
        rows, out_degrees[rows] + np.arange(len(new_edge_idx)) - first_idx[rows]
    ] = sources[new_edge_idx]
    edges[unique_targets] = extended_edges[:, : edges.shape[1]]
    overflowing = out_degrees + counts > edges.shape[1]
    _update_edges(
        points,
        edges,
        unique_targets[overflowing],
        extended_edges[overflowing],
        degree,
        alpha,
    )
