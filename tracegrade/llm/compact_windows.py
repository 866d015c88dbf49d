"""Compact windows (Feng and Deng, 2021): a small set of intervals giving the min-hash of every long run in a text.

In the Cartesian tree of a text's shingle hashes, each node is the minimum hash of the range that its subtree spans.
All runs inside that range that contain the node share that min-hash. Only nodes that span a whole passage are needed,
and a text of ``n`` shingles has about ``2n / (span + 1)`` of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from tracegrade.llm.words import distinct, intersection_size

# Positions are packed into a hash's low 32 bits, scrambled so that equal hashes still give a tree of logarithmic depth.
_LOW_HALF, _SCRAMBLE = 2**32 - 1, 0x9E3779B1
_SCRAMBLE_INVERSE = pow(_SCRAMBLE, -1, 2**32)

# Tolerance for rounding error in bounds computed from floating-point sums.
ROUNDING_TOLERANCE = 1e-3


def build_compact_windows(
    hashes: np.ndarray, offsets: np.ndarray, span: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Build the Cartesian trees of several texts level by level, down to ranges of ``span`` hashes.

    Returns each node's position, and the first and last start of a run of length ``span`` whose minimum is that node.
    """
    positions = (
        np.arange(len(hashes)) - np.repeat(offsets[:-1], np.diff(offsets))
    ).view(np.uint64)
    keys = np.append(
        (hashes >> 32 << 32) | (positions * _SCRAMBLE & _LOW_HALF), np.uint64(0)
    )
    doc_offsets = offsets[:-1]
    starts = offsets[:-1]
    ends = offsets[1:]
    levels = [np.empty((3, 0), np.int64)]
    while (fits_span := ends - starts >= span).any():
        doc_offsets = doc_offsets[fits_span]
        starts = starts[fits_span]
        ends = ends[fits_span]
        min_keys = np.minimum.reduceat(keys[: ends[-1] + 1], _interleave(starts, ends))[
            ::2
        ]
        nodes = doc_offsets + (min_keys * _SCRAMBLE_INVERSE & _LOW_HALF).view(np.int64)
        levels.append(
            [
                nodes,
                np.maximum(starts, nodes - span + 1),
                np.minimum(nodes, ends - span),
            ]
        )
        doc_offsets = np.repeat(doc_offsets, 2)
        starts = _interleave(starts, nodes + 1)
        ends = _interleave(nodes, ends)
    return tuple(np.concatenate(levels, axis=1))


def find_similar_runs(
    query: np.ndarray, source: np.ndarray, span: int, threshold: float
) -> Iterator[tuple[int, int, float]]:
    """Find runs of at least ``span`` shingles in ``query`` whose Jaccard similarity to a ``source`` run meets ``threshold``.

    Yields each run's first and last position (both shared shingles) and its exact similarity. A run below the
    threshold is split at its largest alignment gap, and both parts are checked again.
    """
    order = np.argsort(source, kind="stable")
    source_pos = order[
        np.minimum(np.searchsorted(source[order], query), len(source) - 1)
    ]
    shared_pos = np.flatnonzero(source[source_pos] == query)
    if not _may_be_similar(
        query, source, shared_pos, source_pos[shared_pos], span, threshold
    ):
        return
    # A run continues across unmatched shingles only if the gap is small in both the query and the source.
    steps = np.diff(shared_pos)
    source_steps = np.abs(np.diff(source_pos[shared_pos]))
    pending = np.split(
        shared_pos,
        np.flatnonzero((steps > 1) & (np.maximum(steps, source_steps) > span // 2 + 1))
        + 1,
    )
    while pending:
        run = pending.pop()
        if not len(run) or run[-1] - run[0] + 1 < span:
            continue
        query_set = distinct(query[run[0] : run[-1] + 1])
        source_set = distinct(source[source_pos[run].min() : source_pos[run].max() + 1])
        overlap = intersection_size(query_set, source_set)
        if (
            similarity := overlap / (len(query_set) + len(source_set) - overlap)
        ) >= threshold:
            yield int(run[0]), int(run[-1]), similarity
        else:
            gaps = np.maximum(np.diff(run), np.abs(np.diff(source_pos[run])))
            centre_distance = np.abs(np.linspace(-0.5, 0.5, len(gaps)))
            pending += np.split(run, [np.argmax(gaps - centre_distance) + 1])


def first_occurrence_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask that is true at the first occurrence of each value."""
    order = values.argsort(kind="stable")
    is_first = np.ones(len(values), bool)
    is_first[order[1:]] = values[order[1:]] != values[order[:-1]]
    return is_first


def _may_be_similar(
    query: np.ndarray,
    source: np.ndarray,
    shared_pos: np.ndarray,
    source_pos: np.ndarray,
    span: int,
    threshold: float,
) -> bool:
    """Prefilter a pair, returning False only if every long run has too many unmatched shingles to meet the threshold."""
    if not len(shared_pos) or shared_pos[-1] - shared_pos[0] + 1 < span:
        return False
    if shared_pos[-1] - shared_pos[0] + 1 == len(shared_pos):
        return True
    query_only = first_occurrence_mask(query)
    source_only = first_occurrence_mask(source)
    query_only[shared_pos] = source_only[source_pos] = False
    unmatched_counts = (
        query_only.cumsum()[shared_pos] + source_only.cumsum()[source_pos]
    )
    cum_score = (1 - threshold) * np.arange(
        len(shared_pos)
    ) - threshold * unmatched_counts
    start_counts = shared_pos.searchsorted(shared_pos - span + 1, "right")
    run_scores = cum_score - np.minimum.accumulate(cum_score)[start_counts - 1]
    return (
        run_scores[start_counts > 0].max() + (1 - threshold) + ROUNDING_TOLERANCE >= 0
    )


def _interleave(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.column_stack([left, right]).ravel()
