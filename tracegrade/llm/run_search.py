"""Vectorised version of :func:`~tracegrade.llm.compact_windows.find_similar_runs` for many pairs of excerpts.

Each excerpt is tokenized and hashed once, regardless of how many others it is compared with. Positions are word offsets
into the concatenation of all excerpts on one side (query or source).
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tracegrade.llm.words import TokenizedTexts, lengths_to_offsets

RUN_DTYPE = np.dtype(
    [("first", np.int64), ("last", np.int64), ("twin", np.int64), ("similarity", float)]
)


class ShingledTexts(NamedTuple):
    """Shingles for a batch of texts. The shingles of text ``i`` are at ``starts[i]:stops[i]``."""

    starts: np.ndarray
    stops: np.ndarray
    shingles: np.ndarray
    before: np.ndarray
    """Position of each shingle's previous occurrence in the same text, or -1."""

    @classmethod
    def of(cls, words: TokenizedTexts, width: int) -> Self:
        shingles = words.shingles(width)
        positions = words.whole_shingles(width)
        prev_pos = np.full(len(shingles), -1, np.int32)
        keys = _hash_with_text_index(shingles[positions], words.rows[positions])
        # Few shingles repeat within a text, so run the slower argsort only on the duplicates.
        sorted_keys = np.sort(keys)
        if len(duplicate_keys := sorted_keys[1:][sorted_keys[1:] == sorted_keys[:-1]]):
            positions = positions[
                duplicate_keys.take(duplicate_keys.searchsorted(keys), mode="clip")
                == keys
            ]
            order = positions[np.argsort(shingles[positions], kind="stable")]
            earlier, later = order[:-1], order[1:]
            is_repeat = (shingles[earlier] == shingles[later]) & (
                words.rows[earlier] == words.rows[later]
            )
            prev_pos[later[is_repeat]] = earlier[is_repeat]
        starts = words.offsets[:-1]
        return cls(
            starts,
            np.maximum(starts, words.offsets[1:] - width + 1),
            shingles,
            prev_pos,
        )


class RunSearch:
    """Finds similar runs between ``queries`` and ``sources``, one block of sources at a time."""

    def __init__(
        self,
        queries: ShingledTexts,
        sources: ShingledTexts,
        min_span: int,
        threshold: float,
    ) -> None:
        self._own = queries
        self._sources = sources
        self._span = min_span
        self._threshold = threshold

    @cached_property
    def _vocabulary(self) -> tuple[np.ndarray, np.ndarray]:
        return np.unique(self._own.shingles, return_inverse=True)

    def twins(self, block: slice) -> np.ndarray:
        """Return each query shingle's first position in each source of ``block``, or -1, with one row per source."""
        starts = self._sources.starts[block]
        stops = self._sources.stops[block]
        (source_idx, source_pos), (vocabulary, query_codes) = (
            _expand_ranges(starts, stops),
            self._vocabulary,
        )
        shingles = self._sources.shingles[source_pos]
        codes = np.minimum(vocabulary.searchsorted(shingles), len(vocabulary) - 1)
        is_first_match = (vocabulary[codes] == shingles) & (
            self._sources.before[source_pos] < 0
        )
        lookup = np.full((len(starts), len(vocabulary)), -1, np.int32)
        lookup[source_idx[is_first_match], codes[is_first_match]] = source_pos[
            is_first_match
        ]
        return lookup.take(query_codes, axis=1)

    def paired_runs(self) -> np.ndarray:
        """Return the similar runs between each query text and the source at the same index."""
        queries, sources = self._own, self._sources
        (query_idx, query_pos), (source_idx, source_pos) = _expand_ranges(
            queries.starts, queries.stops
        ), _expand_ranges(sources.starts, sources.stops)
        source_keys = pa.array(
            _hash_with_text_index(sources.shingles[source_pos], source_idx)
        )
        match_idx = (
            pc.index_in(
                _hash_with_text_index(queries.shingles[query_pos], query_idx),
                source_keys,
            )
            .fill_null(-1)
            .to_numpy()
        )
        matches = np.full((1, len(queries.shingles)), -1, np.int32)
        text_idx = np.arange(len(queries.starts))
        matches[0, query_pos] = np.append(source_pos, -1)[match_idx]
        return np.concatenate(
            [
                np.empty(0, RUN_DTYPE),
                *self.runs(matches, np.zeros_like(text_idx), text_idx),
            ]
        )

    def runs(
        self, matches: np.ndarray, source_idx: np.ndarray, query_idx: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield the similar runs between each query text ``query_idx[i]`` and row ``source_idx[i]`` of ``matches``.

        ``matches`` is the output of :meth:`twins`. Runs are yielded as arrays of ``RUN_DTYPE``.
        """
        pair_idx, query_pos = _expand_ranges(
            self._own.starts[query_idx], self._own.stops[query_idx]
        )
        source_pos = matches.take(
            (source_idx * matches.shape[1]).take(pair_idx) + query_pos
        )
        is_match = source_pos >= 0
        pair_idx, query_pos, source_pos = (
            pair_idx[is_match],
            query_pos[is_match],
            source_pos[is_match],
        )
        if not len(query_pos):
            return
        steps = np.diff(query_pos)
        prev_pos = self._own.before.take(query_pos)
        gaps = np.maximum(steps, np.abs(np.diff(source_pos)))
        boundaries = np.flatnonzero(
            (pair_idx[1:] != pair_idx[:-1])
            | ((steps > 1) & (gaps > self._span // 2 + 1))
        )
        starts, ends, gap_idx = (
            np.append(0, boundaries + 1),
            np.append(boundaries, len(query_pos) - 1),
            np.flatnonzero(gaps > 1),
        )
        while (
            meets_min_span := query_pos[ends] - query_pos[starts] + 1 >= self._span
        ).any():
            starts, ends = starts[meets_min_span], ends[meets_min_span]
            query_start = query_pos[starts]
            query_end = query_pos[ends]
            source_start, source_end = (
                _reduce_ranges(op, source_pos, starts, ends)
                for op in (np.minimum, np.maximum)
            )
            query_counts = _distinct_counts(
                self._own.before, query_start, query_end, query_start
            )
            source_counts = _distinct_counts(
                self._sources.before, source_start, source_end, source_start
            )
            intersection_counts = _distinct_counts(prev_pos, starts, ends, query_start)
            runs = np.empty(len(query_start), RUN_DTYPE)
            runs["first"], runs["last"], runs["twin"] = (
                query_start,
                query_end,
                source_start,
            )
            runs["similarity"] = intersection_counts / (
                query_counts + source_counts - intersection_counts
            )
            is_similar = runs["similarity"] >= self._threshold
            yield runs[is_similar]
            starts, ends = starts[~is_similar], ends[~is_similar]
            splits = _find_widest_gaps(gaps, gap_idx, starts, ends)
            starts, ends = (
                np.column_stack([starts, splits + 1]).ravel(),
                np.column_stack([splits, ends]).ravel(),
            )


def drop_nested_runs(runs: np.ndarray) -> np.ndarray:
    """Drop runs contained in another run. For identical ranges, keep the run with the earliest source position."""
    runs = runs[np.lexsort((runs["twin"], -runs["last"], runs["first"]))]
    return runs[np.diff(np.maximum.accumulate(runs["last"]), prepend=-1) > 0]


def _hash_with_text_index(shingles: np.ndarray, text_idx: np.ndarray) -> np.ndarray:
    """Combine each shingle hash with the index of its text."""
    return shingles + text_idx.view(np.uint64)


def _expand_ranges(
    starts: np.ndarray, stops: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand half-open ranges into parallel arrays of range indices and positions."""
    sizes = stops - starts
    offsets = lengths_to_offsets(sizes)
    return np.arange(len(sizes)).repeat(sizes), np.arange(offsets[-1]) + (
        starts - offsets[:-1]
    ).repeat(sizes)


def _reduce_ranges(
    op: np.ufunc, values: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    return op(
        op.reduceat(values, np.column_stack([starts, ends]).ravel())[::2], values[ends]
    )


def _distinct_counts(
    prev_pos: np.ndarray, starts: np.ndarray, ends: np.ndarray, min_pos: np.ndarray
) -> np.ndarray:
    """Count the shingles from ``starts[i]`` through ``ends[i]`` with no prior occurrence at or after ``min_pos[i]``."""
    repeats = np.flatnonzero(prev_pos >= 0)
    run_idx, idx = _expand_ranges(
        repeats.searchsorted(starts), repeats.searchsorted(ends, "right")
    )
    return (
        ends
        - starts
        + 1
        - np.bincount(
            run_idx[prev_pos[repeats[idx]] >= min_pos[run_idx]], minlength=len(starts)
        )
    )


def _find_widest_gaps(
    gaps: np.ndarray, gap_idx: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return the index of each run's widest gap, preferring the most central on ties.

    Every run below the similarity threshold has at least one gap in ``gap_idx``.
    """
    run_idx, idx = _expand_ranges(
        gap_idx.searchsorted(starts), gap_idx.searchsorted(ends)
    )
    offsets = gap_idx[idx] - starts[run_idx]
    max_offsets = (ends - starts - 1)[run_idx]
    centre_distances = np.where(
        offsets == max_offsets,
        0.5,
        np.abs(offsets * (1 / np.maximum(max_offsets, 1)) - 0.5),
    )
    scores = gaps[gap_idx[idx]] - centre_distances
    best = np.flatnonzero(
        scores
        == np.maximum.reduceat(scores, np.flatnonzero(np.diff(run_idx, prepend=-1)))[
            run_idx
        ]
    )
    return gap_idx[idx[best[np.diff(run_idx[best], prepend=-1) > 0]]]
