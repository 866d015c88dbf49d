"""Anchor selection: choose shingles of an excerpt so that every source of a similar run contains at least one.

It is enough to match on the rarest shingle that a run shares with its source. A shingle qualifies only if a run around
it meets the similarity threshold without any rarer shingle. This avoids pairing all documents that share a common line.
"""

from __future__ import annotations

import numpy as np

from tracegrade.llm.compact_windows import ROUNDING_TOLERANCE, first_occurrence_mask


def select_anchors(
    query: np.ndarray,
    doc_freqs: np.ndarray,
    first: int,
    last: int,
    span: int,
    threshold: float,
) -> np.ndarray:
    """Return anchor positions covering every similar run of ``query`` with a passage starting in ``[first, last]``.

    ``doc_freqs`` indicates how common each shingle is, and is 0 only if no source contains it.
    """
    positions = np.arange(len(query))
    is_first = first_occurrence_mask(query)
    changed = np.append(True, query[1:] != query[:-1])
    starts = positions[first : max(min(last, len(query) - span) + 1, 0)]
    freq_buckets = np.frexp(doc_freqs)[1]
    is_anchor = np.zeros(len(query), bool)
    for bucket in np.unique(freq_buckets[doc_freqs > 0]):
        is_shared = freq_buckets >= bucket
        # A run starts and ends with a shared shingle, and is below the threshold if its net score is negative.
        cum_score = np.cumsum(
            np.where(is_shared, (1 - threshold) * changed, -threshold * is_first)
        )
        prefix_min = np.minimum.accumulate(np.where(is_shared, cum_score, np.inf)) - (
            1 - threshold
        )
        suffix_max = (
            np.maximum.accumulate(np.where(is_shared, cum_score, -np.inf)[::-1])[::-1]
            + ROUNDING_TOLERANCE
        )
        if not len(
            starts := starts[prefix_min[starts] <= suffix_max[starts + span - 1]]
        ):
            break
        in_run = (
            prefix_min[np.minimum(positions, starts[-1])]
            <= suffix_max[np.maximum(positions, starts[0] + span - 1)]
        )
        is_anchor |= in_run & (freq_buckets == bucket)
    return np.flatnonzero(is_anchor)
