"""Parity sketches of shingle sets, and the bounds that make a similarity join on them exact.

Each shingle flips the sketch bit indexed by its hash. Shingles common to two sets flip the same bits, so the Hamming
distance between two sketches is at most the size of the sets' symmetric difference. If that is at most ``d`` and the
sketches are split into blocks, then at most ``d`` blocks differ.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from fractions import Fraction

import numpy as np

from tracegrade.llm.words import GOLDEN_GAMMA, mix64, intersection_size

# Extra blocks beyond the d + 1 required by the pigeonhole principle. They let a join skip a set's most frequent blocks.
_SPARE_SHARE, _SPARE_BLOCKS = 0.15, 6


class ParityBands:
    """Size bands for a Jaccard threshold. Pairs are compared in the smaller set's band; each set is in at most two."""

    def __init__(self, threshold: float):
        if not 0 < threshold <= 1:
            raise ValueError(
                f"The threshold must be above 0 and at most 1, not {threshold}."
            )
        self.shared, self.union = (
            Fraction(threshold).limit_denominator(10**6).as_integer_ratio()
        )
        self.tops = [4]
        while self.tops[-1] < 2**31:
            self.tops.append(math.ceil((self.tops[-1] + 1) * max(threshold**-2, 1.25)))

    def allowed_difference(
        self, size: int, other_size: int | np.ndarray
    ) -> int | np.ndarray:
        """Return the largest symmetric difference at which sets of these sizes still meet the threshold."""
        return (
            (size + other_size)
            * (self.union - self.shared)
            // (self.union + self.shared)
        )

    def linked(self, left: np.ndarray, right: np.ndarray) -> bool:
        """Return whether two sets meet the Jaccard threshold, using exact integer arithmetic."""
        difference = len(left) + len(right) - 2 * intersection_size(left, right)
        return difference <= self.allowed_difference(len(left), len(right))

    def bands_of(self, size: int) -> range:
        """Return the bands in which a set of this size can have a match. The empty set has none."""
        min_match_size = -(-size * self.shared // self.union)
        return range(
            bisect_left(self.tops, min_match_size),
            bisect_left(self.tops, size) + (size > 0),
        )

    def block_keys(self, shingles: np.ndarray) -> Iterator[tuple[int, int, np.ndarray]]:
        """Yield each band of a set, with the maximum number of blocks a match can differ in and one key per block.

        The join sketch has one bit per hash value, so unrelated sets do not collide on a block by chance, regardless
        of corpus size. Each block is stored as the XOR of the positions of its set bits.
        """
        for band in self.bands_of(len(shingles)):
            n_blocks = (
                int(self._budget(self.tops[band]) * (1 + _SPARE_SHARE))
                + 1
                + _SPARE_BLOCKS
            )
            blocks = (
                np.arange(n_blocks, dtype=np.uint64) + (band << 32)
            ) * GOLDEN_GAMMA
            np.bitwise_xor.at(
                blocks, ((shingles >> 32) * n_blocks >> 32).view(np.int64), shingles
            )
            yield band, self._budget(min(len(shingles), self.tops[band])), mix64(
                blocks
            ).view(np.int64)

    def folded(self, sets: Sequence[np.ndarray]) -> np.ndarray:
        """Build dense, equal-width sketches (one row of 64-bit words per set) for bulk Hamming distance comparison."""
        n_words = self._budget(sum(map(len, sets)) // len(sets)) // 2 + 2
        sketches = np.zeros((len(sets), n_words), np.uint64)
        for sketch, shingles in zip(sketches, sets, strict=True):
            np.bitwise_xor.at(
                sketch,
                ((shingles >> 6) % n_words).view(np.int64),
                np.uint64(1) << (shingles & 63),
            )
        return sketches

    def _budget(self, smaller_size: int) -> int:
        return smaller_size * (self.union - self.shared) // self.shared
