"""Hashed words and shingles of a batch of texts, for use inside tasks.

A word is a run of bytes other than ASCII white space, with A-Z lower-cased. Words and shingles are compared by
64-bit hashes, so two different ones are taken for equal about once in 10^19 comparisons.
"""

from __future__ import annotations

import string
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2**20
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)

Batches = Iterable[pa.RecordBatch]

_PUNCTUATION_TO_SPACE = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
)


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit values one to one, by the finalizer of SplitMix64."""
    values = values ^ (values >> 30)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values


def lengths_to_offsets(lengths: Iterable[int]) -> np.ndarray:
    """Where each of several runs begins when they are laid end to end, and where the last one stops."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def distinct(values: np.ndarray) -> np.ndarray:
    """The distinct values in ascending order; several times faster than ``np.unique`` on short arrays."""
    ordered = np.sort(values)
    return np.concatenate([ordered[:1], ordered[1:][ordered[1:] != ordered[:-1]]])


def intersection_size(left: np.ndarray, right: np.ndarray) -> int:
    """The size of the intersection of two arrays of distinct values."""
    merged = np.sort(np.concatenate([left, right]))
    return int(np.count_nonzero(merged[1:] == merged[:-1]))


def slice_batches(
    batches: Batches, column: str = "text", size: int | None = None
) -> Batches:
    """Cut batches between rows into about a megabyte, or ``size`` bytes, of text each, to bound a task's memory."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        firsts = np.flatnonzero(
            np.diff(lengths_to_offsets(sizes)[:-1] // (size or SLICE_BYTES), prepend=-1)
        )
        for first, stop in pairwise([*firsts, batch.num_rows]):
            yield batch[first:stop]


@dataclass(frozen=True)
class TokenizedTexts:
    """The words of several texts, end to end. Those of text ``i`` are ``offsets[i]:offsets[i + 1]``."""

    data: np.ndarray
    """The bytes of all texts, with a space around each."""
    origins: np.ndarray
    """Where each text begins in ``data``."""
    starts: np.ndarray
    ends: np.ndarray
    """Each word is ``data[start:end]``."""
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, split_at_punctuation: bool = False) -> TokenizedTexts:
        """Split a column of strings or bytes. A null has no words."""
        encoded = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
        origins = lengths_to_offsets([len(text) + 1 for text in encoded]) + 1
        joined = b" ".join([b"", *encoded, b" " * 8]).lower()
        data = np.frombuffer(
            joined.translate(_PUNCTUATION_TO_SPACE) if split_at_punctuation else joined,
            np.uint8,
        )
        in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
        starts, ends = (
            (np.flatnonzero(in_word[1:] != in_word[:-1]) + 1).reshape(-1, 2).T.copy()
        )
        return cls(data, origins, starts, ends, np.searchsorted(starts, origins))

    @cached_property
    def hashes(self) -> np.ndarray:
        return _hash_ranges(self.data, self.starts, self.ends)

    @cached_property
    def rows(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.offsets))

    def stems(self, length: int) -> np.ndarray:
        """A hash of each word's first ``length`` bytes, which is the word's own hash if it is no longer."""
        return _hash_ranges(
            self.data, self.starts, np.minimum(self.ends, self.starts + length)
        )

    def byte_spans(
        self, first: np.ndarray, last: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Where the runs from word ``first`` to word ``last`` start and end, in bytes of their own texts."""
        origins = self.origins[self.rows[first]]
        return self.starts[first] - origins, self.ends[last] - origins

    def shingles(self, width: int) -> np.ndarray:
        """For each word, a hash of the ``width`` words from it on. Meaningless where fewer are left in its text."""
        return _hash_ngrams(self.hashes, width)

    def whole_shingles(self, width: int) -> np.ndarray:
        """The positions of the words that begin a shingle of ``width`` words within their text."""
        return np.flatnonzero(
            np.arange(len(self.rows)) + width <= self.offsets[1:][self.rows]
        )

    def shingles_by_text(self, width: int) -> Iterator[np.ndarray]:
        """Each text's shingles in order. A text with fewer words is one shingle, and one without words has none."""
        shingles = self.shingles(width)
        for first, stop in pairwise(self.offsets.tolist()):
            if stop - first >= width:
                yield shingles[first : stop - width + 1]
            else:
                yield _hash_ngrams(self.hashes[first:stop], width)[:1]


def _hash_ngrams(hashes: np.ndarray, width: int) -> np.ndarray:
    runs = hashes.copy()
    for step in range(1, min(width, len(hashes))):
        runs[:-step] *= GOLDEN_GAMMA
        runs[:-step] += hashes[step:]
    return mix64(runs)


def _hash_ranges(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash byte ranges eight bytes at a time. ``data`` goes on for at least seven bytes after the last."""
    lengths = ends - starts
    unaligned = np.ndarray(len(data) - 7, "<u8", data, strides=1)

    def hash_chunks(at: np.ndarray, left: np.ndarray) -> np.ndarray:
        left = left.view(np.uint64)
        return mix64(
            mix64(unaligned[at] << (64 - 8 * np.minimum(left, 8))) + left * GOLDEN_GAMMA
        )

    hashes = hash_chunks(starts, lengths)
    if len(long := np.flatnonzero(lengths > 8)):
        counts = (lengths[long] - 1) >> 3
        firsts = counts.cumsum() - counts
        owners = long.repeat(counts)
        within = (np.arange(1, len(owners) + 1) - firsts.repeat(counts)) * 8
        hashes[long] += np.add.reduceat(
            hash_chunks(starts[owners] + within, lengths[owners] - within), firsts
        )
    return hashes
