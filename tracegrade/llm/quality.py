"""Score document quality from pairwise interactions among hashed words, structural statistics and metadata."""

from __future__ import annotations

import string
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tracegrade.llm.text_classifier import (
    Features,
    TextClassifier,
    TrainingConfig,
    fit_classifier,
)
from tracegrade.llm.words import TokenizedTexts, distinct

_SENTENCE_PUNCTUATION = ".,;:'\"()-"
_SYMBOLS = "".join(
    char for char in string.punctuation if char not in _SENTENCE_PUNCTUATION
)
_BYTE_CLASSES = [
    string.ascii_uppercase,
    string.digits,
    _SENTENCE_PUNCTUATION,
    _SYMBOLS,
    "\n",
]
_BYTE_CLASS_MATRIX = np.array(
    [[chr(byte) in members for members in _BYTE_CLASSES] for byte in range(256)], float
)


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    metadata: Sequence[str] = (),
    training: TrainingConfig = TrainingConfig(),
) -> TextClassifier:
    """Train a quality classifier on ``labels`` (``doc_id``, ``label``), where 1 means high quality.

    ``metadata`` lists categorical features, as columns of ``docs`` or SQL expressions over them.
    See :func:`fit_classifier` and :meth:`TextClassifier.score` for the handling of nulls, duplicates and empty tables.
    """
    return fit_classifier(docs, labels, quality_features, metadata, training)


def filter_by_quality(
    docs: DataFrame, model: TextClassifier, threshold: float = 0.5
) -> DataFrame:
    """Return the rows that score at least ``threshold``, with their columns unchanged."""
    return docs.filter(model.score_column(docs.sparkSession) >= threshold)


def quality_features(texts: pa.Array) -> Features:
    """Extract word hashes and statistics of roughly unit range: byte-class ratios, repetition and lengths."""
    words = TokenizedTexts.of(texts)
    word_counts = np.diff(words.offsets)

    def mean_over_words(values: np.ndarray) -> np.ndarray:
        return np.bincount(words.rows, values, len(texts)) / np.maximum(word_counts, 1)

    encoded = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
    histograms = np.array(
        [np.bincount(np.frombuffer(text, np.uint8), minlength=256) for text in encoded]
    )
    byte_ratios = (
        histograms
        @ _BYTE_CLASS_MATRIX
        / np.maximum(histograms.sum(axis=1, keepdims=True), 1)
    )
    lengths = words.ends - words.starts
    is_repeat = (np.diff(words.hashes, prepend=np.uint64(0)) == 0) & (
        np.diff(words.rows, prepend=-1) == 0
    )
    ratios = [
        *byte_ratios.T,
        mean_over_words(is_repeat),
        mean_over_words(lengths == 1),
        mean_over_words(lengths > 20),
    ]
    statistics = [
        *(2 * np.sqrt(ratio) for ratio in ratios),
        *(
            [
                _duplicate_shingle_ratio(shingles)
                for shingles in words.shingles_by_text(width)
            ]
            for width in (1, 3, 10)
        ),
        mean_over_words((lengths == 2) | (lengths == 3)),
        np.log1p(mean_over_words(lengths)) / 3,
        np.log1p(word_counts) / 10,
    ]
    return Features(words.rows, words.hashes, np.column_stack(statistics))


def _duplicate_shingle_ratio(shingles: np.ndarray) -> float:
    return 1 - len(distinct(shingles)) / max(len(shingles), 1)
