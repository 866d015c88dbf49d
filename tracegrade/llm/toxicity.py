"""Classify toxicity from hashed terms and their interactions: an insult and a group name may only be toxic together."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tracegrade.llm.text_classifier import (
    Features,
    TextClassifier,
    TrainingConfig,
    fit_classifier,
)
from tracegrade.llm.words import TokenizedTexts

# Word prefixes of these byte lengths are also used as terms, so the model generalises to an insult's inflected forms.
STEM_BYTES = (4, 6)


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, training: TrainingConfig = TrainingConfig()
) -> TextClassifier:
    """Train a toxicity classifier from ``labels`` (``doc_id``, ``label``), where 1 means toxic.

    See :func:`fit_classifier` and :meth:`TextClassifier.score` for how nulls, duplicates and empty input are handled.
    """
    return fit_classifier(docs, labels, toxicity_features, (), training)


def toxicity_features(texts: pa.Array) -> Features:
    """Extract hashed words, stripped of surrounding punctuation, and their prefix stems."""
    words = TokenizedTexts.of(texts, split_at_punctuation=True)
    terms = [words.hashes, *map(words.stems, STEM_BYTES)]
    return Features(
        np.tile(words.rows, len(terms)),
        np.concatenate(terms),
        np.empty((len(texts), 0)),
    )
