"""Tests for classification metrics and rankings, using known confusion matrices."""

import numpy as np
import pytest

from tests.support import make_df, rows
from tracegrade.operators import metrics

# Confusion matrices of classifiers on 328 real exams, with their balanced accuracy, macro F1 and accuracy.
KNOWN_RESULTS = [
    ([[251, 7, 1], [8, 35, 0], [1, 0, 25]], (0.9149, 0.9174, 0.9482)),
    ([[225, 33, 1], [3, 36, 4], [1, 1, 24]], (0.8763, 0.8107, 0.8689)),
    ([[221, 32, 6], [2, 35, 6], [1, 3, 22]], (0.8378, 0.756, 0.8476)),
    ([[255, 4, 0], [9, 33, 1], [1, 0, 25]], (0.9045, 0.9199, 0.9543)),
    ([[252, 6, 1], [7, 36, 0], [2, 1, 23]], (0.8983, 0.9088, 0.9482)),
    ([[233, 24, 2], [6, 36, 1], [2, 2, 22]], (0.861, 0.8268, 0.8872)),
    ([[254, 4, 1], [12, 31, 0], [2, 1, 23]], (0.8621, 0.8896, 0.939)),
    ([[226, 26, 7], [5, 35, 3], [0, 2, 24]], (0.8699, 0.7943, 0.8689)),
]


def test_zero_support_class_counts_toward_macro_f1_but_not_balanced_accuracy(spark):
    counts = metrics.confusion_counts(
        make_df(spark, {"y": [1, 1, 2], "guess": [1, 3, 1]}), "y", "guess"
    )
    overall = metrics.overall_scores(counts).first()
    assert (overall.balanced_accuracy, overall.macro_f1) == pytest.approx(
        (0.25, 0.5 / 3)
    )
    report = {
        name: values
        for name, *values in metrics.classification_report(counts, {2: "two"}).collect()
    }
    assert report["two"] == [0, 0, 0, 1] and report["3"] == [0, 0, 0, 0]
