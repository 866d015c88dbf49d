"""Tests for cross-validation, comparison and tuning jobs. Tests that only check job logic use smaller models."""

import math
from functools import partial

import pytest

from tests.support import load, read_csv_output, to_pandas
from tracegrade.exams import DATA_COLUMNS
from tracegrade.plans import definitions, training
from tracegrade.sources.tables import read_table

SMALL_CANDIDATE_MODELS = {
    "forest": partial(definitions.forest, numTrees=15),
    "logreg": definitions.logreg,
    "svm": partial(definitions.svm, numCentres=60, calibrate=False),
    "boosted": partial(definitions.boosted, rounds=10, rate=0.5, maxDepth=3),
}


def test_confidence_report_totals_equal_sum_of_class_counts(
    spark, larger_data_dir, output
):
    report = to_pandas(
        training.run_balanced_ovr_confidence(
            read_table(spark, larger_data_dir, "exams"), output
        ),
        "nsp",
    )
    exams = (
        load(larger_data_dir, "exams")
        .query("nsp in (1, 2, 3)")
        .drop_duplicates(DATA_COLUMNS)
    )
    counts = report[["n_test", "n_correct", "n_high", "n_high_correct"]]
    assert list(counts.iloc[0]) == list(counts.iloc[1:].sum())
    assert report["n_test"][0] == math.ceil(
        len(exams.dropna(subset=training.BEDSIDE_MEASURES)) / 5
    )
    assert (
        report["accuracy"][1:].mean() > 0.68
        and report["mean_confidence"].between(1 / 3, 1).all()
    )
    assert (
        read_csv_output(output, "reports/classes_after_balancing")["n"].nunique() == 1
    )
    assert list(read_csv_output(output, "reports/iterations")["nsp"]) == [1, 2, 3]
