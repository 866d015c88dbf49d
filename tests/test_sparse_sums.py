"""Tests that sums are sent to the driver in a sparse encoding."""

import pickle

import numpy as np

from tests.support import make_blobs, make_df
from tracegrade.solvers import blocks
from tracegrade.solvers.training_set import TrainingSet


def test_sparse_encoding_is_lossless_and_reduces_serialized_size(spark, monkeypatch):
    def compute_partial_sums(block):
        counts = np.bincount(
            block["label"].astype(int) * 15_001, minlength=30_003
        ).reshape(3, -1)
        yield "all", (counts * -0.5, np.zeros(5, int))

    payloads, run_pass = [], blocks.BlockDataset._pass
    monkeypatch.setattr(
        blocks.BlockDataset,
        "_pass",
        lambda *args: payloads.extend(run_pass(*args)) or payloads,
    )
    monkeypatch.setattr(blocks, "MIN_TASK_ROWS", 50)
    expected = np.zeros((3, 10_001))
    expected[[0, 1, 2], [0, 5_000, 10_000]] = -30, -12.5, -7.5
    with blocks.BlockDataset(
        TrainingSet.of(
            make_df(spark, make_blobs((60, 25, 15))), ["x0"], "label", "row_id"
        )
    ) as dataset:
        scaled_counts, zeros = dataset.total(
            ["all"], compute_partial_sums, expected.nbytes
        )["all"]
    np.testing.assert_array_equal(scaled_counts, expected, strict=True)
    np.testing.assert_array_equal(zeros, np.zeros(5, int), strict=True)
    assert len(pickle.dumps(payloads)) < expected.nbytes / 10
