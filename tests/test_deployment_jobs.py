"""Tests for jobs that feed file deliveries, workbooks and manual sheets to saved models and explain those models."""

from functools import partial

import numpy as np
import pandas as pd
import pytest

from tests.support import load, macro_recall, read_csv_output, rows, to_pandas
from tracegrade.plans import mixed_inputs, scoring
from tracegrade.sources.tables import read_table

SHARES = ["p1", "p2", "p3"]
PHI = ["phi1", "phi2", "phi3"]


def test_saved_mixed_input_classifier_is_optimal_on_numeric_and_one_hot_features(
    spark, larger_data_dir, output
):
    sheet = read_table(spark, larger_data_dir, "ward_sheet")
    predictions = to_pandas(
        mixed_inputs.run_mixed_input_classifier(sheet, output), "row_id"
    )
    preprocessor, model = scoring.load_model(spark, output.path("model")).stages
    features = to_pandas(
        preprocessor.transform(mixed_inputs._prepare_labelled_rows(sheet)[0]), "row_id"
    )[model.settings.inputCols]
    assert (
        len(features.columns)
        == len(preprocessor.feature_names)
        > len(preprocessor.settings.numericCols)
        > 15
    )
    train = predictions[~predictions["is_test"]]
    test = predictions[predictions["is_test"]]
    y_true = pd.get_dummies(train["nsp"]).to_numpy()
    residuals = (train[SHARES].to_numpy() - y_true) * (
        y_true @ (len(y_true) / (3 * y_true.sum(axis=0)))
    )[:, None]
    gradient = (
        residuals.T @ features.loc[train.index].to_numpy() + model.settings.coefficients
    )
    assert np.abs(gradient).max() < 1e-3 and not predictions.isna().any(axis=None)
    assert macro_recall(test["nsp"], test["predicted"]) > 0.8
