"""Tests comparing logistic regression with MLlib's solver and the kernel classifier with an exact dual solution."""

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler

from tests.support import make_blobs, make_df, load, to_pandas
from tracegrade.exams import FEATURES
from tracegrade.models.logistic import LogisticClassifier
from tracegrade.plans import scoring, training

FEATURE_COLUMNS = ["x0", "x1", "x2", "x3"]
PROBABILITY_COLUMNS = ["p1", "p2", "p3"]


def softmax(logits):
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def load_trainable_exams(data_dir):
    exams = load(data_dir, "exams").query("nsp in (1, 2, 3) and t_end - t_begin > 600")
    return exams.dropna(subset=FEATURES).sort_values("row_id")


def design(exams, reference):
    return (
        (exams[FEATURES] - reference[FEATURES].mean()) / reference[FEATURES].std(ddof=0)
    ).assign(intercept=1.0)


def test_weighted_softmax_regression_matches_mllib(spark):
    pdf = make_blobs()
    pdf["weight"] = len(pdf) / (3 * pdf["label"].map(pdf["label"].value_counts()))
    df = make_df(spark, pdf.assign(index=pdf["label"] - 1), 1)
    actual = (
        LogisticClassifier(inputCols=FEATURE_COLUMNS, cost=0.5, classWeight="balanced")
        .fit(df)
        .settings
    )
    mllib_model = LogisticRegression(
        labelCol="index",
        weightCol="weight",
        regParam=1 / (0.5 * len(pdf)),
        standardization=False,
        tol=1e-9,
    ).fit(
        VectorAssembler(inputCols=FEATURE_COLUMNS, outputCol="features").transform(df)
    )
    np.testing.assert_allclose(
        actual.coefficients, mllib_model.coefficientMatrix.toArray(), atol=1e-3
    )
    np.testing.assert_allclose(
        actual.intercepts, mllib_model.interceptVector.toArray(), atol=1e-3
    )


def test_multinomial_model_is_optimal_and_scores_new_exams(spark, hostile_dir):
    fitted = to_pandas(training.logreg_multinomial(spark, hostile_dir))
    exams = load_trainable_exams(hostile_dir)
    matrix = design(exams, exams)
    y_true = pd.get_dummies(exams["nsp"]).to_numpy()
    theta = (
        fitted.pivot(index="term", columns="nsp", values="coefficient")
        .loc[matrix.columns]
        .to_numpy()
    )
    weights = y_true @ (len(exams) / (3 * y_true.sum(axis=0)))
    probs = softmax(matrix.to_numpy() @ theta)
    gradient = matrix.to_numpy().T @ (weights[:, None] * (probs - y_true)) + np.vstack(
        [theta[:-1], np.zeros(3)]
    )
    assert np.abs(gradient).max() < 1e-4 and abs(theta[-1].sum()) < 1e-6
    assert fitted["objective"][0] == pytest.approx(
        -weights @ np.log(probs[y_true]) + (theta[:-1] ** 2).sum() / 2
    )
    assert set(fitted["n"]) == {len(exams)}

    new_exams = load(hostile_dir, "new_exams").sort_values("row_id")
    predictions = to_pandas(training.train_save_score(spark, hostile_dir), "row_id")
    assert list(predictions["is_scored"]) == list(
        new_exams[FEATURES].notna().all(axis=1)
    )
    np.testing.assert_allclose(
        predictions[PROBABILITY_COLUMNS],
        softmax(design(new_exams, exams).to_numpy() @ theta),
        atol=1e-6,
    )


def test_one_vs_rest_probabilities_match_newton_reference(spark, data_dir):
    exams = load_trainable_exams(data_dir)
    predictions = to_pandas(training.logreg_ovr(spark, data_dir), "row_id")
    matrix = design(exams, exams).to_numpy()
    penalty = np.diag([1.0] * 17 + [0.0])
    class_probs = []
    for label in (1, 2, 3):
        theta = np.zeros(18)
        for _ in range(60):
            probs = 1 / (1 + np.exp(-matrix @ theta))
            gradient = matrix.T @ (probs - (exams["nsp"] == label)) + penalty @ theta
            theta -= 0.5 * np.linalg.solve(
                (matrix.T * probs * (1 - probs)) @ matrix + penalty, gradient
            )
        class_probs.append(probs)
    np.testing.assert_allclose(
        predictions[PROBABILITY_COLUMNS],
        (class_probs / np.sum(class_probs, axis=0)).T,
        atol=1e-6,
    )
    assert list(predictions["predicted"]) == list(np.argmax(class_probs, axis=0) + 1)


def test_probabilities_stay_finite_for_extreme_feature_values(spark, data_dir):
    extreme_df = make_df(
        spark,
        {"row_id": [1, 2]} | dict.fromkeys(reversed(FEATURES), [1.7e308, -1.7e308]),
    )
    predictions = to_pandas(
        scoring.predict_exams(scoring.saved_linear(spark, data_dir), extreme_df)
    )
    assert list(predictions[PROBABILITY_COLUMNS].sum(axis=1, skipna=False)) == [1, 1]
