"""Tests for behaviour shared by all classifiers, regardless of algorithm."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder

from tests.support import (
    make_blobs,
    make_df,
    macro_recall,
    rows,
    run_queries_concurrently,
    to_pandas,
)
from tracegrade.models.evaluator import ScoreEvaluator
from tracegrade.models.logistic import LogisticClassifier
from tracegrade.plans import training

FEATURE_COLUMNS = ["x0", "x1", "x2", "x3"]


def test_invalid_training_data_raises_descriptive_errors(spark):
    classifier = LogisticClassifier(inputCols=FEATURE_COLUMNS)
    pdf = make_blobs()
    with pytest.raises(ValueError, match="no labelled rows"):
        classifier.fit(make_df(spark, pdf.assign(label=math.nan)))
    with pytest.raises(ValueError, match="missing input"):
        classifier.fit(make_df(spark, pdf.assign(x0=pdf["x0"].where(pdf.index > 0))))


MIN_RECALL = {
    training.boosted_softmax: 0.85,
    training.boosted_histogram: 0.85,
    training.random_forest: 0.85,
    training.svm_rbf: 0.84,
    training.power_logreg_holdout: 0.8,
}


@pytest.fixture(scope="module")
def graded_exams(spark, larger_data_dir):
    return run_queries_concurrently(spark, larger_data_dir, MIN_RECALL)


@pytest.mark.parametrize("query, least_recall", MIN_RECALL.items())
def test_exam_models_generalize_to_held_out_exams(graded_exams, query, least_recall):
    predictions = graded_exams[query].result().to_pandas()
    held_out = predictions[predictions["is_test"]]
    assert (
        predictions["row_id"].is_unique
        and len(held_out) == math.ceil(len(predictions) / 5) > 1000
    )
    np.testing.assert_allclose(
        predictions[["p1", "p2", "p3"]].sum(axis=1, skipna=False), 1
    )
    assert macro_recall(held_out["nsp"], held_out["predicted"]) > least_recall


@pytest.mark.parametrize("method", ["bootstrap", "smote"])
def test_resampling_applies_to_fit_but_not_transform(spark, method):
    df = make_df(spark, make_blobs())
    model = LogisticClassifier(inputCols=FEATURE_COLUMNS, resampling=method).fit(df)
    assert model.settings.trainingRows == 3 * 300 and model.transform(df).count() == 440


def test_spark_ml_cross_validator_can_tune_a_classifier(spark):
    classifier = LogisticClassifier(inputCols=FEATURE_COLUMNS)
    grid = ParamGridBuilder().addGrid(classifier.cost, [1e-5, 1.0]).build()
    cv = CrossValidator(
        estimator=classifier,
        estimatorParamMaps=grid,
        evaluator=ScoreEvaluator(),
        numFolds=2,
    )
    strong_reg_score, weak_reg_score = cv.fit(make_df(spark, make_blobs())).avgMetrics
    assert strong_reg_score == pytest.approx(1 / 3) and weak_reg_score > 0.8
