"""Exam classifiers and their hyperparameters."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Any

from pyspark.ml import Pipeline

from tracegrade.exams import FEATURES, KEY_COLUMN, LABEL_COLUMN
from tracegrade.features.numeric import CLIP, IMPUTE, POWER, SCALE, NumericPreprocessor
from tracegrade.models.base import Classifier
from tracegrade.models.boosting import BoostedTreesClassifier
from tracegrade.models.forest import RandomForestClassifier
from tracegrade.models.kernel_svm import KernelSvmClassifier
from tracegrade.models.logistic import LogisticClassifier
from tracegrade.solvers.training_set import BALANCED, UNWEIGHTED

# Random seeds for the main training workflow and for the experiments.
MAIN_SEED, EXPERIMENT_SEED = 40, 42

NUM_FOLDS = 5
SKEW_TOLERANT_STEPS = [IMPUTE, POWER, CLIP, SCALE]

_COMMON_PARAMS = {
    "inputCols": FEATURES,
    "labelCol": LABEL_COLUMN,
    "keyCol": KEY_COLUMN,
    "classWeight": BALANCED,
    "seed": MAIN_SEED,
}


def forest(**changes: Any) -> Classifier:
    """Build a random forest with no depth limit.

    In all of these factories, ``changes`` overrides the defaults and class weights are balanced unless noted.
    """
    return RandomForestClassifier(
        **_COMMON_PARAMS | {"numTrees": 600, "maxDepth": None} | changes
    )


def logreg(**changes: Any) -> Classifier:
    """Build a multinomial logistic regression classifier, the linear baseline."""
    return LogisticClassifier(**_COMMON_PARAMS | {"cost": 1.0} | changes)


def logreg_one_vs_rest(**changes: Any) -> Classifier:
    """Build an unweighted one-vs-rest logistic regression classifier."""
    return logreg(
        **{"strategy": "ovr", "classWeight": UNWEIGHTED, "maxIter": 10_000} | changes
    )


def svm(**changes: Any) -> Classifier:
    """Build an RBF-kernel SVM with gamma derived from the feature variance."""
    return KernelSvmClassifier(
        **_COMMON_PARAMS | {"cost": 1.0, "gamma": "scale"} | changes
    )


def boosted(**changes: Any) -> Classifier:
    """Build gradient-boosted trees with a low learning rate and 90% row and feature subsampling."""
    params = {
        "rounds": 800,
        "rate": 0.05,
        "maxDepth": 6,
        "rowShare": 0.9,
        "inputShare": 0.9,
        "l2": 1.0,
    }
    return BoostedTreesClassifier(**_COMMON_PARAMS | params | changes)


def histogram_boosted(**changes: Any) -> Classifier:
    """Build unweighted gradient-boosted trees with no subsampling, limited by leaf count rather than depth."""
    params = {
        "classWeight": UNWEIGHTED,
        "seed": EXPERIMENT_SEED,
        "maxBins": 255,
        "maxDepth": None,
        "maxLeaves": 31,
        "minLeafRows": 20,
        "minLeafCurvature": 1e-3,
        "curvatureFactor": 1.0,
    }
    return BoostedTreesClassifier(**_COMMON_PARAMS | params | changes)


# Candidate models for the main comparison, in tie-breaking order.
CANDIDATE_MODELS = {"forest": forest, "logreg": logreg, "svm": svm, "boosted": boosted}


def build_pipeline(classifier: Classifier, steps: Sequence[str] = (SCALE,)) -> Pipeline:
    """Chain feature preprocessing and the classifier in a pipeline so they are fitted and saved together."""
    preprocessor = NumericPreprocessor(
        inputCols=classifier.settings.inputCols, steps=list(steps)
    )
    return Pipeline(stages=[preprocessor, classifier])
