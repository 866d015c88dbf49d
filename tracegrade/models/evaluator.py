"""Spark ML evaluator for class-balanced metrics, for use with ``CrossValidator`` and other tuning tools."""

from __future__ import annotations

from pyspark.ml.evaluation import Evaluator
from pyspark.sql import DataFrame

from tracegrade.features.stage import NamedParam, PipelineStageMixin
from tracegrade.models.base import PREDICTED
from tracegrade.operators.metrics import confusion_counts, overall_scores


class ScoreEvaluator(Evaluator, PipelineStageMixin):
    """Compute class-balanced metrics. MLlib's evaluator weights classes by size, hiding errors on minority classes."""

    metricName = NamedParam(
        "balanced_accuracy, macro_f1 or accuracy", "balanced_accuracy"
    )
    labelCol = NamedParam("the label column", "label")
    predictionCol = NamedParam("the prediction column", PREDICTED)

    def _evaluate(self, dataset: DataFrame) -> float:
        counts = confusion_counts(
            dataset, self.settings.labelCol, self.settings.predictionCol
        )
        return overall_scores(counts).select(self.settings.metricName).first()[0]
