"""Exam scoring and feature attribution with fitted models."""

from __future__ import annotations

import posixpath

from pyspark.ml import Model, PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_position, col, desc, element_at, lit, when

from tracegrade import exams as exam
from tracegrade.exams import CLASS_NAMES, CLASSES, FEATURES, KEY_COLUMN, LABEL_COLUMN
from tracegrade.features.bundle import FeatureBundleModel
from tracegrade.functions.labels import recode
from tracegrade.models import deployed
from tracegrade.models.base import PREDICTED, PROBABILITY, ClassifierModel
from tracegrade.operators import metrics
from tracegrade.operators.profile import add_missing_column_rows, with_rank
from tracegrade.runtime.bounds import create_local_df
from tracegrade.runtime.parallel import repartition_to_cores
from tracegrade.runtime.storage import checkpoint, exists
from tracegrade.solvers import shapley
from tracegrade.sources.sinks import OutputDirectory
from tracegrade.sources.tables import read_table

PROBABILITY_COLUMNS = [f"p{label}" for label in CLASSES]


def saved_linear(spark: SparkSession, data_dir: str) -> ClassifierModel:
    """Load the deployed linear classifier."""
    return deployed.load_linear(read_table(spark, data_dir, "saved_linear"), CLASSES)


def saved_forest(spark: SparkSession, data_dir: str) -> deployed.CompactForestModel:
    """Load the deployed forest model."""
    return deployed.load_forest(
        read_table(spark, data_dir, "saved_forest"), FEATURES, CLASSES, KEY_COLUMN
    )


def load_model(spark: SparkSession, location: str) -> Model:
    """Load a model from a saved pipeline, a best-model pointer table, or a table of linear weights or forest nodes."""
    if exists(spark, f"{location}/metadata"):
        return PipelineModel.load(location)
    model_df = spark.read.parquet(location)
    if "saved_as" in model_df.columns:
        if not (best_model_row := model_df.first()):
            raise ValueError(f"{location} names no model, because every rival failed.")
        return PipelineModel.load(
            posixpath.join(
                posixpath.dirname(location.rstrip("/")), best_model_row.saved_as
            )
        )
    if "term" in model_df.columns:
        return deployed.load_linear(model_df, CLASSES)
    return deployed.load_forest(model_df, FEATURES, CLASSES, KEY_COLUMN)


def get_input_columns(model: Model) -> list[str]:
    """Return the input columns of a model, or of a pipeline's first stage."""
    first_stage = model.stages[0] if isinstance(model, PipelineModel) else model
    settings = first_stage.settings
    return (
        [*settings.numericCols, *settings.categoricalCols]
        if isinstance(first_stage, FeatureBundleModel)
        else list(settings.inputCols)
    )


def add_predictions(model: Model, exams: DataFrame) -> DataFrame:
    """Add ``predicted``, ``class_name``, ``confidence`` and ``p1`` to ``p3``; all are null if an input value is missing.

    Classes unseen in training get probability 0. Fails fast if ``exams`` lacks an input column.
    """
    classes = (
        model.stages[-1] if isinstance(model, PipelineModel) else model
    ).settings.classes
    predicted = col(PREDICTED)
    probabilities = col(PROBABILITY)

    def get_class_probability(label: int) -> Column:
        return (
            probabilities[classes.index(label)]
            if label in classes
            else when(probabilities.isNotNull(), 0.0)
        )

    confidence = element_at(
        probabilities, array_position(lit(classes), predicted).cast("int")
    )
    derived_columns = {
        "class_name": recode(predicted, CLASS_NAMES),
        "confidence": confidence,
    }
    return model.transform(exams).withColumns(
        derived_columns
        | dict(zip(PROBABILITY_COLUMNS, map(get_class_probability, CLASSES)))
    )


def predict_exams(model: Model, exams: DataFrame) -> DataFrame:
    """Return each exam's key, predicted class, class name and class probabilities."""
    return add_predictions(model, exams).select(
        KEY_COLUMN, PREDICTED, "class_name", *PROBABILITY_COLUMNS
    )


def run_score_exams(
    exams: DataFrame, output: OutputDirectory, model: Model
) -> DataFrame:
    """Score exams with a saved model and write ``grades.parquet``."""
    return output.write_parquet("grades.parquet", predict_exams(model, exams))


def score_new_exams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score new exams with the deployed linear classifier."""
    return predict_exams(
        saved_linear(spark, data_dir), read_table(spark, data_dir, "new_exams")
    )


def forest_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score new exams with the deployed forest model."""
    predictions_df = add_predictions(
        saved_forest(spark, data_dir), read_table(spark, data_dir, "new_exams")
    )
    return predictions_df.select(
        KEY_COLUMN, PREDICTED, "confidence", *PROBABILITY_COLUMNS
    )


def split_array_by_class(
    array_col: str, prefix: str, classes: list[int] = CLASSES
) -> list[Column]:
    """Split an array column into one column per class, named ``<prefix><label>``."""
    return [
        col(array_col)[index].alias(f"{prefix}{label}")
        for index, label in enumerate(classes)
    ]


def _explain_new_exams(spark: SparkSession, data_dir: str) -> DataFrame:
    return saved_forest(spark, data_dir).attributions(
        repartition_to_cores(read_table(spark, data_dir, "new_exams"))
    )


def forest_attributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-feature Shapley values of the deployed forest's class probabilities for each new exam."""
    return _explain_new_exams(spark, data_dir).select(
        KEY_COLUMN, "feature", *split_array_by_class("phi", "phi")
    )


def attribution_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the deployed forest's features by mean absolute Shapley value."""
    mean_abs_df = shapley.importance(_explain_new_exams(spark, data_dir), len(CLASSES))
    all_features_df = add_missing_column_rows(
        mean_abs_df.withColumnRenamed("feature", "column_name"), FEATURES
    ).fillna(0, ["n"])
    renamed_df = all_features_df.withColumnRenamed("column_name", "feature")
    importance_df = renamed_df.select(
        "feature", "n", *split_array_by_class("mean_abs", "mean_abs_"), "importance"
    )
    return with_rank(importance_df, desc("importance"), "feature")


def saved_model_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate both deployed models on historical labelled exams and count pathologic exams misclassified as normal."""
    models = {
        "linear": saved_linear(spark, data_dir),
        "forest": saved_forest(spark, data_dir),
    }
    labelled_df = repartition_to_cores(
        exam.select_trainable(read_table(spark, data_dir, "exams"))
    )
    predictions_df = ClassifierModel.predict_together(
        list(models.values()), labelled_df, [LABEL_COLUMN]
    )
    confusion_df = checkpoint(
        metrics.confusion_counts(predictions_df, LABEL_COLUMN, PREDICTED, ["model_no"])
    ).coalesce(1)
    pathologic_as_normal_df = confusion_df.filter(
        f"y_true = {exam.PATHOLOGIC} AND y_pred = {exam.NORMAL}"
    )
    missed_counts_df = pathologic_as_normal_df.selectExpr("model_no", "n AS n_missed")
    return (
        create_local_df(spark, enumerate(models), "model_no int, model_name string")
        .join(metrics.overall_scores(confusion_df, ["model_no"]), "model_no", "left")
        .join(missed_counts_df, "model_no", "left")
        .fillna(0, ["n", "n_correct", "n_missed"])
        .select(
            "model_name",
            "n",
            "n_correct",
            "accuracy",
            "balanced_accuracy",
            "macro_f1",
            "n_missed",
        )
    )
