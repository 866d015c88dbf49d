"""Evaluation of previous runs from their logged predictions.

Retried writes leave duplicate rows in the log, so every report first deduplicates to one row per fit and case.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col

from tracegrade.exams import CLASS_NAMES, CLASSES
from tracegrade.operators import leaderboard, metrics
from tracegrade.operators.leaderboard import HOLDOUT
from tracegrade.plans.definitions import CANDIDATE_MODELS
from tracegrade.runtime.bounds import broadcast_if_small
from tracegrade.runtime.storage import checkpoint
from tracegrade.sources.sinks import OutputDirectory
from tracegrade.sources.tables import read_table

CASE_COLUMNS = ["fit_id", "case_id", "fold", "y_true", "y_pred"]


def _confusion_counts_by_fold(predictions: DataFrame) -> DataFrame:
    """Compute confusion counts per fit and fold, repartitioned by ``fit_id`` so scoring needs no further shuffle."""
    deduped_df = predictions.select(CASE_COLUMNS).distinct()
    return metrics.confusion_counts(
        deduped_df, "y_true", "y_pred", ["fit_id", "fold"]
    ).repartition("fit_id")


def _filter_holdout(predictions: DataFrame) -> DataFrame:
    return predictions.filter(col("fold") == HOLDOUT)


def _holdout_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return _confusion_counts_by_fold(
        _filter_holdout(read_table(spark, data_dir, "predictions"))
    )


def _filter_by_fits(predictions: DataFrame, fits: DataFrame) -> DataFrame:
    return predictions.join(
        broadcast_if_small(fits.select("fit_id")), "fit_id", "left_semi"
    )


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each fit's holdout confusion matrix, as counts and normalized by actual class."""
    return metrics.confusion_matrix(
        _holdout_counts(spark, data_dir), CLASSES, ["fit_id"]
    )


def fold_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each fit's accuracy, balanced accuracy and macro F1 on every fold and on its holdout set."""
    return metrics.overall_scores(
        _confusion_counts_by_fold(read_table(spark, data_dir, "predictions")),
        ["fit_id", "fold"],
    )


def labels_present(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the actual and predicted classes in each fit's holdout set, over which its metrics are averaged."""
    scores_df = metrics.class_scores(_holdout_counts(spark, data_dir), ["fit_id"])
    return scores_df.select("fit_id", "label", "n_actual", "n_predicted")


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each fit's holdout precision, recall, F1 and support per class, with their averages."""
    return metrics.classification_report(
        _holdout_counts(spark, data_dir), CLASS_NAMES, ["fit_id"]
    )


def accuracy_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each fit's holdout accuracy per actual class."""
    return metrics.accuracy_by_class(_holdout_counts(spark, data_dir), ["fit_id"])


def confidence_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each fit's mean confidence in the predicted class and its accuracy on high-confidence predictions."""
    holdout_df = _filter_holdout(read_table(spark, data_dir, "predictions"))
    confidence_df = holdout_df.selectExpr(
        "fit_id",
        "case_id",
        "get(probs, y_pred - 1) AS confidence",
        "y_pred = y_true AS correct",
    )
    summary_df = metrics.confidence_summary(
        confidence_df.distinct(), col("confidence"), col("correct"), ["fit_id"]
    )
    return summary_df.select(
        "fit_id", "n", "mean_confidence", "n_high", "n_high_correct", "high_accuracy"
    )


def run_prediction_comparison(
    predictions: DataFrame, fits: DataFrame, output: OutputDirectory
) -> DataFrame:
    """Pivot holdout predictions by candidate model, alongside the true label. Writes ``prediction_comparison`` as CSV."""
    candidates_df = broadcast_if_small(
        fits.filter("run_kind = 'compare'").select("fit_id", "run_id", "model_name")
    )
    holdout_df = _filter_holdout(predictions).join(candidates_df, "fit_id")
    comparison_df = checkpoint(
        leaderboard.side_by_side(
            holdout_df,
            ["run_id", "case_id"],
            "model_name",
            list(CANDIDATE_MODELS),
            "fit_id",
        )
    )
    output.write_csv("prediction_comparison", comparison_df)
    return comparison_df


def prediction_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each candidate model's prediction for every holdout case in the comparison runs."""
    predictions = read_table(spark, data_dir, "predictions")
    fits = read_table(spark, data_dir, "model_fits")
    return run_prediction_comparison(
        predictions, fits, OutputDirectory.scratch(spark, "prediction_comparison")
    )


def run_model_leaderboard(
    predictions: DataFrame, fits: DataFrame, output: OutputDirectory
) -> DataFrame:
    """Rank the fits that have holdout scores within each comparison run. Writes ``leaderboard`` as CSV."""
    candidates_df = fits.filter("run_kind = 'compare'").select(
        "run_id", "fit_id", "model_name"
    )
    scores_df = metrics.overall_scores(
        _confusion_counts_by_fold(_filter_by_fits(predictions, candidates_df)),
        ["fit_id", "fold"],
    )
    summary_df = leaderboard.summarize_folds(scores_df, ["fit_id"]).filter(
        "test_accuracy IS NOT NULL"
    )
    ranked_df = leaderboard.rank_models(
        candidates_df.join(summary_df, "fit_id"), "fit_id", within=["run_id"]
    )
    leaderboard_df = checkpoint(
        ranked_df.selectExpr(
            *candidates_df.columns,
            *summary_df.columns[1:],
            "place",
            "place = 1 AS is_best",
        )
    )
    output.write_csv("leaderboard", leaderboard_df)
    return leaderboard_df


def model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the leaderboard for each comparison run, with the best model flagged."""
    predictions = read_table(spark, data_dir, "predictions")
    fits = read_table(spark, data_dir, "model_fits")
    return run_model_leaderboard(
        predictions, fits, OutputDirectory.scratch(spark, "model_leaderboard")
    )


def search_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best candidate per model family in each hyperparameter search, ranked best first."""
    fits = read_table(spark, data_dir, "model_fits").filter("run_kind = 'search'")
    cv_predictions_df = _filter_by_fits(
        read_table(spark, data_dir, "predictions").filter(col("fold") > HOLDOUT), fits
    )
    scores_df = metrics.overall_scores(
        _confusion_counts_by_fold(cv_predictions_df), ["fit_id", "fold"]
    )
    candidates_df = fits.join(
        scores_df.groupBy("fit_id").agg(avg("balanced_accuracy").alias("best_score")),
        "fit_id",
    )
    best_df = leaderboard.best_per_family(
        candidates_df, "model_name", "best_score", "fit_id", within=["run_id"]
    )
    return best_df.select(
        "run_id",
        "model_name",
        "n_candidates",
        "fit_id",
        "best_score",
        "params",
        "place",
    )
