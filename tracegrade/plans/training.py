"""Single-model training jobs."""

from __future__ import annotations

from pyspark.ml import Estimator, PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, lit

from tracegrade import exams as exam
from tracegrade.exams import CLASS_NAMES, CLASSES, FEATURES, KEY_COLUMN, LABEL_COLUMN
from tracegrade.functions.columns import present
from tracegrade.models import selection
from tracegrade.models.base import PREDICTED, Classifier
from tracegrade.models.deployed import INTERCEPT
from tracegrade.models.logistic import LinearModel
from tracegrade.operators import metrics
from tracegrade.operators.profile import class_counts
from tracegrade.operators.resampling import BOOTSTRAP, rebalance
from tracegrade.operators.splitting import stratified_folds, stratified_split
from tracegrade.plans import definitions
from tracegrade.plans.cleaning_jobs import deduplicate_labelled
from tracegrade.plans.definitions import (
    EXPERIMENT_SEED,
    NUM_FOLDS,
    MAIN_SEED,
    SKEW_TOLERANT_STEPS,
    build_pipeline,
)
from tracegrade.plans.scoring import PROBABILITY_COLUMNS, add_predictions
from tracegrade.runtime.bounds import create_local_df
from tracegrade.runtime.parallel import repartition_to_cores
from tracegrade.runtime.storage import checkpoint, materialize
from tracegrade.sources.sinks import OutputDirectory
from tracegrade.sources.tables import read_table

# The bedside model uses only these variability and deceleration features.
BEDSIDE_MEASURES = ["mstv", "mltv", "ac", "dl", "dp"]


def _read_trainable_exams(spark: SparkSession, data_dir: str) -> DataFrame:
    return exam.select_trainable(read_table(spark, data_dir, "exams"))


def select_imputable_exams(exams: DataFrame, *extra_columns: str) -> DataFrame:
    """Select the key, features and label of long exams with valid labels, for models that impute missing features."""
    return exam.filter_valid_labels(exam.filter_long_labelled(exams)).select(
        KEY_COLUMN, *FEATURES, LABEL_COLUMN, *extra_columns
    )


def build_holdout_reports(predictions: DataFrame) -> dict[str, DataFrame]:
    """Build the overall metrics, classification report and confusion matrix from test set predictions."""
    counts = checkpoint(
        metrics.confusion_counts(predictions, LABEL_COLUMN, PREDICTED)
    ).coalesce(1)
    return {
        "holdout_scores": metrics.overall_scores(counts),
        "classification_report": metrics.classification_report(counts, CLASS_NAMES),
        "confusion_matrix": metrics.confusion_matrix(counts, CLASSES),
    }


def _get_iteration_counts(spark: SparkSession, model: LinearModel) -> DataFrame:
    iteration_counts = zip(model.settings.classes, model.settings.iterations)
    return create_local_df(
        spark, iteration_counts, f"{LABEL_COLUMN} int, iterations int"
    )


def logreg_multinomial(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit class-weighted softmax regression on all trainable exams and return its standardized coefficients."""
    settings = (
        build_pipeline(definitions.logreg())
        .fit(_read_trainable_exams(spark, data_dir))
        .stages[-1]
        .settings
    )
    coefficient_rows = [
        (label, term, coefficient, settings.trainingRows, settings.objective)
        for label, coefficients, intercept in zip(
            settings.classes, settings.coefficients, settings.intercepts
        )
        for term, coefficient in zip(
            [*settings.inputCols, INTERCEPT], [*coefficients, intercept]
        )
    ]
    return create_local_df(
        spark,
        coefficient_rows,
        f"{LABEL_COLUMN} int, term string, coefficient double, n long, objective double",
    )


def run_logreg_ovr(exams: DataFrame, output: OutputDirectory) -> DataFrame:
    """Fit one-vs-rest logistic regression, publish per-class iteration counts and score the trainable exams."""
    train_df = exam.select_trainable(exams)
    model = build_pipeline(definitions.logreg_one_vs_rest()).fit(train_df)
    output.publish(
        iterations=_get_iteration_counts(exams.sparkSession, model.stages[-1])
    )
    return add_predictions(model, train_df).select(
        KEY_COLUMN, LABEL_COLUMN, PREDICTED, *PROBABILITY_COLUMNS
    )


def logreg_ovr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one-vs-rest class probabilities for every trainable exam."""
    return run_logreg_ovr(
        read_table(spark, data_dir, "exams"),
        OutputDirectory.scratch(spark, "logreg_ovr"),
    )


def _train_and_predict(estimator: Estimator, df: DataFrame, seed: int) -> DataFrame:
    """Fit on a stratified 80% training split and score all rows."""
    split_df = stratified_split(df, LABEL_COLUMN, KEY_COLUMN, seed)
    materialized_df = materialize(split_df, "split")
    model = estimator.fit(materialized_df.filter("NOT is_test"))
    return add_predictions(model, repartition_to_cores(materialized_df)).select(
        KEY_COLUMN, LABEL_COLUMN, "is_test", PREDICTED, *PROBABILITY_COLUMNS
    )


def _holdout_predictions(
    spark: SparkSession, data_dir: str, classifier: Classifier
) -> DataFrame:
    return _train_and_predict(
        build_pipeline(classifier),
        _read_trainable_exams(spark, data_dir),
        classifier.settings.seed,
    )


def random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return training and holdout predictions from a class-weighted random forest with 600 trees."""
    return _holdout_predictions(spark, data_dir, definitions.forest())


def svm_rbf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return training and holdout predictions from a class-weighted SVM with an RBF kernel."""
    return _holdout_predictions(spark, data_dir, definitions.svm())


def boosted_softmax(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return training and holdout predictions from 800 rounds of class-weighted gradient boosting."""
    return _holdout_predictions(spark, data_dir, definitions.boosted())


def boosted_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return training and holdout predictions from 300 rounds of unweighted gradient boosting with shallow trees."""
    classifier = definitions.histogram_boosted(rate=0.1, maxDepth=3, rounds=300, l2=1.0)
    return _holdout_predictions(spark, data_dir, classifier)


def run_power_logreg_holdout(exams: DataFrame, output: OutputDirectory) -> DataFrame:
    """Fit logistic regression with skew-tolerant preprocessing and publish its holdout metrics."""
    estimator = build_pipeline(definitions.logreg(), SKEW_TOLERANT_STEPS)
    predictions = _train_and_predict(
        estimator, select_imputable_exams(exams), EXPERIMENT_SEED
    )
    saved_predictions = output.write_parquet("predictions.parquet", predictions)
    output.publish(**build_holdout_reports(saved_predictions.filter("is_test")))
    return saved_predictions


def power_logreg_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return training and holdout predictions from the skew-tolerant baseline, allowing missing features."""
    exams = read_table(spark, data_dir, "exams")
    return run_power_logreg_holdout(
        exams, OutputDirectory.scratch(spark, "power_logreg_holdout")
    )


def run_cross_validate(
    exams: DataFrame, output: OutputDirectory, classifier: Classifier | None = None
) -> DataFrame:
    """Run stratified 5-fold cross-validation (logistic regression by default); fold 0 holds the mean scores."""
    folds_df = materialize(
        stratified_folds(
            exam.select_trainable(exams), LABEL_COLUMN, KEY_COLUMN, MAIN_SEED, NUM_FOLDS
        ),
        "folds",
    )
    fold_scores = selection.cross_validate(
        build_pipeline(classifier or definitions.logreg()),
        folds_df,
        LABEL_COLUMN,
        NUM_FOLDS,
    )
    output.publish(folds=fold_scores.coalesce(1))
    mean_scores = fold_scores.agg(
        lit(0).alias("fold"), *[avg(score).alias(score) for score in selection.SCORES]
    )
    return fold_scores.drop("error_text").unionByName(
        mean_scores, allowMissingColumns=True
    )


def cross_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate logistic regression, refitting the scaler and weights for each fold."""
    return run_cross_validate(
        read_table(spark, data_dir, "exams"),
        OutputDirectory.scratch(spark, "cross_validate"),
    )


def run_train(
    exams: DataFrame, output: OutputDirectory, classifier: Classifier | None = None
) -> str:
    """Fit a scaler and classifier on all trainable exams, save the pipeline as ``model`` and return its path."""
    return output.save_model(
        "model",
        build_pipeline(classifier or definitions.logreg()).fit(
            exam.select_trainable(exams)
        ),
    )


def train_save_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain on historical exams, save and reload the model, then score the new exams."""
    model_path = run_train(
        read_table(spark, data_dir, "exams"),
        OutputDirectory.scratch(spark, "train_save_score"),
    )
    predictions = add_predictions(
        PipelineModel.load(model_path), read_table(spark, data_dir, "new_exams")
    )
    return predictions.select(
        KEY_COLUMN,
        col(PREDICTED).isNotNull().alias("is_scored"),
        PREDICTED,
        *PROBABILITY_COLUMNS,
    )


def run_balanced_ovr_confidence(exams: DataFrame, output: OutputDirectory) -> DataFrame:
    """Fit the bedside model on class-balanced data and report the accuracy of its high-confidence predictions.

    The holdout is split off before resampling to prevent data leakage. Class 0 aggregates all test rows.
    """
    valid_df = exam.filter_valid_labels(
        deduplicate_labelled(exams.filter(present(*BEDSIDE_MEASURES)))
    )
    materialized_df = materialize(
        valid_df.select(KEY_COLUMN, *BEDSIDE_MEASURES, LABEL_COLUMN), "usable"
    )
    split_df = stratified_split(
        materialized_df, LABEL_COLUMN, KEY_COLUMN, EXPERIMENT_SEED
    )
    train_df = split_df.filter("NOT is_test")
    balanced_df = rebalance(
        train_df, BOOTSTRAP, BEDSIDE_MEASURES, LABEL_COLUMN, KEY_COLUMN, EXPERIMENT_SEED
    )
    model = build_pipeline(
        definitions.logreg_one_vs_rest(inputCols=BEDSIDE_MEASURES)
    ).fit(balanced_df)
    predictions = checkpoint(
        add_predictions(model, split_df.filter("is_test")).select(
            LABEL_COLUMN, PREDICTED, "confidence"
        )
    )
    output.publish(
        classes_before_balancing=class_counts(train_df, LABEL_COLUMN),
        classes_after_balancing=class_counts(balanced_df, LABEL_COLUMN),
        iterations=_get_iteration_counts(exams.sparkSession, model.stages[-1]),
        **build_holdout_reports(predictions),
    )
    exploded_df = predictions.selectExpr(
        f"explode(array(0, {LABEL_COLUMN})) AS line",
        "confidence",
        f"{PREDICTED} = {LABEL_COLUMN} AS correct",
    )
    return metrics.confidence_summary(
        exploded_df, col("confidence"), col("correct"), ["line"]
    ).selectExpr(
        f"line AS {LABEL_COLUMN}",
        "n AS n_test",
        "n_correct",
        "accuracy",
        "mean_confidence",
        "n_high",
        "n_high_correct",
        "high_accuracy",
    )


def balanced_ovr_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bedside model's holdout accuracy and confidence, per class and overall."""
    exams = read_table(spark, data_dir, "exams")
    return run_balanced_ovr_confidence(
        exams, OutputDirectory.scratch(spark, "balanced_ovr_confidence")
    )
