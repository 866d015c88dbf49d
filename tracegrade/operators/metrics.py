"""Classification metrics. All except the confidence summary are derived from a small table of confusion counts.

``by`` lists the grouping columns that identify an evaluation, such as the model and the fold.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    avg,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    expr,
    inline,
    lit,
    struct,
    try_divide,
)

from tracegrade.functions.labels import recode
from tracegrade.functions.numeric import ratio_or_zero

HIGH_CONFIDENCE_THRESHOLD = 0.8
CLASS_SCORE_COLUMNS = ["precision_score", "recall_score", "f1_score"]


def confusion_counts(
    df: DataFrame, actual: str, predicted: str, by: Sequence[str] = ()
) -> DataFrame:
    """Return ``(*by, y_true, y_pred, n)`` counts for rows with a non-null prediction."""
    prediction = col(predicted).cast(df.schema[actual].dataType)
    pairs = df.select(*by, col(actual).alias("y_true"), prediction.alias("y_pred"))
    return (
        pairs.filter(col("y_pred").isNotNull())
        .groupBy(*pairs.columns)
        .agg(count("*").alias("n"))
    )


def confusion_matrix(
    counts: DataFrame, labels: Sequence[Any], by: Sequence[str] = ()
) -> DataFrame:
    """Return the count for every pair of ``labels``, including zeros, and its ``share`` of the actual class."""
    cells = counts.groupBy(*by).agg(
        collect_list(struct("y_true", "y_pred", "n")).alias("cells")
    )
    exploded_labels = explode(lit(list(labels)))
    label_pairs = cells.withColumn("y_true", exploded_labels).withColumn(
        "y_pred", exploded_labels
    )
    n = expr(
        "coalesce(get(filter(cells, it -> it.y_true = y_true AND it.y_pred = y_pred), 0).n, 0)"
    )
    share = try_divide("n", F.sum("n").over(Window.partitionBy(*by, "y_true")))
    return label_pairs.withColumn("n", n).drop("cells").withColumn("share", share)


def class_scores(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute counts, precision, recall and F1 for each actual or predicted ``label``, treating 0/0 as 0."""
    stacked = counts.selectExpr(
        *by,
        "stack(2, y_true, n, 0L, IF(y_true = y_pred, n, 0L), y_pred, 0L, n, 0L) AS (label, actual, predicted, correct)",
    )
    totals = stacked.groupBy(*by, "label").agg(
        *[F.sum(name).alias(f"n_{name}") for name in ("actual", "predicted", "correct")]
    )
    return totals.withColumns(
        {
            "precision_score": ratio_or_zero("n_correct", "n_predicted"),
            "recall_score": ratio_or_zero("n_correct", "n_actual"),
            "f1_score": expr("2 * n_correct / (n_actual + n_predicted)"),
        }
    )


def overall_scores(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute counts, accuracy, balanced accuracy over the actual classes and macro F1 over all observed classes."""
    totals = (
        class_scores(counts, by)
        .groupBy(*by)
        .agg(
            F.sum("n_actual").alias("n"),
            F.sum("n_correct").alias("n_correct"),
            expr("avg(IF(n_actual > 0, recall_score, NULL)) AS balanced_accuracy"),
            avg("f1_score").alias("macro_f1"),
        )
    )
    return totals.selectExpr(
        *by,
        "n",
        "n_correct",
        "n - n_correct AS n_wrong",
        "n_correct / n AS accuracy",
        "balanced_accuracy",
        "macro_f1",
    )


def accuracy_by_class(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return ``(*by, y_true, n, n_correct, accuracy)`` for each class with at least one sample."""
    totals = counts.groupBy(*by, "y_true").agg(
        F.sum("n").alias("n"), expr("sum(IF(y_true = y_pred, n, 0)) AS n_correct")
    )
    return totals.withColumn("accuracy", col("n_correct") / col("n"))


def classification_report(
    counts: DataFrame, class_names: Mapping[Any, str], by: Sequence[str] = ()
) -> DataFrame:
    """Return one row per class, then ``macro avg``, ``weighted avg`` and ``accuracy`` (in the F1 column)."""

    def build_row(name: Column, scores: Sequence[Column], support: Column) -> Column:
        score_columns = [
            score.cast("double").alias(alias)
            for score, alias in zip(scores, CLASS_SCORE_COLUMNS)
        ]
        return struct(name.alias("line_name"), *score_columns, support.alias("support"))

    label = col("label")
    n_actual = col("n_actual")
    n_total = F.sum("n_actual")
    class_row = build_row(
        coalesce(recode(label, class_names), label.cast("string")),
        list(map(col, CLASS_SCORE_COLUMNS)),
        n_actual,
    )
    summary_rows = array(
        build_row(lit("macro avg"), list(map(avg, CLASS_SCORE_COLUMNS)), n_total),
        build_row(
            lit("weighted avg"),
            [F.sum(col(score) * n_actual) / n_total for score in CLASS_SCORE_COLUMNS],
            n_total,
        ),
        build_row(
            lit("accuracy"),
            [lit(None), lit(None), F.sum("n_correct") / n_total],
            n_total,
        ),
    )
    report_rows = concat(array_sort(collect_list(class_row)), summary_rows)
    return (
        class_scores(counts, by)
        .groupBy(*by)
        .agg(report_rows.alias("lines"))
        .select(*by, inline("lines"))
    )


def confidence_summary(
    df: DataFrame,
    confidence: Column,
    is_correct: Column,
    by: Sequence[str] = (),
    threshold: float = HIGH_CONFIDENCE_THRESHOLD,
) -> DataFrame:
    """Compute mean confidence, overall accuracy and the accuracy of predictions with confidence above ``threshold``."""
    predictions = df.select(
        *by, confidence.alias("confidence"), is_correct.alias("correct")
    ).dropna(subset=["confidence"])
    is_high_confidence = col("confidence") > threshold
    totals = predictions.groupBy(*by).agg(
        count("*").alias("n"),
        count_if("correct").alias("n_correct"),
        avg("confidence").alias("mean_confidence"),
        count_if(is_high_confidence).alias("n_high"),
        count_if(is_high_confidence & col("correct")).alias("n_high_correct"),
    )
    return totals.withColumns(
        {
            "accuracy": try_divide("n_correct", "n"),
            "high_accuracy": try_divide("n_high_correct", "n_high"),
        }
    )
