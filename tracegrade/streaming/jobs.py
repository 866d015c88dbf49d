"""Streaming jobs. Each resumes from its checkpoint when rerun with the same output directory.

None uses a watermark: exams arrive days late and writes are retried much later, and both must still be counted
correctly. The jobs that deduplicate therefore keep a small state entry for every distinct row.
"""

from __future__ import annotations

from pyspark.ml import Model
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, count_if, expr
from pyspark.sql.types import LongType, StructField, StructType

from tracegrade import exams as exam
from tracegrade.models.base import PREDICTED
from tracegrade.operators import metrics
from tracegrade.operators.cleaning import nan_to_null
from tracegrade.plans import scoring
from tracegrade.sources.sinks import OutputDirectory
from tracegrade.sources.tables import table_path
from tracegrade.streaming.repeats import content_digest, deduplicate_stream
from tracegrade.streaming.tables import (
    write_stream_append,
    write_stream_complete,
    read_stream,
)

EXAM_SCHEMA = StructType(
    [StructField(exam.KEY_COLUMN, LongType()), *exam.RECORD_SCHEMA]
)
NEW_EXAM_SCHEMA = (
    f"{exam.KEY_COLUMN} long, file_name string, seg_file string, recorded_at timestamp, received_at timestamp, "
    + ", ".join(
        f"{name} double" for name in [*exam.TIME_COLUMNS, *exam.MEASUREMENT_COLUMNS]
    )
)
PREDICTION_SCHEMA = "fit_id long, case_id long, fold int, y_true int, y_pred int"


def run_score_stream(
    arrivals: DataFrame, output: OutputDirectory, model: Model, follow: bool = False
) -> DataFrame:
    """Score exams as they arrive, appending to ``grades.parquet``."""
    return write_stream_append(
        scoring.predict_exams(model, arrivals), output, "grades.parquet", follow
    )


def run_clean_stream(
    exams: DataFrame, output: OutputDirectory, follow: bool = False
) -> DataFrame:
    """Append deduplicated labelled exams to ``labelled_exams.parquet``. Only row digests are kept in state."""
    labelled_df = nan_to_null(exam.filter_labelled(exams).select(exam.DATA_COLUMNS))
    deduplicated_df = deduplicate_stream(
        labelled_df.withColumn("_digest", content_digest(labelled_df)), ["_digest"]
    )
    return write_stream_append(
        deduplicated_df.drop("_digest"), output, "labelled_exams.parquet", follow
    )


def run_confusion_stream(
    predictions: DataFrame, output: OutputDirectory, follow: bool = False
) -> DataFrame:
    """Maintain ``confusion_counts.parquet`` per fit and fold, counting each case once per fit."""
    deduplicated_df = deduplicate_stream(
        predictions.filter(col("y_pred").isNotNull()), ["fit_id", "case_id"]
    )
    counts_df = metrics.confusion_counts(
        deduplicated_df, "y_true", "y_pred", ["fit_id", "fold"]
    )
    return write_stream_complete(counts_df, output, "confusion_counts.parquet", follow)


def run_daily_stream(
    arrivals: DataFrame, output: OutputDirectory, model: Model, follow: bool = False
) -> DataFrame:
    """Maintain ``daily_classes.parquet``: exam counts by UTC recording date and predicted class."""
    scored_df = scoring.add_predictions(
        model, arrivals.filter(col("recorded_at").isNotNull())
    )
    # Counting days from the epoch is independent of the session's time zone; a cast to date is not.
    recorded_day = expr(
        "date_from_unix_date(int(floor(unix_seconds(recorded_at) / 86400))) AS recorded_day"
    )
    daily_stats_df = (
        scored_df.filter(col(PREDICTED).isNotNull())
        .groupBy(recorded_day, PREDICTED)
        .agg(
            count("*").alias("n"),
            count_if(col("confidence") > metrics.HIGH_CONFIDENCE_THRESHOLD).alias(
                "n_confident"
            ),
            avg("confidence").alias("mean_confidence"),
        )
    )
    return write_stream_complete(
        daily_stats_df, output, "daily_classes.parquet", follow
    )


def _read_new_exams_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_stream(spark, table_path(data_dir, "new_exams"), NEW_EXAM_SCHEMA)


def stream_score_exams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all new exams through the deployed linear classifier and return their grades."""
    output = OutputDirectory.scratch(spark, "stream_score_exams")
    return run_score_stream(
        _read_new_exams_stream(spark, data_dir),
        output,
        scoring.saved_linear(spark, data_dir),
    )


def stream_clean_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the exam table and return the distinct labelled exams."""
    exams = read_stream(spark, table_path(data_dir, "exams"), EXAM_SCHEMA)
    return run_clean_stream(
        exams, OutputDirectory.scratch(spark, "stream_clean_distinct")
    )


def stream_confusion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the prediction log and return the confusion counts for each fit and fold."""
    predictions = read_stream(
        spark, table_path(data_dir, "predictions"), PREDICTION_SCHEMA
    )
    return run_confusion_stream(
        predictions, OutputDirectory.scratch(spark, "stream_confusion_counts")
    )


def stream_daily_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream new exams through the deployed linear classifier and count them by day and predicted class."""
    output = OutputDirectory.scratch(spark, "stream_daily_classes")
    return run_daily_stream(
        _read_new_exams_stream(spark, data_dir),
        output,
        scoring.saved_linear(spark, data_dir),
    )
