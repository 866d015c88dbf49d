"""Splitting, resampling, class weighting and label encoding of exams for training."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tracegrade import exams as exam
from tracegrade.exams import (
    CLASS_NAMES,
    FEATURES,
    KEY_COLUMN,
    LABEL_COLUMN,
    RECORDING_COLUMN,
)
from tracegrade.features.numeric import NumericPreprocessor
from tracegrade.functions.labels import recode
from tracegrade.operators import encoding, resampling, splitting
from tracegrade.operators.cleaning import nan_to_null
from tracegrade.plans.definitions import EXPERIMENT_SEED, NUM_FOLDS, MAIN_SEED
from tracegrade.sources.sinks import OutputDirectory
from tracegrade.sources.tables import read_table


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the labelled exams 80/20 with exact stratification by class."""
    labelled_df = exam.filter_labelled(read_table(spark, data_dir, "exams")).select(
        KEY_COLUMN, LABEL_COLUMN
    )
    return splitting.stratified_split(
        labelled_df, LABEL_COLUMN, KEY_COLUMN, MAIN_SEED, quota_as="class_test_rows"
    )


def stratified_kfold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the labelled exams to five shuffled folds, stratified by class."""
    labelled_df = exam.filter_labelled(read_table(spark, data_dir, "exams")).select(
        KEY_COLUMN, LABEL_COLUMN
    )
    return splitting.stratified_folds(
        labelled_df, LABEL_COLUMN, KEY_COLUMN, MAIN_SEED, NUM_FOLDS
    )


def group_kfold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign five evenly sized folds grouped by recording, so related segments cannot leak into validation."""
    labelled_df = exam.filter_labelled(read_table(spark, data_dir, "exams")).select(
        KEY_COLUMN, RECORDING_COLUMN
    )
    return splitting.grouped_folds(labelled_df, RECORDING_COLUMN, KEY_COLUMN, NUM_FOLDS)


def shuffle_rows(
    spark: SparkSession, data_dir: str, seed: int = EXPERIMENT_SEED
) -> DataFrame:
    """Return a reproducible random ordering of all exams."""
    return splitting.shuffle_rows(
        read_table(spark, data_dir, "exams").select(KEY_COLUMN), KEY_COLUMN, seed
    )


def bootstrap_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each class with replacement to the size of the majority class."""
    labelled_df = nan_to_null(
        exam.filter_valid_labels(read_table(spark, data_dir, "exams")).select(
            KEY_COLUMN, *FEATURES, LABEL_COLUMN
        )
    )
    return resampling.bootstrap_balance(
        labelled_df, LABEL_COLUMN, KEY_COLUMN, EXPERIMENT_SEED
    ).select(LABEL_COLUMN, "draw_no", KEY_COLUMN, *FEATURES)


def smote_oversample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SMOTE samples, in standardized units, that bring minority classes up to the majority class size."""
    train_df = exam.select_trainable(read_table(spark, data_dir, "exams"))
    scaled_df = (
        NumericPreprocessor(inputCols=FEATURES).fit(train_df).transform(train_df)
    )
    return resampling.generate_smote_samples(
        scaled_df, FEATURES, LABEL_COLUMN, KEY_COLUMN, EXPERIMENT_SEED
    )


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the row count and balanced weight of each class in the training exams."""
    return encoding.balanced_weights(
        exam.filter_long_labelled(read_table(spark, data_dir, "exams")), LABEL_COLUMN
    )


def sample_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each training exam with its balanced class weight."""
    train_df = exam.filter_long_labelled(read_table(spark, data_dir, "exams")).select(
        KEY_COLUMN, LABEL_COLUMN
    )
    return encoding.with_balanced_weights(train_df, LABEL_COLUMN)


def run_label_encode(exams: DataFrame, output: OutputDirectory) -> DataFrame:
    """Encode the label and pattern as zero-based codes and write each codebook to Parquet for decoding."""
    encoded_df = exams
    for label_col, code_col in {
        LABEL_COLUMN: "nsp_code",
        "pat_class": "pattern_code",
    }.items():
        codebook_df = output.write_parquet(
            f"{code_col}.parquet", encoding.codebook(exams, label_col, code_col)
        )
        encoded_df = encoding.encode(encoded_df, codebook_df)
    return encoded_df.select(
        KEY_COLUMN,
        "nsp_code",
        "pattern_code",
        recode(col(LABEL_COLUMN), CLASS_NAMES).alias("class_name"),
    )


def label_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each exam's label and pattern as consecutive codes and add its class name."""
    return run_label_encode(
        read_table(spark, data_dir, "exams"),
        OutputDirectory.scratch(spark, "label_encode"),
    )
