"""Standalone cleaning steps for previewing their effect before running a full job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr, lit

from tracegrade import exams as exam
from tracegrade.exams import (
    CLASS_NAMES,
    DATA_COLUMNS,
    KEY_COLUMN,
    LABEL_COLUMN,
    PLAUSIBLE_RANGES,
    NON_LABEL_NUMERIC_COLUMNS,
    SHEET_MEASUREMENT_COLUMNS,
)
from tracegrade.functions.columns import as_double
from tracegrade.functions.labels import name_coded_label, name_typed_label, recode
from tracegrade.operators import cleaning, duplicates, filling, profile, text_sheets
from tracegrade.sources.tables import read_table


def data_columns(df: DataFrame) -> list[str]:
    """Return all column names except the key column."""
    return [name for name in df.columns if name != KEY_COLUMN]


def column_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer from their values which ward sheet columns are empty, numeric, categorical or free text."""
    sheet = read_table(spark, data_dir, "ward_sheet")
    return text_sheets.infer_roles(sheet, data_columns(sheet), LABEL_COLUMN)


def top_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten ward sheet columns with the most nulls or missing-value tokens."""
    sheet = read_table(spark, data_dir, "ward_sheet")
    columns = data_columns(sheet)
    return profile.top_missing_columns(
        profile.filled_counts(
            text_sheets.nullify_missing_tokens(sheet, columns), columns
        )
    )


def coerce_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the ward sheet's measurement columns to double. Unparseable values become null."""
    sheet = read_table(spark, data_dir, "ward_sheet").select(
        KEY_COLUMN, *SHEET_MEASUREMENT_COLUMNS
    )
    return text_sheets.coerce_numeric(sheet, SHEET_MEASUREMENT_COLUMNS)


def missing_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace missing-value tokens in the ward sheet with null."""
    sheet = read_table(spark, data_dir, "ward_sheet")
    return text_sheets.nullify_missing_tokens(sheet, data_columns(sheet))


def tidy_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop spacer columns and blank rows from the ward sheet."""
    return cleaning.clean_table(
        read_table(spark, data_dir, "ward_sheet"), key=KEY_COLUMN
    )


def infer_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the ward sheet's non-empty columns after casting the mostly numeric ones to double."""
    typed_df = text_sheets.infer_types(read_table(spark, data_dir, "ward_sheet"))
    return profile.unpivot_cells(typed_df, data_columns(typed_df), [KEY_COLUMN])


def normalize_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map the coded exam labels and manually entered ward sheet labels to a class name for every row."""
    label_exprs = {
        "exams": name_coded_label(col(LABEL_COLUMN), CLASS_NAMES),
        "ward_sheet": name_typed_label(col(LABEL_COLUMN), CLASS_NAMES),
    }
    exam_labels_df, sheet_labels_df = (
        read_table(spark, data_dir, table).select(
            lit(table).alias("source_table"), KEY_COLUMN, label_expr.alias("label")
        )
        for table, label_expr in label_exprs.items()
    )
    return exam_labels_df.union(sheet_labels_df)


def recode_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the integer label, zero-based class index and class name of each exam with a valid label."""
    label = col(LABEL_COLUMN)
    return exam.filter_valid_labels(read_table(spark, data_dir, "exams")).select(
        KEY_COLUMN,
        LABEL_COLUMN,
        (label - 1).alias("class_index"),
        recode(label, CLASS_NAMES).alias("class_name"),
    )


def duration_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep labelled exams longer than ten minutes, add their duration, and drop metadata and label-leaking columns."""
    filtered_df = exam.filter_long_labelled(
        read_table(spark, data_dir, "exams")
    ).withColumn("duration", exam.duration())
    return cleaning.nan_to_null(
        cleaning.drop_columns(
            filtered_df, exam.TEXT_COLUMNS + exam.TIME_COLUMNS + exam.LEAKING_COLUMNS
        )
    )


def drop_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop all-null rows and deduplicate the exams, recording each row's occurrence count in ``n_copies``."""
    non_empty_df = cleaning.drop_null_rows(
        read_table(spark, data_dir, "exams"), "all", DATA_COLUMNS
    )
    return duplicates.drop_repeats(
        non_empty_df.select(KEY_COLUMN, *DATA_COLUMNS), KEY_COLUMN, "n_copies"
    )


def plausible_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nullify out-of-range values in the range-checked measurements and count them per exam."""
    measurements_df = read_table(spark, data_dir, "exams").select(
        KEY_COLUMN, *PLAUSIBLE_RANGES
    )
    return cleaning.nullify_out_of_range(
        measurements_df, PLAUSIBLE_RANGES, count_as="n_nulled"
    )


def winsorize_iqr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clip every numeric column except the label to its IQR outlier bounds."""
    return cleaning.winsorize(
        read_table(spark, data_dir, "exams").select(
            KEY_COLUMN, *NON_LABEL_NUMERIC_COLUMNS
        ),
        NON_LABEL_NUMERIC_COLUMNS,
    )


def fill_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing measurements with the column median, for tools that cannot handle missing values."""
    return text_sheets.impute_median_and_mode(
        read_table(spark, data_dir, "exams").select(
            KEY_COLUMN, *exam.MEASUREMENT_COLUMNS
        ),
        exclude=[KEY_COLUMN],
    )


def fill_forward_backward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill, then backfill, the numeric columns in export order. Labels are never filled."""
    exams = read_table(spark, data_dir, "exams").select(
        KEY_COLUMN, *exam.NUMERIC_COLUMNS
    )
    return filling.fill_forward_backward(exams, NON_LABEL_NUMERIC_COLUMNS, KEY_COLUMN)


def duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each duplicate exam with the key of its first occurrence."""
    return duplicates.list_repeats(
        read_table(spark, data_dir, "exams").select(KEY_COLUMN, *DATA_COLUMNS),
        KEY_COLUMN,
    )


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows each cleaning rule would remove, overall and from the pathologic minority class."""
    null_conditions = [f"{name} IS NULL" for name in DATA_COLUMNS]
    rules = {
        "no_label": col(LABEL_COLUMN).isNull(),
        "any_null": expr(" OR ".join(null_conditions)),
        "all_null": expr(" AND ".join(null_conditions)),
        "duration": ~coalesce(exam.duration() > exam.MIN_DURATION_SECONDS, lit(False)),
    }
    exams = read_table(spark, data_dir, "exams")
    is_pathologic = as_double(LABEL_COLUMN) == exam.PATHOLOGIC
    audit_df = cleaning.audit_rules(exams, DATA_COLUMNS, rules, watched=is_pathologic)
    return audit_df.withColumnRenamed("n_watched_removed", "n_pathologic_removed")
