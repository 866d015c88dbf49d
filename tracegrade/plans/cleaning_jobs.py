"""Jobs that clean raw exams or a manually maintained sheet and write the result."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, when

from tracegrade import exams as exam
from tracegrade.exams import (
    CLASS_NAMES,
    DATA_COLUMNS,
    FEATURES,
    KEY_COLUMN,
    LABEL_COLUMN,
    MIN_DURATION_SECONDS,
    PLAUSIBLE_RANGES,
)
from tracegrade.functions.columns import column
from tracegrade.functions.headers import TARGET_CANDIDATES
from tracegrade.functions.labels import name_coded_label, name_typed_label
from tracegrade.operators import cleaning, profile, text_sheets
from tracegrade.operators.duplicates import count_repeats, drop_repeats
from tracegrade.plans.cleaning import data_columns
from tracegrade.plans.ingest import run_csv_scan
from tracegrade.runtime.bounds import create_local_df
from tracegrade.runtime.storage import materialize
from tracegrade.sources.sinks import OutputDirectory
from tracegrade.sources.tables import read_table

_COPY_COUNT_COL = "_copies"


def run_clean_for_training(lines: DataFrame, output: OutputDirectory) -> DataFrame:
    """Build the training table from raw CSV lines: features and label of labelled segments over ten minutes.

    Nulls and duplicates are reported but not removed. Writes ``training_table`` as CSV.
    """
    labelled_df = exam.filter_labelled(run_csv_scan(lines, output)).drop("file_id")
    cleaned_df = cleaning.keep_columns(
        exam.filter_long_labelled(labelled_df), ["line_id", *FEATURES, LABEL_COLUMN]
    )
    output.publish(
        {"training_table": cleaned_df},
        null_counts=profile.filled_counts(labelled_df, DATA_COLUMNS).select(
            "column_name", "n_missing"
        ),
        repeats=count_repeats(labelled_df, "line_id"),
        class_attrition=cleaning.attrition(
            labelled_df, LABEL_COLUMN, exam.duration(), MIN_DURATION_SECONDS
        ),
    )
    return cleaned_df


def clean_for_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training table built from the CSV export."""
    lines = read_table(spark, data_dir, "export_lines")
    return run_clean_for_training(
        lines, OutputDirectory.scratch(spark, "clean_for_training")
    )


def run_clean_complete_cases(exams: DataFrame, output: OutputDirectory) -> DataFrame:
    """Keep exams over ten minutes with no missing values. Writes the deduplicated raw table as ``distinct_exams``."""
    exams = exams.select(KEY_COLUMN, *DATA_COLUMNS)
    duration_minutes = (exam.duration() / 60).alias("duration_minutes")
    is_long = duration_minutes > MIN_DURATION_SECONDS / 60
    has_null = expr(" OR ".join(f"{name} IS NULL" for name in DATA_COLUMNS))
    deduped_df = materialize(
        drop_repeats(exams, KEY_COLUMN, _COPY_COUNT_COL), "distinct"
    )
    copy_count = col(_COPY_COUNT_COL)
    counts_df = deduped_df.agg(
        F.sum(copy_count).alias("n_rows"),
        F.sum(copy_count - 1).alias("n_repeated"),
        F.sum(when(has_null, copy_count)).alias("n_incomplete"),
        F.sum(when(~has_null & ~is_long, copy_count)).alias("n_complete_but_short"),
        F.sum(when(~has_null & is_long, copy_count)).alias("n_kept"),
    )
    output.publish(
        {"distinct_exams": deduped_df.drop(_COPY_COUNT_COL)},
        row_counts=counts_df.fillna(0),
    )
    return (
        cleaning.drop_null_rows(exams, "any", DATA_COLUMNS)
        .filter(is_long)
        .select(KEY_COLUMN, duration_minutes, *FEATURES, LABEL_COLUMN)
    )


def clean_complete_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the features, label and duration of exams longer than ten minutes with no missing values."""
    exams = read_table(spark, data_dir, "exams")
    return run_clean_complete_cases(
        exams, OutputDirectory.scratch(spark, "clean_complete_cases")
    )


def deduplicate_labelled(exams: DataFrame, count_as: str | None = None) -> DataFrame:
    """Deduplicate the labelled exams, keeping the first occurrence of each."""
    return drop_repeats(
        exam.filter_labelled(exams).select(KEY_COLUMN, *DATA_COLUMNS),
        KEY_COLUMN,
        count_as,
    )


def run_clean_labelled_distinct(exams: DataFrame, output: OutputDirectory) -> DataFrame:
    """Drop unlabelled and duplicate exams, keeping every column. Writes ``labelled_exams`` as CSV."""
    deduped_df = materialize(deduplicate_labelled(exams, _COPY_COUNT_COL), "distinct")
    duplicate_count_df = deduped_df.selectExpr(
        "'repeated' AS reason", f"coalesce(sum({_COPY_COUNT_COL} - 1), 0) AS n_removed"
    )
    unlabelled_count_df = profile.filled_counts(exams, [LABEL_COLUMN]).selectExpr(
        "'unlabelled'", "n_missing"
    )
    output.publish(
        {"labelled_exams": deduped_df.drop(_COPY_COUNT_COL)},
        removed_rows=duplicate_count_df.union(unlabelled_count_df).coalesce(1),
    )
    return deduped_df.drop(_COPY_COUNT_COL)


def clean_labelled_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated labelled exams."""
    exams = read_table(spark, data_dir, "exams")
    return run_clean_labelled_distinct(
        exams, OutputDirectory.scratch(spark, "clean_labelled_distinct")
    )


class RepairedSheet(NamedTuple):
    """A typed sheet that may still contain nulls, with its label column name and cleaning reports."""

    table: DataFrame
    target: str
    column_report: DataFrame
    row_report: DataFrame


def repair_sheet(sheet: DataFrame) -> RepairedSheet:
    """Infer a text sheet's types, normalize labels, deduplicate, nullify out-of-range values and clip outliers."""
    return repair_table(
        cleaning.normalize_names(sheet),
        sheet.columns,
        KEY_COLUMN,
        TARGET_CANDIDATES,
        PLAUSIBLE_RANGES,
    )


def repair_table(
    df: DataFrame,
    raw_names: Sequence[str],
    key: str,
    target_candidates: Sequence[str],
    ranges: Mapping[str, tuple],
) -> RepairedSheet:
    """Like :func:`repair_sheet`, for a table with normalized column names and a custom key, target candidates and ranges."""
    typed_df = text_sheets.infer_types(df)
    target = cleaning.find_target(
        typed_df.drop(key), target_candidates, guess=False
    ).name
    normalize_label = (
        name_typed_label
        if dict(typed_df.dtypes)[target] == "string"
        else name_coded_label
    )
    labelled_df = typed_df.withColumn(
        target, normalize_label(column(target), CLASS_NAMES)
    )
    deduped_df = materialize(
        drop_repeats(labelled_df, key, _COPY_COUNT_COL), "distinct"
    )

    coerced_df = text_sheets.coerce_numeric(
        deduped_df.drop(_COPY_COUNT_COL), list(ranges)
    )
    in_range_df = cleaning.nullify_out_of_range(coerced_df, ranges)
    winsorized_df = cleaning.winsorize(
        in_range_df, text_sheets.numeric_columns(in_range_df, exclude=[key])
    )

    dtypes = dict(winsorized_df.dtypes)
    column_report_rows = [
        (raw_name, name, dtypes.get(name, "dropped"))
        for raw_name, name in zip(raw_names, df.columns)
    ]
    return RepairedSheet(
        winsorized_df,
        target,
        create_local_df(
            df.sparkSession,
            column_report_rows,
            "raw_name string, column_name string, data_type string",
        ),
        deduped_df.selectExpr(
            "count(*) AS n_kept",
            f"coalesce(sum({_COPY_COUNT_COL} - 1), 0) AS n_repeats_removed",
        ),
    )


def export_sheet(
    imputed_df: DataFrame,
    columns: Sequence[str],
    repaired: RepairedSheet,
    output: OutputDirectory,
) -> DataFrame:
    """Write ``clean_sheet`` as CSV and Parquet, with cleaning reports, class counts and a null report for ``columns``."""
    cleaned_df = output.write_parquet("clean_sheet.parquet", imputed_df)
    output.publish(
        {"clean_sheet": cleaned_df},
        columns=repaired.column_report,
        rows=repaired.row_report,
        class_counts=profile.class_counts(cleaned_df, repaired.target),
        most_missing=profile.top_missing_columns(
            profile.filled_counts(cleaned_df, columns)
        ),
    )
    return cleaned_df


def run_clean_for_export(sheet: DataFrame, output: OutputDirectory) -> DataFrame:
    """Repair a hand-kept sheet and fill its gaps. Writes ``clean_sheet`` as CSV and ``clean_sheet.parquet``."""
    repaired = repair_sheet(sheet)
    imputed_df = text_sheets.impute_median_and_mode(
        repaired.table, exclude=[KEY_COLUMN, repaired.target]
    )
    return export_sheet(imputed_df, data_columns(imputed_df), repaired, output)


def clean_for_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned ward sheet in long format, since its schema depends on the data."""
    sheet = read_table(spark, data_dir, "ward_sheet")
    cleaned_df = run_clean_for_export(
        sheet, OutputDirectory.scratch(spark, "clean_for_export")
    )
    return profile.unpivot_cells(cleaned_df, data_columns(cleaned_df), [KEY_COLUMN])
