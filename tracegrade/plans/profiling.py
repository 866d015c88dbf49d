"""Exam data profiling: completeness, distributions, and associations between measurements and the label."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc_nulls_last

from tracegrade import exams as exam
from tracegrade.exams import (
    DATA_COLUMNS,
    FEATURES,
    KEY_COLUMN,
    LABEL_COLUMN,
    MEASUREMENT_COLUMNS,
    NUMERIC_COLUMNS,
    filter_labelled,
    filter_long_labelled,
)
from tracegrade.operators import (
    cleaning,
    correlation,
    information,
    profile,
    rank_correlation,
)
from tracegrade.operators.frequencies import Frequencies
from tracegrade.operators.histograms import histogram
from tracegrade.plans.cleaning_jobs import deduplicate_labelled
from tracegrade.runtime.bounds import create_local_df
from tracegrade.runtime.parallel import run_concurrently
from tracegrade.runtime.storage import checkpoint, materialize
from tracegrade.sources.sinks import OutputDirectory
from tracegrade.sources.tables import read_table

# Column subsets used by the reports.
DISCRETE_COLUMNS = [
    "file_name",
    "exam_date",
    "ds",
    "dp",
    "tendency",
    "pat_class",
    "nsp",
]
SIGNAL_MEASURES = ["lbe", "lb", "ac", "fm", "uc", "astv", "mstv", "mltv", "dl"]
KEY_MEASURES = ["lb", "astv", "ac", "ds"]
RARE_EVENTS = ["ds", "dp", *exam.PATTERN_FLAGS]

BINS_PER_CLASS = 30


def _read_exams(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "exams")


def _frequencies_by_class(
    spark: SparkSession, data_dir: str, columns: list[str]
) -> Frequencies:
    return Frequencies.of(
        filter_labelled(_read_exams(spark, data_dir)), columns, [LABEL_COLUMN]
    )


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count and each column's data type, non-null count and null count."""
    return profile.filled_counts(_read_exams(spark, data_dir), DATA_COLUMNS)


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return null counts for the columns that have missing values among labelled exams."""
    counts_df = profile.filled_counts(
        filter_labelled(_read_exams(spark, data_dir)), DATA_COLUMNS
    )
    return counts_df.filter("n_missing > 0").select("column_name", "n_missing")


def head_rows(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """Return the first ``n`` exams in export order."""
    return profile.first_rows(
        _read_exams(spark, data_dir).select(KEY_COLUMN, *DATA_COLUMNS), KEY_COLUMN, n
    )


def distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct label codes in ascending order, to help detect invalid ones."""
    return profile.distinct_values(_read_exams(spark, data_dir), LABEL_COLUMN)


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sorted values of the label and the discrete columns, with counts and proportions."""
    return profile.value_counts(_read_exams(spark, data_dir), DISCRETE_COLUMNS)


def describe_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean, standard deviation, min, max and exact quartiles of each numeric column."""
    return profile.describe(
        Frequencies.of(_read_exams(spark, data_dir), NUMERIC_COLUMNS)
    )


def describe_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an approximate profile using sketches, whose cost is independent of column cardinality."""
    return profile.describe_approx(_read_exams(spark, data_dir), DATA_COLUMNS)


def describe_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's moments on the training exams, to identify those that need a power transform."""
    moments_df = profile.describe_shape(
        Frequencies.of(filter_long_labelled(_read_exams(spark, data_dir)), FEATURES)
    )
    return moments_df.withColumnRenamed("column_name", "feature")


def feature_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each measurement's range, mean, standard deviation and distinct count on labelled exams."""
    return profile.describe_variety(
        Frequencies.of(
            filter_labelled(_read_exams(spark, data_dir)), MEASUREMENT_COLUMNS
        )
    )


def describe_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics for each measurement per class."""
    return profile.describe(_frequencies_by_class(spark, data_dir, MEASUREMENT_COLUMNS))


def count_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count non-null values per column and class, to show whether missingness depends on the label."""
    non_label_columns = [name for name in DATA_COLUMNS if name != LABEL_COLUMN]
    counts_df = profile.filled_counts(
        filter_labelled(_read_exams(spark, data_dir)), non_label_columns, [LABEL_COLUMN]
    )
    return counts_df.select(LABEL_COLUMN, "column_name", "n_rows", "n_filled")


def crosstab_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate the label against rare decelerations and the pattern flags, including zero counts."""
    return profile.crosstab(_frequencies_by_class(spark, data_dir, RARE_EVENTS))


def class_attrition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the exams dropped and retained per class by the ten-minute duration filter."""
    return cleaning.attrition(
        filter_labelled(_read_exams(spark, data_dir)),
        LABEL_COLUMN,
        exam.duration(),
        exam.MIN_DURATION_SECONDS,
    )


def histogram_fd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of each measurement on the training exams, using Freedman-Diaconis binning."""
    return histogram(
        Frequencies.of(
            filter_long_labelled(_read_exams(spark, data_dir)), MEASUREMENT_COLUMNS
        )
    )


def histogram_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of each signal measurement per class, binned over that class's range."""
    bins_df = histogram(
        _frequencies_by_class(spark, data_dir, SIGNAL_MEASURES), BINS_PER_CLASS
    )
    return bins_df.withColumn("bin_no", col("bin_no").cast("int"))


def box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quartiles, whiskers and outlier counts of the key measurements per class."""
    return profile.box_statistics(
        _frequencies_by_class(spark, data_dir, KEY_MEASURES)
    ).drop("n_distinct")


def pearson_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise Pearson correlations of the non-label numeric columns, to identify redundant ones."""
    return correlation.pearson_matrix(
        _read_exams(spark, data_dir), exam.NON_LABEL_NUMERIC_COLUMNS
    )


def spearman_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise Spearman correlations of the features and the label."""
    return rank_correlation.spearman_matrix(
        filter_long_labelled(_read_exams(spark, data_dir)),
        [*FEATURES, LABEL_COLUMN],
        KEY_COLUMN,
    )


def spearman_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's Spearman correlation with the label."""
    frequencies = Frequencies.of(
        filter_long_labelled(_read_exams(spark, data_dir)), FEATURES, [LABEL_COLUMN]
    ).stored()
    return rank_correlation.spearman_with_label(frequencies).withColumnRenamed(
        "column_name", "feature"
    )


def mutual_information(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank features by mutual information with the label, which also captures non-monotonic relationships."""
    mutual_info_df = information.mutual_information(
        filter_long_labelled(_read_exams(spark, data_dir)),
        FEATURES,
        LABEL_COLUMN,
        KEY_COLUMN,
    )
    feature_scores_df = mutual_info_df.withColumnRenamed("column_name", "feature")
    return profile.with_rank(
        feature_scores_df, desc_nulls_last("information"), "feature"
    )


def feature_screening(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each measurement's null, distinct and outlier counts, label correlation and most correlated measurement."""
    exams = filter_long_labelled(_read_exams(spark, data_dir))
    frequencies, most_correlated_df = run_concurrently(
        spark,
        [
            Frequencies.of(exams, MEASUREMENT_COLUMNS, [LABEL_COLUMN]).stored,
            lambda: checkpoint(
                correlation.closest_columns(
                    correlation.pearson_matrix(exams, MEASUREMENT_COLUMNS)
                )
            ),
        ],
    )
    null_counts_df = (
        frequencies.counts.filter("value IS NULL")
        .groupBy("column_name")
        .agg(F.sum("n").alias("n_missing"))
    )
    return (
        rank_correlation.spearman_with_label(frequencies)
        .join(null_counts_df, "column_name", "left")
        .join(
            profile.box_statistics(frequencies.pooled(), slack=1e-9),
            "column_name",
            "left",
        )
        .join(
            most_correlated_df.withColumnRenamed("column_a", "column_name"),
            "column_name",
            "left",
        )
        .selectExpr(
            "column_name",
            "coalesce(n_missing, 0) AS n_missing",
            "coalesce(n_distinct, 0) AS n_distinct",
            "coalesce(n_low + n_high, 0) AS n_outliers",
            "spearman AS label_spearman",
            "column_b AS closest_measure",
            "pearson AS closest_pearson",
        )
    )


def run_exploration_report(exams: DataFrame, output: OutputDirectory) -> DataFrame:
    """Profile the deduplicated, labelled exams, write the tables to ``reports/`` and return an index of them."""
    deduplicated_df = materialize(deduplicate_labelled(exams), "distinct")
    class_frequencies = Frequencies.of(
        deduplicated_df, NUMERIC_COLUMNS, [LABEL_COLUMN]
    ).stored()
    report_builders = {
        "table_profile": partial(profile.filled_counts, deduplicated_df, DATA_COLUMNS),
        "class_counts": partial(profile.class_counts, deduplicated_df, LABEL_COLUMN),
        "class_attrition": partial(
            cleaning.attrition,
            deduplicated_df,
            LABEL_COLUMN,
            exam.duration(),
            exam.MIN_DURATION_SECONDS,
        ),
        "column_statistics": partial(
            profile.describe_shape, class_frequencies.pooled()
        ),
        "measure_variety": partial(
            profile.describe_variety,
            class_frequencies.only(MEASUREMENT_COLUMNS).pooled(),
        ),
        "statistics_by_class": partial(
            profile.describe, class_frequencies.only(MEASUREMENT_COLUMNS)
        ),
        "box_statistics": partial(
            profile.box_statistics, class_frequencies.only(KEY_MEASURES)
        ),
        "histograms": partial(
            histogram, class_frequencies.only(MEASUREMENT_COLUMNS).pooled()
        ),
        "histograms_by_class": partial(
            histogram, class_frequencies.only(SIGNAL_MEASURES), BINS_PER_CLASS
        ),
        "crosstabs": partial(profile.crosstab, class_frequencies.only(RARE_EVENTS)),
        "spearman_with_label": partial(
            rank_correlation.spearman_with_label,
            class_frequencies.only(MEASUREMENT_COLUMNS),
        ),
        "pearson": partial(
            correlation.pearson_matrix, deduplicated_df, exam.NON_LABEL_NUMERIC_COLUMNS
        ),
        "spearman": partial(
            rank_correlation.spearman_matrix,
            deduplicated_df,
            [*FEATURES, LABEL_COLUMN],
            KEY_COLUMN,
        ),
    }

    def write_report(name: str) -> tuple[str, int, str]:
        report_df = checkpoint(report_builders[name]())
        output.publish(**{name: report_df})
        return name, report_df.count(), ", ".join(report_df.columns)

    index_rows = run_concurrently(
        exams.sparkSession,
        [partial(write_report, name) for name in report_builders],
        len(report_builders),
    )
    index_df = create_local_df(
        exams.sparkSession,
        index_rows,
        "report_name string, n_rows long, column_names string",
    )
    output.publish({"index": index_df})
    return index_df


def exploration_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all exploratory report tables and return their index."""
    return run_exploration_report(
        _read_exams(spark, data_dir),
        OutputDirectory.scratch(spark, "exploration_report"),
    )
