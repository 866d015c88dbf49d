"""Schema, class labels, valid ranges and shared row filters for the exam table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from tracegrade.functions.columns import as_double, present, require_columns

KEY_COLUMN = "row_id"
LABEL_COLUMN = "nsp"
RECORDING_COLUMN = "file_name"

# Key column for exams parsed from raw CSV lines.
LINE_ID_COLUMN = "line_id"

# Maps each label code to its fetal state.
CLASS_NAMES = {1: "Normal", 2: "Suspect", 3: "Pathologic"}
CLASSES = list(CLASS_NAMES)
NORMAL, SUSPECT, PATHOLOGIC = CLASSES

# A segment must be strictly longer than this to be used for training.
MIN_DURATION_SECONDS = 600

# Maps CSV and workbook headers to column names, in export order. Headers are case-sensitive: "b" is not "B".
HEADER_TO_COLUMN = {
    "FileName": "file_name",
    "Date": "exam_date",
    "SegFile": "seg_file",
    "b": "t_begin",
    "e": "t_end",
    "LBE": "lbe",
    "LB": "lb",
    "AC": "ac",
    "FM": "fm",
    "UC": "uc",
    "ASTV": "astv",
    "MSTV": "mstv",
    "ALTV": "altv",
    "MLTV": "mltv",
    "DL": "dl",
    "DS": "ds",
    "DP": "dp",
    "DR": "dr",
    "Width": "width",
    "Min": "hist_min",
    "Max": "hist_max",
    "Nmax": "nmax",
    "Nzeros": "nzeros",
    "Mode": "hist_mode",
    "Mean": "hist_mean",
    "Median": "hist_median",
    "Variance": "hist_variance",
    "Tendency": "tendency",
    "A": "pat_a",
    "B": "pat_b",
    "C": "pat_c",
    "D": "pat_d",
    "E": "pat_e",
    "AD": "pat_ad",
    "DE": "pat_de",
    "LD": "pat_ld",
    "FS": "pat_fs",
    "SUSP": "pat_susp",
    "CLASS": "pat_class",
    "NSP": "nsp",
}
COLUMN_TO_HEADER = {name: header for header, name in HEADER_TO_COLUMN.items()}

DATA_COLUMNS = list(COLUMN_TO_HEADER)
TEXT_COLUMNS = ["file_name", "exam_date", "seg_file"]
NUMERIC_COLUMNS = [name for name in DATA_COLUMNS if name not in TEXT_COLUMNS]
NON_LABEL_NUMERIC_COLUMNS = [name for name in NUMERIC_COLUMNS if name != LABEL_COLUMN]
TIME_COLUMNS = ["t_begin", "t_end"]

# Set by the expert who assigns the label, so they must be excluded from models to avoid target leakage.
LEAKING_COLUMNS = [name for name in DATA_COLUMNS if name.startswith("pat_")]
PATTERN_FLAGS = [name for name in LEAKING_COLUMNS if name != "pat_class"]

MEASUREMENT_COLUMNS = [
    name
    for name in NON_LABEL_NUMERIC_COLUMNS
    if name not in TIME_COLUMNS + LEAKING_COLUMNS
]

# Measurements used as model features; the others are constant, redundant or uninformative.
FEATURES = [
    "lb",
    "ac",
    "fm",
    "uc",
    "astv",
    "mstv",
    "altv",
    "mltv",
    "dl",
    "ds",
    "dp",
    "width",
    "hist_mode",
    "hist_mean",
    "hist_median",
    "hist_variance",
    "tendency",
]

# Measurements that hospital wards also record manually.
SHEET_MEASUREMENT_COLUMNS = [
    name for name in MEASUREMENT_COLUMNS if name not in ("lbe", "dr")
]

# Inclusive ranges outside which a reading is physiologically implausible.
PLAUSIBLE_RANGES = {
    "lb": (80, 200),
    "ac": (0, 10),
    "fm": (0, 50),
    "uc": (0, 20),
    "astv": (0, 100),
    "mstv": (0, 10),
    "mltv": (0, 10),
    "dl": (0, 10),
    "ds": (0, 10),
    "dp": (0, 10),
    "width": (0, 200),
    "hist_min": (50, 200),
    "hist_max": (80, 240),
    "nmax": (0, 100),
    "nzeros": (0, 100),
    "hist_mode": (50, 200),
    "hist_mean": (50, 200),
    "hist_median": (50, 200),
    "hist_variance": (0, 1000),
    "tendency": (-1, 1),
}

RECORD_SCHEMA = StructType(
    [
        StructField(name, StringType() if name in TEXT_COLUMNS else DoubleType())
        for name in DATA_COLUMNS
    ]
)


def duration() -> Column:
    """Return the segment duration in seconds, or null if the start or end time is missing."""
    return as_double("t_end") - as_double("t_begin")


def filter_labelled(exams_df: DataFrame) -> DataFrame:
    """Return exams that have a label, including those with an invalid label code."""
    require_columns(exams_df, [LABEL_COLUMN], "the label column")
    return exams_df.filter(present(LABEL_COLUMN))


def filter_long_labelled(exams_df: DataFrame) -> DataFrame:
    """Return labelled exams longer than ten minutes, used to compute statistics and fit preprocessing.

    CSV input already cleaned for training has no time columns and only long exams, so it skips the duration filter.
    """
    if LINE_ID_COLUMN in exams_df.columns and not set(TIME_COLUMNS) & set(
        exams_df.columns
    ):
        return filter_labelled(exams_df)
    require_columns(exams_df, TIME_COLUMNS, "the start and end of its segments")
    return filter_labelled(exams_df).filter(
        present(*TIME_COLUMNS) & (duration() > MIN_DURATION_SECONDS)
    )


def filter_valid_labels(exams_df: DataFrame) -> DataFrame:
    """Return exams labelled with one of the three classes, with the label cast to an integer."""
    require_columns(exams_df, [LABEL_COLUMN], "the label column")
    return exams_df.filter(col(LABEL_COLUMN).isin(CLASSES)).withColumn(
        LABEL_COLUMN, col(LABEL_COLUMN).try_cast("int")
    )


def select_trainable(exams_df: DataFrame) -> DataFrame:
    """Select the key, features and label of exams over ten minutes long with a valid label and no missing features."""
    require_columns(exams_df, FEATURES, "the features")
    return (
        filter_valid_labels(filter_long_labelled(exams_df))
        .filter(present(*FEATURES))
        .select(KEY_COLUMN, *FEATURES, LABEL_COLUMN)
    )
