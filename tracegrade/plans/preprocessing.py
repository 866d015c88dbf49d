"""Preprocessing steps that are fitted on training rows only and then applied to other rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, expr, inline, lit, posexplode, struct

from tracegrade.exams import FEATURES, KEY_COLUMN, LABEL_COLUMN, filter_long_labelled
from tracegrade.features.bundle import FeatureBundleModel, FeatureBundleEstimator
from tracegrade.features.categorical import CategoryEncoder, CategoryModel
from tracegrade.features.numeric import (
    CLIP,
    IMPUTE,
    POWER,
    SCALE,
    NumericModel,
    NumericPreprocessor,
)
from tracegrade.features.power import fit_powers
from tracegrade.functions.columns import column, number_sql
from tracegrade.operators.frequencies import Frequencies
from tracegrade.operators.splitting import stratified_split
from tracegrade.operators.text_sheets import get_column_roles
from tracegrade.plans.cleaning_jobs import repair_sheet
from tracegrade.plans.definitions import EXPERIMENT_SEED, SKEW_TOLERANT_STEPS
from tracegrade.runtime.bounds import create_local_df
from tracegrade.sources.sinks import OutputDirectory
from tracegrade.sources.tables import read_table

SHEET_CATEGORIES = ["ward", "monitor_type"]

_CELL_SCHEMA = "struct<column_name: string, category: string, num_value: double>"


def _fit_preprocessor(spark: SparkSession, data_dir: str, *steps: str) -> NumericModel:
    train_df = filter_long_labelled(read_table(spark, data_dir, "exams"))
    return NumericPreprocessor(inputCols=FEATURES, steps=list(steps)).fit(train_df)


def _prepare_new_exams(spark: SparkSession, data_dir: str, *steps: str) -> DataFrame:
    model = _fit_preprocessor(spark, data_dir, *steps)
    return model.transform(read_table(spark, data_dir, "new_exams")).select(
        KEY_COLUMN, *model.feature_names
    )


def standard_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize new exams using the training mean and standard deviation."""
    return _prepare_new_exams(spark, data_dir, SCALE)


def iqr_clip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clip the features of new exams to the IQR bounds of the training exams."""
    return _prepare_new_exams(spark, data_dir, CLIP)


def yeo_johnson_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply a Yeo-Johnson transform, fitted on the training exams, to new exams."""
    return _prepare_new_exams(spark, data_dir, POWER)


def preprocess_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute, power-transform, clip and standardize new exams for use as model input."""
    return _prepare_new_exams(spark, data_dir, *SKEW_TOLERANT_STEPS)


def impute_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing values in new exams with the training medians and count the imputed values per exam."""
    missing_count = expr(
        " + ".join(f"int({number_sql(name)} IS NULL)" for name in FEATURES)
    )
    new_exams_df = read_table(spark, data_dir, "new_exams").withColumn(
        "gaps_before", missing_count
    )
    imputed_df = _fit_preprocessor(spark, data_dir, IMPUTE).transform(new_exams_df)
    return imputed_df.select(
        KEY_COLUMN, *FEATURES, (col("gaps_before") - missing_count).alias("n_filled")
    )


def yeo_johnson_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fitted Yeo-Johnson lambda and its log-likelihood for each feature."""
    frequencies = Frequencies.of(
        filter_long_labelled(read_table(spark, data_dir, "exams")), FEATURES
    ).stored()
    rows = [
        (name, fit.n, fit.power, fit.log_likelihood)
        for name, fit in fit_powers(frequencies).items()
    ]
    return create_local_df(
        spark,
        rows,
        "feature string, n long, lambda_value double, log_likelihood double",
    )


def _fit_category_encoder(sheet: DataFrame) -> CategoryModel:
    return CategoryEncoder(inputCols=SHEET_CATEGORIES).fit(
        sheet.filter(col(LABEL_COLUMN).isNotNull())
    )


def impute_most_frequent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute the ward sheet's missing categorical values with the mode of the labelled rows."""
    sheet = read_table(spark, data_dir, "ward_sheet")
    model = _fit_category_encoder(sheet)
    return sheet.select(
        KEY_COLUMN, *[model.filled(name).alias(name) for name in SHEET_CATEGORIES]
    )


def impute_one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute and one-hot encode the ward sheet's categories in long format; unseen values encode as all zeros."""
    sheet = read_table(spark, data_dir, "ward_sheet")
    model = _fit_category_encoder(sheet)
    encoded_structs = [
        struct(
            lit(name).alias("column_name"),
            model.known(name).alias("categories"),
            col(name).alias("flags"),
        )
        for name in SHEET_CATEGORIES
    ]
    return (
        model.transform(sheet)
        .select(KEY_COLUMN, inline(array(*encoded_structs)))
        .select("*", posexplode("categories").alias("category_no", "category"))
        .selectExpr(
            KEY_COLUMN,
            "column_name",
            "category_no",
            "category",
            "int(flags[category_no]) AS is_set",
        )
    )


def fit_and_save_bundle(
    df: DataFrame, target_col: str, key_col: str, output: OutputDirectory
) -> tuple[DataFrame, FeatureBundleModel]:
    """Split a cleaned table, fit ``bundle`` on the training rows and save it. Return the split and reloaded bundle."""
    roles = get_column_roles(df, exclude=[key_col, target_col])
    split_df = stratified_split(df, target_col, key_col, EXPERIMENT_SEED)
    bundle_estimator = FeatureBundleEstimator(
        numericCols=roles.numeric,
        categoricalCols=roles.categorical,
        labelCol=target_col,
    )
    return split_df, FeatureBundleModel.load(
        output.save_model(
            "bundle", bundle_estimator.fit(split_df.filter("NOT is_test"))
        )
    )


def run_preprocess_bundle(sheet: DataFrame, output: OutputDirectory) -> DataFrame:
    """Clean and split a sheet, fit preprocessing on its training rows and save it as ``bundle``.

    Returns one row per input cell, transformed by the reloaded bundle: a standardized value, or a category and its index.
    """
    cleaned_df, target_col, *_ = repair_sheet(sheet)
    split_df, bundle = fit_and_save_bundle(cleaned_df, target_col, KEY_COLUMN, output)

    encoder = bundle.categorical
    cells = [(name, lit(None), column(name)) for name in bundle.settings.numericCols]
    cells += [
        (name, encoder.filled(name), encoder.position(name))
        for name in bundle.settings.categoricalCols
    ]
    cell_array = array(
        *[struct(lit(name), *fields).cast(_CELL_SCHEMA) for name, *fields in cells]
    ).cast(f"array<{_CELL_SCHEMA}>")
    return (
        bundle.numeric.transform(split_df)
        .select(
            KEY_COLUMN, column(target_col).alias("label"), "is_test", inline(cell_array)
        )
        .select(KEY_COLUMN, "column_name", "label", "is_test", "category", "num_value")
    )


def preprocess_bundle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preprocess the ward sheet's input columns with a saved and reloaded feature bundle."""
    sheet = read_table(spark, data_dir, "ward_sheet")
    return run_preprocess_bundle(
        sheet, OutputDirectory.scratch(spark, "preprocess_bundle")
    )
