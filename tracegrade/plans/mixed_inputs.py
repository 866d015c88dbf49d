"""Model training and tuning on the numeric and categorical columns of a manually maintained sheet."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from tracegrade.exams import CLASS_NAMES, KEY_COLUMN, LABEL_COLUMN
from tracegrade.features.bundle import FeatureBundleModel, FeatureBundleEstimator
from tracegrade.features.numeric import IMPUTE, POWER, SCALE
from tracegrade.functions.columns import column
from tracegrade.functions.labels import recode
from tracegrade.models import selection
from tracegrade.models.base import PREDICTED, Classifier
from tracegrade.operators.splitting import stratified_split
from tracegrade.operators.text_sheets import get_column_roles
from tracegrade.plans import definitions
from tracegrade.plans.cleaning_jobs import repair_sheet
from tracegrade.plans.definitions import EXPERIMENT_SEED, NUM_FOLDS
from tracegrade.plans.scoring import PROBABILITY_COLUMNS, add_predictions
from tracegrade.plans.training import build_holdout_reports
from tracegrade.plans.tuning import compact_grid
from tracegrade.runtime.storage import materialize
from tracegrade.sources.sinks import OutputDirectory
from tracegrade.sources.tables import read_table

# The space avoids name collisions, since portable column names never contain one.
_FEATURE_PREFIX = "feature "


def _prepare_labelled_rows(
    sheet: DataFrame,
) -> tuple[DataFrame, FeatureBundleEstimator]:
    """Return the cleaned, label-encoded rows of the three known classes and a feature estimator for their columns."""
    cleaned_df, target_col, *_ = repair_sheet(sheet)
    roles = get_column_roles(cleaned_df, exclude=[KEY_COLUMN, target_col])
    label_code = recode(
        column(target_col), {name: label for label, name in CLASS_NAMES.items()}
    )
    labelled_df = cleaned_df.filter(label_code.isNotNull()).select(
        KEY_COLUMN,
        *map(column, roles.numeric + roles.categorical),
        label_code.alias(LABEL_COLUMN),
    )
    return labelled_df, FeatureBundleEstimator(
        numericCols=roles.numeric,
        categoricalCols=roles.categorical,
        steps=[IMPUTE, POWER, SCALE],
        labelCol=LABEL_COLUMN,
        outputPrefix=_FEATURE_PREFIX,
    )


def _with_feature_prefix(classifier: Classifier) -> Classifier:
    return classifier.copy({classifier.inputPrefix: _FEATURE_PREFIX})


def run_mixed_input_classifier(
    sheet: DataFrame, output: OutputDirectory, classifier: Classifier | None = None
) -> DataFrame:
    """Train and evaluate a classifier (logistic regression by default) on a sheet's numeric and categorical columns.

    Saves the fitted preprocessing as ``bundle`` and the full pipeline as ``model``. Writes ``predictions.parquet``.
    """
    labelled_df, bundle_estimator = _prepare_labelled_rows(sheet)
    split_df = materialize(
        stratified_split(labelled_df, LABEL_COLUMN, KEY_COLUMN, EXPERIMENT_SEED),
        "split",
    )
    bundle = FeatureBundleModel.load(
        output.save_model(
            "bundle", bundle_estimator.fit(split_df.filter("NOT is_test"))
        )
    )
    preprocessed_df = materialize(bundle.transform(split_df), "preprocessed")
    model = _with_feature_prefix(classifier or definitions.logreg()).fit(
        preprocessed_df.filter("NOT is_test")
    )
    output.save_model("model", PipelineModel([bundle, model]))
    predictions_df = add_predictions(model, preprocessed_df).select(
        KEY_COLUMN, LABEL_COLUMN, "is_test", PREDICTED, *PROBABILITY_COLUMNS
    )
    saved_predictions_df = output.write_parquet("predictions.parquet", predictions_df)
    output.publish(**build_holdout_reports(saved_predictions_df.filter("is_test")))
    return saved_predictions_df


def mixed_input_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the ward sheet's numeric and categorical columns and score the training and holdout rows."""
    sheet = read_table(spark, data_dir, "ward_sheet")
    return run_mixed_input_classifier(
        sheet, OutputDirectory.scratch(spark, "mixed_input_classifier")
    )


def run_mixed_input_search(
    sheet: DataFrame,
    output: OutputDirectory,
    candidates: Sequence[selection.Candidate] = (),
) -> DataFrame:
    """Cross-validate candidates on a sheet's numeric and categorical columns, refitting preprocessing per fold."""
    labelled_df, bundle_estimator = _prepare_labelled_rows(sheet)
    folds_df = selection.with_holdout_and_folds(
        labelled_df, LABEL_COLUMN, KEY_COLUMN, EXPERIMENT_SEED, NUM_FOLDS
    )
    prefixed_candidates = [
        candidate._replace(classifier=_with_feature_prefix(candidate.classifier))
        for candidate in candidates or compact_grid()
    ]
    return output.write_parquet(
        "candidates.parquet",
        selection.search_grid(
            bundle_estimator, prefixed_candidates, folds_df, LABEL_COLUMN, NUM_FOLDS
        ),
    )
