"""Preprocessing for numeric and categorical columns, bundled with the fitted state needed for inference."""

from __future__ import annotations

from pyspark.ml import Estimator, Model
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, concat, lit, transform

from tracegrade.features.categorical import CategoryEncoder, CategoryModel
from tracegrade.features.numeric import IMPUTE, SCALE, NumericModel, NumericPreprocessor
from tracegrade.features.stage import NamedParam, PipelineStageMixin
from tracegrade.functions.columns import column, as_double_array, require_columns
from tracegrade.operators.frequencies import count_class_sizes
from tracegrade.runtime.parallel import run_concurrently


class _BundleParams(PipelineStageMixin):
    numericCols = NamedParam("the numeric input columns", [])
    categoricalCols = NamedParam("the categorical input columns", [])
    steps = NamedParam("the steps that numeric columns pass", [IMPUTE, SCALE])
    labelCol = NamedParam("the target column", "label")
    outputCol = NamedParam(
        "the feature vector to add, which any Spark ML estimator accepts", "features"
    )
    outputPrefix = NamedParam(
        "if set, a numbered column per feature replaces the vector, as this package's models want"
    )


class FeatureBundleEstimator(Estimator, _BundleParams):
    """Fits the numeric preprocessor and the categorical encoder, and records the sorted target classes."""

    def _fit(self, dataset: DataFrame) -> FeatureBundleModel:
        settings = self.settings
        require_columns(dataset, [settings.labelCol], "the label column")
        numeric_model, category_model, class_sizes = run_concurrently(
            dataset.sparkSession,
            [
                lambda: NumericPreprocessor(
                    inputCols=settings.numericCols, steps=settings.steps
                ).fit(dataset),
                lambda: CategoryEncoder(inputCols=settings.categoricalCols).fit(
                    dataset
                ),
                lambda: count_class_sizes(dataset, settings.labelCol),
            ],
        )
        return FeatureBundleModel(
            **vars(settings),
            **vars(category_model.settings),
            learned=numeric_model.settings.learned,
            classes=list(class_sizes),
        )


class FeatureBundleModel(Model, _BundleParams):
    """Adds a feature vector of the transformed numeric columns followed by the one-hot encoded categories."""

    learned = NamedParam("per step, the numbers learned for each numeric column")
    categories = NamedParam("the sorted training categories of each categorical column")
    commonest = NamedParam("the value that fills the gaps of each categorical column")
    classes = NamedParam("the sorted classes of the target")

    @property
    def numeric(self) -> NumericModel:
        settings = self.settings
        return NumericModel(
            inputCols=settings.numericCols,
            steps=settings.steps,
            learned=settings.learned,
        )

    @property
    def categorical(self) -> CategoryModel:
        return CategoryModel(
            categories=self.settings.categories, commonest=self.settings.commonest
        )

    @property
    def feature_names(self) -> list[str]:
        """Feature names in the order they appear in the output vector."""
        settings = self.settings
        one_hot_names = [
            f"{name}={value}"
            for name in settings.categoricalCols
            for value in settings.categories[name]
        ]
        return [*settings.numericCols, *one_hot_names]

    def _as_columns(self, dataset: DataFrame) -> DataFrame:
        """Output one column per feature, indexed as in ``feature_names``, skipping features with no training values."""
        settings = self.settings
        encoder = self.categorical
        require_columns(dataset, settings.categoricalCols, "the model's input columns")
        feature_exprs = [column(name) for name in settings.numericCols]
        for name in settings.categoricalCols:
            feature_exprs += [
                (encoder.filled(name) == category).cast("double")
                for category in settings.categories[name]
            ]
        unfitted_indices = {
            i
            for i, name in enumerate(settings.numericCols)
            for step_params in settings.learned
            if name not in step_params
        }
        features = {
            f"{settings.outputPrefix}{i}": expr
            for i, expr in enumerate(feature_exprs)
            if i not in unfitted_indices
        }
        encoded_df = self.numeric.transform(dataset).withColumns(features)
        return encoded_df.drop(*settings.numericCols, *settings.categoricalCols)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        settings = self.settings
        if settings.outputPrefix:
            return self._as_columns(dataset)
        encoded_df = self.categorical.transform(self.numeric.transform(dataset))
        numeric_values = transform(
            as_double_array(settings.numericCols),
            lambda value: coalesce(value, lit(float("nan"))),
        )
        vector = array_to_vector(
            concat(numeric_values, *map(column, settings.categoricalCols))
        )
        return encoded_df.withColumn(settings.outputCol, vector).drop(
            *settings.numericCols, *settings.categoricalCols
        )
