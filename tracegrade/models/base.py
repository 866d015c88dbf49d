"""Base classes for classifiers and their fitted models.

A classifier reads named numeric columns and a label of any type. Its model adds two columns to a DataFrame:
``predicted``, one of the original labels, and ``probability``, an array in the order of ``classes``. Rows with a
missing input are kept, with both columns set to null.
"""

from __future__ import annotations

from abc import abstractmethod
from collections.abc import Iterator, Sequence
from types import SimpleNamespace
from typing import Any, Self

import numpy as np
import pyarrow as pa
from pyspark.ml import Estimator, Model
from pyspark.ml.util import DefaultParamsReader, DefaultParamsWriter, MLWriter
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    arrow_udf,
    col,
    posexplode,
)

from tracegrade.features.stage import NamedParam, PipelineStageMixin
from tracegrade.functions.columns import as_double_array, literal_at, require_columns
from tracegrade.operators.resampling import rebalance
from tracegrade.runtime.arrays import (
    from_matrix,
    serialize_arrays,
    to_matrix,
    deserialize_arrays,
)
from tracegrade.runtime.bounds import broadcast_checked, create_local_df
from tracegrade.solvers.training_set import UNWEIGHTED, TrainingSet

PREDICTED = "predicted"
PROBABILITY = "probability"


class _ClassifierParams(PipelineStageMixin):
    inputCols = NamedParam("the numeric input columns")
    keyCol = NamedParam(
        "a column that identifies each row; random choices are drawn from it", "row_id"
    )


def _training_data_key(
    settings: SimpleNamespace, available_columns: Sequence[str]
) -> tuple:
    prefix = settings.inputPrefix
    columns = (
        [name for name in available_columns if name.startswith(prefix)]
        if prefix
        else settings.inputCols
    )
    seed = settings.seed if settings.resampling else None
    return tuple(columns), settings.labelCol, settings.keyCol, settings.resampling, seed


class Classifier(Estimator, _ClassifierParams):
    """Base class for classification estimators."""

    inputPrefix = NamedParam(
        "if set, the inputs are all columns that start with it, however many preprocessing made"
    )
    labelCol = NamedParam("the label column", "label")
    classWeight = NamedParam(
        "none, balanced, or a list of [label, weight] pairs", UNWEIGHTED
    )
    resampling = NamedParam(
        "bootstrap or smote to balance the classes first; it only ever touches training rows"
    )
    seed = NamedParam("the seed of every random choice", 0)

    @classmethod
    @abstractmethod
    def _train(
        cls, training_set: TrainingSet, configs: list[SimpleNamespace]
    ) -> list[ClassifierModel]:
        """Train one model per configuration, sharing passes over the data wherever possible."""

    @classmethod
    def fit_together(
        cls, classifiers: Sequence[Self], df: DataFrame
    ) -> list[ClassifierModel]:
        """Fit multiple classifiers of this type on the same training rows, sharing passes over the data."""
        configs = [classifier.settings for classifier in classifiers]
        if len({_training_data_key(config, df.columns) for config in configs}) != 1:
            raise ValueError(
                "Classifiers that are fitted together must read and resample the same columns."
            )
        input_cols, label_col, key_col, resampling, seed = _training_data_key(
            configs[0], df.columns
        )
        require_columns(
            df, [*input_cols, label_col, key_col], "the columns to train on"
        )
        if resampling:
            df = rebalance(df, resampling, input_cols, label_col, key_col, seed)
        training_set = TrainingSet.of(df, input_cols, label_col, key_col)
        models = cls._train(training_set, configs)
        return [
            model._set(
                inputCols=list(input_cols), keyCol=key_col, classes=training_set.classes
            )
            for model in models
        ]

    def _fit(self, dataset: DataFrame) -> ClassifierModel:
        return self.fit_together([self], dataset)[0]

    def fitMultiple(
        self, dataset: DataFrame, paramMaps: Sequence[dict]
    ) -> Iterator[tuple[int, ClassifierModel]]:
        return enumerate(
            self.fit_together([self.copy(params) for params in paramMaps], dataset)
        )


class ClassifierModel(Model, _ClassifierParams):
    """Base class for fitted classification models."""

    classes = NamedParam("the sorted labels that the probabilities refer to")

    @abstractmethod
    def _score(self, df: DataFrame) -> DataFrame:
        """Add ``probability``, and ``predicted`` as an index into ``classes``."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        require_columns(dataset, self.settings.inputCols, "the model's input columns")
        return self._score(dataset).withColumn(
            PREDICTED, literal_at(self.settings.classes, PREDICTED)
        )

    @classmethod
    def predict_together(
        cls, models: Sequence[Self], df: DataFrame, keep: Sequence[str]
    ) -> DataFrame:
        """Return ``(*keep, model_no, predicted)`` for models that were fitted together, using a single scan."""
        prediction_cols = [f"_predicted_{model_no}" for model_no in range(len(models))]
        for model, name in zip(models, prediction_cols):
            df = (
                model.transform(df).withColumnRenamed(PREDICTED, name).drop(PROBABILITY)
            )
        return df.select(
            *keep, posexplode(array(*prediction_cols)).alias("model_no", PREDICTED)
        )


def array_argmax(scores: Column | str) -> Column:
    """Return the 0-based index of an array's largest element, taking the first on ties."""
    return (array_position(scores, array_max(scores)) - 1).cast("int")


class TableBackedModel(ClassifierModel):
    """A model whose data is too large for Spark ML params and is saved alongside them as a Parquet table."""

    @abstractmethod
    def _to_table(self, spark: SparkSession) -> DataFrame: ...

    @abstractmethod
    def _from_table(self, table: DataFrame) -> None: ...

    def write(self) -> MLWriter:
        return _TableWriter(self)

    @classmethod
    def read(cls) -> DefaultParamsReader:
        return _TableReader(cls)


class _TableWriter(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        super().saveImpl(path)
        self.instance._to_table(self.sparkSession).write.parquet(f"{path}/data")


class _TableReader(DefaultParamsReader):
    def load(self, path: str) -> TableBackedModel:
        model = super().load(path)
        model._from_table(self.sparkSession.read.parquet(f"{path}/data"))
        return model


class ArrayModel(TableBackedModel):
    """A model whose size is bounded by its params. Its arrays are broadcast and used to score whole Arrow batches."""

    def __init__(
        self, arrays: dict[str, np.ndarray] | None = None, **settings: Any
    ) -> None:
        super().__init__(**settings)
        self.arrays = arrays

    @staticmethod
    @abstractmethod
    def _predict(
        arrays: dict[str, np.ndarray], inputs: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return class indices and probabilities for an input matrix with no missing values."""

    def _score(self, df: DataFrame) -> DataFrame:
        broadcast_arrays = broadcast_checked(df.sparkSession, self.arrays, "the model")
        predict = self._predict
        input_cols = self.settings.inputCols

        def predict_batch(vectors: pa.Array) -> pa.Array:
            inputs = to_matrix(vectors, len(input_cols))
            missing = np.isnan(inputs).any(axis=1)
            class_indices, probabilities = predict(
                broadcast_arrays.value, np.where(missing[:, None], 0.0, inputs)
            )
            outputs = [
                pa.array(class_indices, pa.int32(), mask=missing),
                from_matrix(probabilities, missing),
            ]
            return pa.StructArray.from_arrays(outputs, [PREDICTED, PROBABILITY])

        prediction = arrow_udf(
            predict_batch, f"{PREDICTED} int, {PROBABILITY} array<double>"
        )(as_double_array(input_cols))
        fields = {name: col("_verdict")[name] for name in (PREDICTED, PROBABILITY)}
        return (
            df.withColumn("_verdict", prediction).withColumns(fields).drop("_verdict")
        )

    def _to_table(self, spark: SparkSession) -> DataFrame:
        return create_local_df(
            spark, [(serialize_arrays(**self.arrays),)], "arrays binary"
        )

    def _from_table(self, table: DataFrame) -> None:
        self.arrays = deserialize_arrays(table.first()["arrays"])
