"""Mode imputation and one-hot encoding for string columns."""

from __future__ import annotations

from pyspark.ml import Estimator, Model
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_position, coalesce, col, lit, nullif, transform

from tracegrade.features.stage import NamedParam, PipelineStageMixin
from tracegrade.functions.columns import column, array_literal, require_columns
from tracegrade.operators.text_sheets import text_frequencies
from tracegrade.runtime.bounds import collect_bounded


class CategoryEncoder(Estimator, PipelineStageMixin):
    """Learns each column's categories, sorted by code point, and its mode, breaking ties by the lowest value."""

    inputCols = NamedParam(
        "the text columns; only null is missing, and text compares exactly"
    )
    maxCategories = NamedParam(
        "the most categories accepted over all columns, as each becomes a feature",
        100_000,
    )

    def _fit(self, dataset: DataFrame) -> CategoryModel:
        columns = list(self.settings.inputCols)
        require_columns(dataset, columns, "the columns to encode")
        counts_df = text_frequencies(dataset, columns).filter(col("value").isNotNull())
        counts_by_column: dict[str, dict[str, int]] = {name: {} for name in columns}
        for value, count, name in sorted(
            collect_bounded(counts_df, self.settings.maxCategories, "categories")
        ):
            counts_by_column[name][value] = count
        return CategoryModel(
            categories={
                name: list(counts) for name, counts in counts_by_column.items()
            },
            commonest={
                name: max(counts, key=counts.get, default=None)
                for name, counts in counts_by_column.items()
            },
        )


class CategoryModel(Model, PipelineStageMixin):
    """Replaces each column with a one-hot array over its training categories; unseen values encode as all zeros."""

    categories = NamedParam("the sorted training categories of each column")
    commonest = NamedParam("the value that fills the gaps of each column")

    def known(self, name: str) -> Column:
        return array_literal(self.settings.categories[name])

    def filled(self, name: str) -> Column:
        return coalesce(column(name).cast("string"), lit(self.settings.commonest[name]))

    def position(self, name: str) -> Column:
        """Return the zero-based category index of the imputed value, or null if it was not seen in training."""
        return nullif(array_position(self.known(name), self.filled(name)), lit(0)) - 1

    def indicators(self, name: str) -> Column:
        return transform(
            self.known(name),
            lambda category: (category == self.filled(name)).cast("double"),
        )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        require_columns(dataset, self.settings.categories, "the model's input columns")
        return dataset.withColumns(
            {name: self.indicators(name) for name in self.settings.categories}
        )
