"""Frequency tables and the exact statistics derived from them.

A single scan counts every distinct value of every column, with partial aggregation before the shuffle. Quantiles,
ranks and moments are then computed from that table, which is tiny for discrete columns and stays distributed for
continuous ones. Spark's own exact ``percentile`` would collect all distinct values of a column in one buffer.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import cached_property
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, posexplode

from tracegrade.functions.columns import as_double_array, literal_at
from tracegrade.operators.ordering import with_running_totals
from tracegrade.runtime.bounds import MAX_CLASSES, collect_bounded
from tracegrade.runtime.storage import checkpoint

# Values more than this many interquartile ranges below Q1 or above Q3 are outliers.
IQR_MULTIPLIER = 1.5

_QUARTILES = {"q1": 0.25, "q2": 0.5, "q3": 0.75}


@dataclass(frozen=True)
class Frequencies:
    """Value counts for numeric columns. ``counts`` has the schema ``(*by, column_name, value, n)``."""

    counts: DataFrame
    columns: Sequence[str]
    by: Sequence[str] = ()

    @classmethod
    def of(
        cls, df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
    ) -> Frequencies:
        """Compute value counts per ``by`` group. NaN is counted as null."""
        unpivoted = df.select(
            *by, posexplode(as_double_array(columns)).alias("position", "value")
        )
        counts = unpivoted.groupBy(*by, "position", "value").agg(count("*").alias("n"))
        return cls(
            counts.select(
                *by, literal_at(columns, "position").alias("column_name"), "value", "n"
            ),
            columns,
            by,
        )

    @property
    def keys(self) -> list[str]:
        return ["column_name", *self.by]

    @property
    def present(self) -> DataFrame:
        return self.counts.filter(col("value").isNotNull())

    def stored(self) -> Frequencies:
        """Checkpoint the counts so that multiple reports share a single scan."""
        return replace(self, counts=checkpoint(self.counts))

    def only(self, columns: Sequence[str]) -> Frequencies:
        return replace(
            self,
            counts=self.counts.filter(col("column_name").isin(list(columns))),
            columns=columns,
        )

    def pooled(self) -> Frequencies:
        """Aggregate the counts across all groups."""
        return replace(
            self,
            counts=self.counts.groupBy("column_name", "value").agg(
                F.sum("n").alias("n")
            ),
            by=(),
        )

    @cached_property
    def ordered(self) -> DataFrame:
        """Non-null value counts with ``n_before`` (the count of smaller values), ``n_total`` and ``mean``."""
        weighted = self.present.withColumn("mass", col("value") * col("n"))
        totals = with_running_totals(weighted, self.keys, ["value"], ["n", "mass"])
        return totals.selectExpr(
            *self.counts.columns, "n_before", "n_total", "mass_total / n_total AS mean"
        )

    def statistics(self) -> DataFrame:
        """Compute summary statistics for each column and group that has non-null values.

        Returns ``n``, ``n_distinct``, min, max, mean, sample standard deviation, quartiles ``q1`` to ``q3`` and
        central moments ``m2`` to ``m4``. Constant columns have exactly zero variance, with no floating-point error.
        """
        is_constant = "min(value) = max(value)"
        summary = self.ordered.groupBy(*self.keys).agg(
            F.max("n_total").alias("n"),
            count("*").alias("n_distinct"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            expr(f"IF({is_constant}, min(value), max(mean)) AS mean_value"),
            *[
                _quantile(probability).alias(name)
                for name, probability in _QUARTILES.items()
            ],
            *[
                expr(
                    f"IF({is_constant}, 0D, sum(n * pow(value - mean, {k})) / sum(n)) AS m{k}"
                )
                for k in (2, 3, 4)
            ],
        )
        return summary.withColumn("std_value", expr("sqrt(try_divide(m2 * n, n - 1))"))

    def learn(self, *stat_names: str) -> dict[str, list]:
        """Collect the named statistics, pooled across groups, for each column that has non-null values."""
        summary = (self.pooled() if self.by else self).statistics()
        return {
            column: values
            for column, *values in summary.select("column_name", *stat_names).collect()
        }


def _quantile(probability: float) -> Column:
    """Aggregate ordered counts into a quantile, interpolating linearly at position ``probability * (n - 1)``."""
    position = f"{probability}D * (n_total - 1)"
    lower = f"max(IF(n_before <= floor({position}), value, NULL))"
    upper = f"max(IF(n_before <= ceil({position}), value, NULL))"
    return expr(f"{lower} + ({upper} - {lower}) * max({position} - floor({position}))")


def iqr_bounds(q1: Any, q3: Any, factor: float = IQR_MULTIPLIER) -> tuple[Any, Any]:
    """Return the lower and upper outlier bounds for quartiles given as numbers or Columns."""
    return q1 - factor * (q3 - q1), q3 + factor * (q3 - q1)


def count_class_sizes(df: DataFrame, label: str) -> dict[Any, int]:
    """Count rows per non-missing label, in ascending label order."""
    counts = df.select(label).dropna().groupBy(label).count()
    return dict(
        sorted(map(tuple, collect_bounded(counts, MAX_CLASSES, f"classes in {label}")))
    )
