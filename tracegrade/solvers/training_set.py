"""Labelled training data in the input format shared by all solvers."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Any

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_position, col, count, count_if, lit, xxhash64

from tracegrade.functions.columns import as_double_array, present
from tracegrade.runtime.bounds import MAX_CLASSES, collect_bounded
from tracegrade.runtime.shipping import ship_package

UNWEIGHTED, BALANCED = "none", "balanced"


@dataclass(frozen=True)
class TrainingSet:
    """Solver input. ``rows`` has ``(key, label, vector)``: the hashed key, index into ``classes``, and features."""

    source: DataFrame
    rows: DataFrame
    columns: list[str]
    classes: list[Any]
    sizes: np.ndarray

    @classmethod
    def of(
        cls, df: DataFrame, feature_cols: Sequence[str], label_col: str, key_col: str
    ) -> TrainingSet:
        labelled_df = df.dropna(subset=[label_col])
        class_stats_df = labelled_df.groupBy(label_col).agg(
            count("*"), count_if(~present(*feature_cols))
        )
        class_stats = sorted(
            collect_bounded(class_stats_df, MAX_CLASSES, f"classes in {label_col}")
        )
        if not class_stats:
            raise ValueError("There are no labelled rows to train on.")
        classes, class_sizes, incomplete_counts = map(list, zip(*class_stats))
        if any(incomplete_counts):
            raise ValueError(
                f"{sum(incomplete_counts)} training rows have a missing input; impute or drop them first."
            )
        ship_package(df.sparkSession)
        class_index = (array_position(lit(classes), col(label_col)) - 1).cast("short")
        encoded_df = labelled_df.select(
            xxhash64(key_col).alias("key"),
            class_index.alias("label"),
            as_double_array(feature_cols).alias("vector"),
        )
        return cls(
            labelled_df, encoded_df, list(feature_cols), classes, np.array(class_sizes)
        )

    @property
    def n_rows(self) -> int:
        return int(self.sizes.sum())

    def class_weights(self, weighting: str | Sequence[Sequence[Any]]) -> np.ndarray:
        """Return one weight per class, given ``none``, ``balanced`` or a list of ``[label, weight]`` pairs."""
        if weighting == UNWEIGHTED:
            return np.ones(len(self.classes))
        if weighting == BALANCED:
            return self.n_rows / (len(self.classes) * self.sizes)
        if isinstance(weighting, str):
            raise ValueError(f"Unknown class weighting {weighting!r}.")
        return np.array(
            [dict(weighting).get(label, 1.0) for label in self.classes], float
        )
