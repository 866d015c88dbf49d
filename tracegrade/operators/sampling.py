"""Small random samples used to initialize algorithms, such as search pivots or kernel centres."""

from __future__ import annotations

import math
from collections.abc import Mapping
from typing import Any

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from tracegrade.functions.randomness import uniform
from tracegrade.runtime.bounds import collect_bounded, create_local_df


def sample_vectors(
    df: DataFrame,
    key: str,
    class_sizes: Mapping[Any, int],
    sample_sizes: Mapping[Any, int],
    purpose: str,
    seed: int,
) -> dict[Any, np.ndarray]:
    """Collect ``vector`` from ``sample_sizes[c]`` random rows of each ``label`` ``c``, or all if there are fewer.

    Rows are selected with a Bernoulli filter that slightly oversamples, which avoids sorting a whole class.
    """
    padded_sizes = {
        label: count + 8 * math.isqrt(count) + 40
        for label, count in sample_sizes.items()
    }
    rates_df = create_local_df(
        df.sparkSession,
        [(label, padded_sizes[label] / size) for label, size in class_sizes.items()],
        f"label {dict(df.dtypes)['label']}, rate double",
    )
    draws_df = df.withColumn("draw", uniform(purpose, seed, key)).join(
        broadcast(rates_df), "label"
    )
    sampled_df = draws_df.filter("draw < rate").select("draw", "label", "vector")
    vectors_by_label: dict[Any, list] = {label: [] for label in class_sizes}
    for _, label, vector in sorted(
        collect_bounded(sampled_df, 4 * sum(padded_sizes.values()), purpose)
    ):
        vectors_by_label[label].append(vector)
    return {
        label: np.array(vectors[: sample_sizes[label]])
        for label, vectors in vectors_by_label.items()
    }
