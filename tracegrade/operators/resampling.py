"""Class balancing by bootstrap resampling or SMOTE oversampling."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    floor,
    get,
    pmod,
    struct,
    xxhash64,
)

from tracegrade.functions.columns import as_double_array, quoted
from tracegrade.functions.randomness import random_bits, uniform
from tracegrade.operators.frequencies import count_class_sizes
from tracegrade.operators.neighbours import with_neighbours
from tracegrade.operators.ordering import with_random_position
from tracegrade.runtime.bounds import create_local_df
from tracegrade.runtime.storage import checkpoint, materialize

BOOTSTRAP, SMOTE = "bootstrap", "smote"

# Rows of a tiny class become hot join keys, so they are replicated to cap the number of draws per copy.
_DRAWS_PER_COPY = 100_000


def _sample_with_replacement(
    df: DataFrame,
    label: str,
    key: str,
    class_sizes: Mapping[Any, int],
    sample_sizes: Mapping[Any, int],
    seed: int,
) -> DataFrame:
    """Sample ``sample_sizes[c]`` rows of each class ``c`` uniformly with replacement; add a one-based ``draw_no``."""
    spark = df.sparkSession
    plan = [
        (
            class_idx,
            value,
            class_sizes[value],
            num_draws,
            max(1, math.ceil(num_draws / class_sizes[value] / _DRAWS_PER_COPY)),
        )
        for class_idx, (value, num_draws) in enumerate(sample_sizes.items())
    ]
    schema = f"_class long, {label} {dict(df.dtypes)[label]}, _size long, _draws long, _copies long"
    plan_df = broadcast(create_local_df(spark, plan, schema))
    draws_df = (
        spark.range(max(sample_sizes.values(), default=0) * len(plan))
        .selectExpr(
            f"id % {len(plan) or 1} AS _class",
            f"id DIV {len(plan) or 1} + 1 AS draw_no",
        )
        .join(plan_df, "_class")
        .filter("draw_no <= _draws")
        .withColumn(
            "_position", pmod(random_bits("draw", seed, label, "draw_no"), "_size")
        )
        .selectExpr(label, "_position", "draw_no % _copies AS _copy", "draw_no")
    )
    indexed_df = with_random_position(df, key, "_position", "urn", seed, [label]).join(
        plan_df, label
    )
    replicated_df = indexed_df.selectExpr(
        *map(quoted, df.columns),
        "_position",
        "explode(sequence(0L, _copies - 1)) AS _copy",
    )
    return draws_df.join(replicated_df, [label, "_position", "_copy"]).drop(
        "_position", "_copy"
    )


def bootstrap_balance(df: DataFrame, label: str, key: str, seed: int) -> DataFrame:
    """Resample every class, including the majority, with replacement to the majority class size; add ``draw_no``."""
    class_sizes = count_class_sizes(df, label)
    return _sample_with_replacement(
        df,
        label,
        key,
        class_sizes,
        dict.fromkeys(class_sizes, max(class_sizes.values(), default=0)),
        seed,
    )


def generate_smote_samples(
    df: DataFrame,
    columns: Sequence[str],
    label: str,
    key: str,
    seed: int,
    num_neighbours: int = 5,
) -> DataFrame:
    """Generate synthetic rows to bring each minority class up to the majority size (SMOTE, Chawla et al. 2002).

    Each sample is interpolated, by a random fraction ``gap``, between a random row of its class and one of that
    row's nearest neighbours. Returns ``(label, synthetic_no, base_id, neighbour_id, gap, *columns)``. The
    columns must have no missing values and be on comparable scales, and ``key`` must be an integer.
    """
    class_sizes = count_class_sizes(df, label)
    majority_size = max(class_sizes.values(), default=0)
    sample_sizes = {
        value: majority_size - size
        for value, size in class_sizes.items()
        if size < majority_size
    }
    minority_df = df.filter(col(label).isin(list(sample_sizes))).select(
        col(key).cast("long").alias("id"),
        col(label).alias("label"),
        as_double_array(columns).alias("vector"),
    )
    neighbours_df = with_neighbours(checkpoint(minority_df), num_neighbours, seed)
    base_df = _sample_with_replacement(
        neighbours_df, "label", "id", class_sizes, sample_sizes, seed
    )
    neighbour_idx = floor(
        uniform("neighbour", seed, "label", "draw_no") * F.size("neighbours")
    ).cast("int")
    pairs_df = base_df.withColumns(
        {
            "neighbour": coalesce(
                get("neighbours", neighbour_idx), struct("id", "vector")
            ),
            "gap": uniform("gap", seed, "label", "draw_no"),
        }
    )
    interpolation_exprs = [
        f"vector[{i}] + gap * (neighbour.vector[{i}] - vector[{i}]) AS {quoted(name)}"
        for i, name in enumerate(columns)
    ]
    return pairs_df.selectExpr(
        f"label AS {label}",
        "draw_no AS synthetic_no",
        "id AS base_id",
        "neighbour.id AS neighbour_id",
        "gap",
        *interpolation_exprs,
    )


def rebalance(
    df: DataFrame, method: str, columns: Sequence[str], label: str, key: str, seed: int
) -> DataFrame:
    """Balance classes with ``bootstrap`` or ``smote`` and materialize ``(key, *columns, label)`` for training.

    Every row gets a new ``key``, so that downstream training samples duplicate rows independently.
    """
    value_cols = [*map(quoted, columns), label]
    labelled_df = df.dropna(subset=[label]).select(key, *value_cols)
    if method == BOOTSTRAP:
        balanced_df = bootstrap_balance(labelled_df, label, key, seed).select(
            xxhash64(label, "draw_no").alias(key), *value_cols
        )
    elif method == SMOTE:
        synthetic_df = generate_smote_samples(
            labelled_df, columns, label, key, seed
        ).select(xxhash64(label, "synthetic_no"), *value_cols)
        balanced_df = labelled_df.withColumn(key, xxhash64(key)).union(synthetic_df)
    else:
        raise ValueError(f"Unknown way of rebalancing {method!r}.")
    return materialize(balanced_df, "balanced")
