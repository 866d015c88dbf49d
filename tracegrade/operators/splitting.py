"""Train/test splits, folds and shuffles. All have exact sizes and are deterministic given the row keys and seed."""

from __future__ import annotations

import bisect
import itertools
import math
from collections.abc import Mapping, Sequence
from fractions import Fraction
from typing import Any

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, expr, struct, when

from tracegrade.functions.randomness import uniform
from tracegrade.operators.frequencies import count_class_sizes
from tracegrade.operators.ordering import with_random_position
from tracegrade.operators.salting import join_salted
from tracegrade.runtime.bounds import collect_bounded, create_local_df
from tracegrade.runtime.storage import checkpoint

# By Hoeffding's inequality, an order statistic of n uniform draws deviates from its expectation by more than
# this multiple of 1 / sqrt(n) with a probability below 1e-30.
_CUTOFF_BAND_WIDTH = 6.0

# n rows allow at most sqrt(2n) distinct group sizes, so this covers more than ten trillion rows.
_MAX_GROUP_SIZES = 5_000_000


def holdout_sizes(
    class_sizes: Mapping[Any, int], test_fraction: float = 0.2
) -> dict[Any, int]:
    """Allocate ``ceil(test_fraction * n)`` test rows to classes by largest remainder; ties go to the lower label."""
    num_rows = sum(class_sizes.values())
    test_size = math.ceil(Fraction(str(test_fraction)) * num_rows)
    quotas = {
        label: test_size * size // num_rows for label, size in class_sizes.items()
    }
    labels_by_remainder = sorted(
        class_sizes,
        key=lambda label: (-(test_size * class_sizes[label] % num_rows), label),
    )
    for label in labels_by_remainder[: test_size - sum(quotas.values())]:
        quotas[label] += 1
    return quotas


def stratified_split(
    df: DataFrame,
    label: str,
    key: str,
    seed: int,
    test_fraction: float = 0.2,
    quota_as: str | None = None,
) -> DataFrame:
    """Add ``is_test`` to the labelled rows, holding out exactly each class's quota.

    The rows with the lowest random draws in each class form the test set. The cutoff lies in a narrow band, so
    only that band is sorted and the full table is never shuffled. If given, ``quota_as`` names an extra column
    holding the number of test rows in the row's class.
    """
    spark, dtypes = df.sparkSession, dict(df.dtypes)
    draws_df = df.dropna(subset=[label]).withColumn(
        "_draw", uniform("holdout", seed, key)
    )
    class_sizes = count_class_sizes(draws_df, label)
    quotas = holdout_sizes(class_sizes, test_fraction)
    bands_df = create_local_df(
        spark,
        [
            (
                value,
                quotas[value],
                quotas[value] / size,
                _CUTOFF_BAND_WIDTH / math.sqrt(size),
            )
            for value, size in class_sizes.items()
        ],
        f"{label} {dtypes[label]}, _quota long, _centre double, _reach double",
    )
    candidates_df = draws_df.join(broadcast(bands_df), label).filter(
        "_draw <= _centre + _reach"
    )
    # Rows below the band are always in the test set, so they are only counted, under a null sort key.
    sort_key = when(expr("_draw >= _centre - _reach"), struct("_draw", key)).alias(
        "ticket"
    )
    running_count = F.sum("count").over(Window.partitionBy(label).orderBy("ticket"))
    cumulative_df = (
        candidates_df.groupBy(label, "_quota", sort_key)
        .count()
        .withColumn("taken", running_count)
    )
    cutoffs = dict(
        cumulative_df.filter("taken = _quota AND ticket IS NOT NULL")
        .select(label, "ticket")
        .collect()
    )
    if any(quota and value not in cutoffs for value, quota in quotas.items()):
        raise ValueError(f"Cannot split exactly: {key} does not identify the rows.")

    cutoffs_df = create_local_df(
        spark,
        [
            (value, quota, *cutoffs.get(value, (-1.0, None)))
            for value, quota in quotas.items()
        ],
        f"{label} {dtypes[label]}, _quota long, _last_draw double, _last_key {dtypes[key]}",
    )
    is_test = expr(
        f"_draw < _last_draw OR _draw = _last_draw AND {key} <= _last_key"
    ).alias("is_test")
    quota = [col("_quota").alias(quota_as)] if quota_as else []
    return draws_df.join(broadcast(cutoffs_df), label).select(
        *df.columns, is_test, *quota
    )


def stratified_folds(
    df: DataFrame, label: str, key: str, seed: int, num_folds: int = 5
) -> DataFrame:
    """Add a one-based ``fold`` to the labelled rows, assigned round-robin over each shuffled class in turn.

    Fold sizes differ by at most one, within each class and overall; lower-numbered folds are the larger overall.
    """
    indexed_df = with_random_position(
        df.dropna(subset=[label]), key, "fold", "folds", seed, [label], restart=False
    )
    return indexed_df.withColumn("fold", (col("fold") % num_folds + 1).cast("int"))


def allocate_groups_to_folds(
    fold_sizes: Sequence[int], group_size: int, num_groups: int
) -> list[int]:
    """Return how many equal-sized groups each fold gets when each is greedily assigned to the smallest fold."""

    def count_groups_needed(target: int) -> list[int]:
        return [
            max(0, -((fold_size - target) // group_size)) for fold_size in fold_sizes
        ]

    targets = range(min(fold_sizes) + group_size * num_groups + 1)
    allocation = count_groups_needed(
        bisect.bisect_right(
            targets, num_groups, key=lambda target: sum(count_groups_needed(target))
        )
        - 1
    )
    for _ in range(num_groups - sum(allocation)):
        smallest_fold = min(
            range(len(fold_sizes)),
            key=lambda fold: fold_sizes[fold] + allocation[fold] * group_size,
        )
        allocation[smallest_fold] += 1
    return allocation


def grouped_folds(
    df: DataFrame, group_col: str, key: str, num_folds: int = 5, seed: int = 0
) -> DataFrame:
    """Add a one-based ``fold`` without splitting groups, assigning each group, largest first, to the smallest fold.

    Groups of equal size are interchangeable, so the greedy assignment runs on the histogram of group sizes and
    the groups are never collected to the driver. Null is treated as a regular group.
    """
    groups_df = checkpoint(df.groupBy(group_col).agg(count("*").alias("_size")))
    histogram = collect_bounded(
        groups_df.groupBy("_size").count(), _MAX_GROUP_SIZES, "different group sizes"
    )
    fold_sizes, plan = [0] * num_folds, []
    for group_size, num_groups in sorted(histogram, reverse=True):
        allocation = allocate_groups_to_folds(fold_sizes, group_size, num_groups)
        fold_sizes = [
            fold_size + group_size * num_assigned
            for fold_size, num_assigned in zip(fold_sizes, allocation)
        ]
        plan.append((group_size, list(itertools.accumulate(allocation))))

    fold_ends_df = create_local_df(
        df.sparkSession, plan, "_size long, _ends array<long>"
    )
    indexed_df = with_random_position(
        groups_df, group_col, "_position", "groups", seed, ["_size"]
    ).join(fold_ends_df, "_size")
    assigned_df = indexed_df.withColumn(
        "fold", expr("size(filter(_ends, last -> last <= _position)) + 1")
    )
    return join_salted(
        df, assigned_df.select(group_col, "_size", "fold"), [group_col], "_size", key
    ).drop("_size")


def shuffle_rows(
    df: DataFrame, key: str, seed: int, index_col: str = "new_index"
) -> DataFrame:
    """Add a contiguous zero-based index that puts the rows in a seeded random order."""
    return with_random_position(df, key, index_col, "shuffle", seed)
