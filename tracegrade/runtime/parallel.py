"""Partitioning and concurrency helpers that improve cluster utilization for small inputs and independent jobs."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

T = TypeVar("T")

MAX_CONCURRENT_ACTIONS = 8

_core_share_divisor: ContextVar[int] = ContextVar("sharers", default=1)


def run_concurrently(
    spark: SparkSession,
    actions: Iterable[Callable[[], T]],
    max_workers: int = MAX_CONCURRENT_ACTIONS,
) -> list[T]:
    """Run independent Spark actions concurrently; return their results in order or raise the first error."""
    pool = ThreadPoolExecutor(max_workers)
    try:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]
    finally:
        pool.shutdown(cancel_futures=True)


@contextmanager
def sharing_cores(ways: int) -> Iterator[None]:
    """Divide the cores among ``ways`` concurrent workloads in this context, including any actions it starts.

    Each workload then partitions its data for its share of the cores. Extra tasks would only queue, and each
    has a fixed overhead, such as sending histograms or loading a forest model.
    """
    token = _core_share_divisor.set(_core_share_divisor.get() * max(ways, 1))
    try:
        yield
    finally:
        _core_share_divisor.reset(token)


def get_available_cores(spark: SparkSession) -> int:
    """Return the cluster's core count, or the share set by :func:`sharing_cores` (at least two, if available)."""
    total_cores = spark.sparkContext.defaultParallelism
    return min(total_cores, max(2, math.ceil(total_cores / _core_share_divisor.get())))


def repartition_to_cores(df: DataFrame) -> DataFrame:
    """Repartition a materialized DataFrame to match :func:`get_available_cores` before expensive per-row work.

    A DataFrame with more partitions than the cluster has cores is returned unchanged.
    """
    n_partitions = df.rdd.getNumPartitions()
    n_cores = get_available_cores(df.sparkSession)
    if n_cores < n_partitions <= df.sparkSession.sparkContext.defaultParallelism:
        return df.coalesce(n_cores)
    return df.repartition(n_cores) if n_partitions < n_cores else df


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the shuffle partition count for a compute-heavy stage whose small partitions AQE must not coalesce."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return max(
        int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )
