"""Assign indivisible groups of rows to shards of nearly equal byte size, using Karmarkar-Karp differencing.

Differencing is sequential, so Spark first aggregates the groups into a bounded number of buckets. Each heavy group gets
its own bucket. Light groups are hashed into buckets of geometrically decreasing size, the smallest of which hold single
groups. This provides buckets of every size for correcting the remaining imbalance.
"""

from __future__ import annotations

import heapq
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    floor,
    greatest,
    lit,
    log,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from tracegrade.llm.joins import stored
from tracegrade.operators.ordering import with_position
from tracegrade.runtime.bounds import collect_bounded, create_local_df

MAX_SHARDS = 4_096

# The expected weight of a bucket of light groups is at most a shard's weight divided by this value.
_BUCKETS_PER_SHARD = 16
# Upper bound on -log(u), where u in (0, 1] is derived from the 53 usable bits of a hash.
_MAX_NEGATIVE_LOG = 37


def assign_shards(
    df: DataFrame, num_shards: int, group_key: Column, size: Column, order_by: Column
) -> DataFrame:
    """Add or replace ``shard`` and ``slot``, the row's contiguous zero-based position in its shard by ``order_by``.

    Rows with the same ``group_key``, including null, share a shard regardless of group size. A null or negative
    ``size`` counts as zero. Duplicate rows and ties in ``order_by`` get consecutive slots. With fewer groups than
    shards, some shards stay empty, and empty input produces an empty result. All columns of ``df`` are shuffled once.
    """
    if not 1 <= num_shards <= MAX_SHARDS:
        raise ValueError(
            f"The number of shards must be from 1 to {MAX_SHARDS:,}, not {num_shards}."
        )
    keyed_df = df.select(
        xxhash64(group_key).alias("key"),
        greatest(size.cast("long"), lit(0)).alias("weight"),
        order_by.alias("order"),
        struct("*").alias("row"),
    )
    scale = num_shards * _BUCKETS_PER_SHARD
    heavy_lookup, light_lookup = _assign_buckets_to_shards(keyed_df, num_shards, scale)
    sharded_df = (
        keyed_df.join(broadcast(heavy_lookup), "key", "left")
        .join(broadcast(light_lookup), _exponential_bucket(scale) == col("lot"), "left")
        .select(
            coalesce("own_shard", "lot_shard").alias("shard"), "order", "key", "row"
        )
    )
    numbered_df = with_position(sharded_df, ["shard"], ["order", "key"], "slot")
    row = col("row").withField("shard", col("shard")).withField("slot", col("slot"))
    return numbered_df.select(row.alias("row")).select("row.*")


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write the result of :func:`assign_shards` to a new directory, partitioned by ``shard`` and sorted by ``slot``."""
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)


def largest_differencing(weights: Sequence[int], num_subsets: int) -> np.ndarray:
    """Partition the weights into balanced subsets and return each weight's subset index, with 0 the heaviest subset.

    Each weight starts as its own partial partition. The two with the largest spread between their heaviest and lightest
    subsets are merged, pairing heaviest with lightest, until one remains. Only non-empty subsets are stored.
    """
    parent = np.arange(len(weights))
    heap = [
        (-weight, idx, np.array([weight]), np.array([idx]))
        for idx, weight in enumerate(weights)
    ]
    heapq.heapify(heap)
    while len(heap) > 1:
        (_, tiebreaker, sums, roots), (_, _, other_sums, other_roots) = heapq.heappop(
            heap
        ), heapq.heappop(heap)
        other_sums = other_sums[::-1]
        other_roots = other_roots[::-1]
        overlap = max(len(sums) + len(other_sums) - num_subsets, 0)
        sums[len(sums) - overlap :] += other_sums[:overlap]
        parent[other_roots[:overlap]] = roots[len(roots) - overlap :]
        sums = np.concatenate([sums, other_sums[overlap:]])
        roots = np.concatenate([roots, other_roots[overlap:]])
        desc_order = np.argsort(-sums, kind="stable")
        spread = sums.max() - (sums.min() if len(sums) == num_subsets else 0)
        heapq.heappush(
            heap, (-int(spread), tiebreaker, sums[desc_order], roots[desc_order])
        )
    while (parent != parent[parent]).any():
        parent = parent[parent]
    subset_ids = np.zeros(len(weights), int)
    for *_, roots in heap:
        subset_ids[roots] = np.arange(len(roots))
    return subset_ids[parent]


def _exponential_bucket(scale: int) -> Column:
    """Map ``key`` to a bucket, so that bucket ``i`` receives about ``exp(-i / scale) / scale`` of the keys."""
    return floor(-log((shiftrightunsigned("key", 11) + 1) / 2.0**53) * scale)


def _assign_buckets_to_shards(
    keyed_df: DataFrame, num_shards: int, scale: int
) -> tuple[DataFrame, DataFrame]:
    """Return shard lookup tables for the heavy groups (fewer than ``scale``) and for the buckets of light groups."""
    group_weights = stored(
        keyed_df.groupBy("key").agg(F.sum("weight").alias("weight")), "group-weights"
    )
    is_heavy = (
        col("weight") > (group_weights.agg(F.sum("weight")).first()[0] or 0) // scale
    )
    buckets = group_weights.groupBy(
        is_heavy.alias("heavy"),
        when(is_heavy, col("key")).otherwise(_exponential_bucket(scale)).alias("id"),
    )
    buckets = sorted(
        collect_bounded(
            buckets.agg(F.sum("weight").alias("weight")),
            scale * (_MAX_NEGATIVE_LOG + 1),
            "lots",
        )
    )
    assignments = list(
        zip(
            buckets,
            largest_differencing(
                [bucket.weight for bucket in buckets], num_shards
            ).tolist(),
            strict=True,
        )
    )
    heavy, light = (
        [(bucket.id, shard) for bucket, shard in assignments if bucket.heavy == flag]
        for flag in (True, False)
    )
    spark = keyed_df.sparkSession
    return create_local_df(spark, heavy, "key long, own_shard int"), create_local_df(
        spark, light, "lot long, lot_shard int"
    )
