"""Running totals and ranks that stay parallel on skewed or low-cardinality groups.

A window partitioned by a three-valued label runs in three tasks. Instead, the sort order is split into ranges
(slices). Per-slice subtotals give each slice its offset, so a window over the rows only ever spans one slice.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    row_number,
    shiftright,
    spark_partition_id,
    struct,
)

from tracegrade.functions.randomness import random_bits
from tracegrade.runtime.bounds import broadcast_if_small
from tracegrade.runtime.parallel import get_shuffle_partitions
from tracegrade.runtime.storage import checkpoint

_SLICE_COL = "_slice"
_SLICES_PER_PARTITION = 4


def with_running_totals(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[Column | str],
    sum_cols: Sequence[str],
) -> DataFrame:
    """Add ``<col>_before`` and ``<col>_total`` for each of ``sum_cols``.

    These are the sums over the preceding rows and over all rows of the ``by`` group. ``df`` is evaluated once
    and checkpointed, so the result can be reused without recomputing its lineage.
    """
    sliced_df = checkpoint(
        df.repartitionByRange(*by, *order_by).withColumn(
            _SLICE_COL, spark_partition_id()
        )
    )
    num_slices = sliced_df.rdd.getNumPartitions()
    slice_window = Window.partitionBy(*by, _SLICE_COL).orderBy(*order_by)
    if num_slices <= 1:
        # Adaptive query execution coalesced the data into one partition, so no offsets are needed.
        return (
            sliced_df.coalesce(1)
            .withColumns(_running_total_columns(sum_cols, slice_window))
            .drop(_SLICE_COL)
        )

    # Wrapping the join key in a struct makes the join null-safe.
    join_key = struct(*by, _SLICE_COL)
    offsets_df = (
        sliced_df.groupBy(*by, _SLICE_COL)
        .agg(*[F.sum(name).alias(name) for name in sum_cols])
        .withColumns(
            _running_total_columns(
                sum_cols, Window.partitionBy(*by).orderBy(_SLICE_COL)
            )
            | {"_piece": join_key}
        )
        .drop(*by, _SLICE_COL, *sum_cols)
    )
    local_sums = {
        f"_{name}_within": _sum_before(name, slice_window) for name in sum_cols
    }
    global_sums = {
        f"{name}_before": col(f"{name}_before") + col(f"_{name}_within")
        for name in sum_cols
    }
    return (
        sliced_df.repartitionById(num_slices, _SLICE_COL)
        .withColumns(local_sums | {"_piece": join_key})
        .join(broadcast_if_small(offsets_df), "_piece")
        .withColumns(global_sums)
        .drop("_piece", _SLICE_COL, *local_sums)
    )


def _sum_before(sum_col: str, window: WindowSpec) -> Column:
    return coalesce(
        F.sum(sum_col).over(window.rowsBetween(Window.unboundedPreceding, -1)), lit(0)
    )


def _running_total_columns(
    sum_cols: Sequence[str], window: WindowSpec
) -> dict[str, Column]:
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    prefix_sums = {f"{name}_before": _sum_before(name, window) for name in sum_cols}
    return prefix_sums | {
        f"{name}_total": F.sum(name).over(unbounded_window) for name in sum_cols
    }


def with_position(
    df: DataFrame, by: Sequence[str], order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add each row's zero-based position within its ``by`` group."""
    totals_df = with_running_totals(
        df.withColumn("_row", lit(1)), by, order_by, ["_row"]
    )
    return totals_df.withColumnRenamed("_row_before", output_col).drop(
        "_row", "_row_total"
    )


def with_random_position(
    df: DataFrame,
    key: str,
    output_col: str,
    purpose: str,
    seed: int,
    by: Sequence[str] = (),
    restart: bool = True,
) -> DataFrame:
    """Add each row's zero-based position in a seeded random order of its ``by`` group. ``key`` must be unique.

    If ``restart`` is false, numbering continues across groups in ascending order of ``by``. The leading bits
    of a hash assign rows to evenly sized buckets, so the rows are shuffled once and need no sampling pass.
    """
    bucket_bits = (
        get_shuffle_partitions(df.sparkSession) * _SLICES_PER_PARTITION
    ).bit_length()
    row_hash = random_bits(purpose, seed, key)
    bucketed_df = df.withColumn(
        "_lot",
        struct(*by, shiftright(row_hash, 64 - bucket_bits).alias("_leading_bits")),
    )
    sizes_df = (
        bucketed_df.groupBy("_lot").agg(count("*").alias("_rows")).select("*", "_lot.*")
    )
    offsets_df = with_running_totals(
        sizes_df, by if restart else [], ["_lot"], ["_rows"]
    ).select("_lot", "_rows_before")
    position = (
        col("_rows_before")
        + row_number().over(Window.partitionBy("_lot").orderBy(row_hash, key))
        - 1
    )
    return (
        bucketed_df.join(offsets_df, "_lot")
        .withColumn(output_col, position)
        .drop("_lot", "_rows_before")
    )
