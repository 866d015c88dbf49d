"""Bucket a table into contiguous key ranges so that key-ordered processing can run in parallel."""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tracegrade.runtime.parallel import get_shuffle_partitions

SLICE_COL = "_key_slice"
MAX_SLICES = 100_000

_SLICES_PER_PARTITION = 4


def with_key_slice(df: DataFrame, key: str) -> DataFrame:
    """Add ``SLICE_COL``, which splits the rows into roughly equal buckets in ascending order of the numeric ``key``.

    Boundaries are approximate quantiles of ``key``, fixed as constants so that every evaluation gives the same buckets.
    """
    num_slices = min(
        get_shuffle_partitions(df.sparkSession) * _SLICES_PER_PARTITION, MAX_SLICES
    )
    boundaries = df.approxQuantile(
        key, [i / num_slices for i in range(1, num_slices)], 0.25 / num_slices
    ) or [0.0]
    splits = [float("-inf"), *sorted(set(boundaries)), float("inf")]
    bucketed_df = Bucketizer(
        splits=splits, inputCol=key, outputCol=SLICE_COL
    ).transform(df)
    return bucketed_df.withColumn(SLICE_COL, col(SLICE_COL).cast("int"))
