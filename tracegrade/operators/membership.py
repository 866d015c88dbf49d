"""Approximate membership filter that prunes non-matching rows before a join shuffles them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_contains,
    broadcast,
    col,
    collect_set,
    shiftright,
)

_NUM_BUCKETS = 2**16


def prefilter_by_hash(
    df: DataFrame, lookup_df: DataFrame, hash_column: str
) -> DataFrame:
    """Keep rows whose 64-bit hash in ``hash_column`` appears in ``lookup_df``, allowing false positives.

    ``df`` is not shuffled. Only the bucket and leading byte of each lookup hash are broadcast, at most 256 bytes per
    bucket regardless of input size. The false positive rate is 6% for one million lookup hashes and 45% for ten million.
    """
    bucket = col(hash_column).bitwiseAND(_NUM_BUCKETS - 1)
    fingerprint = shiftright(hash_column, 56).cast("byte")
    bucket_fingerprints = lookup_df.groupBy(bucket.alias("_bucket")).agg(
        collect_set(fingerprint).alias("_tags")
    )
    join_condition = (bucket == col("_bucket")) & array_contains("_tags", fingerprint)
    return df.join(broadcast(bucket_fingerprints), join_condition).drop(
        "_bucket", "_tags"
    )
