"""Helpers for materializing intermediate tables and joining on skewed keys."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    xxhash64,
)
from pyspark.sql.types import NumericType

from tracegrade.runtime.parallel import get_shuffle_partitions
from tracegrade.runtime.storage import (
    ScratchScope,
    free_unused_broadcasts,
    materialize,
    release_native_memory,
)

MAX_BROADCAST_BYTES = 32 * 2**20
ROWS_PER_SALT = 500

# Only the most frequent keys are salted; any other key then accounts for less than 1/100,000 of the rows.
MAX_HOT_KEYS = 100_000

# The driver builds a hash table for each broadcast, with up to four 16-byte slots per row.
_HASH_SLOT_BYTES = 64

# Unused broadcasts are freed on the driver before it builds one larger than this.
_LARGE_BROADCAST_BYTES = 2 * 2**20

_PARTITIONS_PER_FILE = 16
_SHUFFLE_PARTITIONS_CONF = "spark.sql.shuffle.partitions"
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(df: DataFrame, name: str, heavy: bool = False) -> DataFrame:
    """Materialize a table much smaller than the corpus to shared storage, and clean up its shuffle files.

    Shuffles are sized for the corpus, so partitions are coalesced and each task writes one file for several of them.
    Set ``heavy`` to keep one task per partition when the final stage reads about as much data as the corpus.
    """
    spark = df.sparkSession
    conf = df.sparkSession.conf
    n_tasks = max(
        2 * spark.sparkContext.defaultParallelism,
        get_shuffle_partitions(spark) // _PARTITIONS_PER_FILE,
    )
    previous_cleanup = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        table = materialize(df if heavy else df.coalesce(n_tasks), name)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_cleanup)
    release_native_memory(spark)
    return table


def stored_alone(
    spark: SparkSession, compute: Callable[[], DataFrame], name: str
) -> DataFrame:
    """Materialize the result of ``compute``, then release the intermediate tables and broadcasts it created."""
    scratch_scope = ScratchScope(spark)
    try:
        with scratch_scope.collecting():
            result = compute()
        return stored(result, name)
    finally:
        scratch_scope.release()
        free_unused_broadcasts(spark)
        release_native_memory(spark)


def _estimate_hash_table_bytes(table: DataFrame) -> int:
    non_numeric_cols = [
        table[field.name]
        for field in table.schema
        if not isinstance(field.dataType, NumericType)
    ]
    lengths = [
        coalesce(octet_length(column.cast("string")), lit(0))
        for column in non_numeric_cols
    ]
    row_bytes = sum(
        lengths, lit(_HASH_SLOT_BYTES + 16 + 8 * len(table.columns)).cast("long")
    )
    return table.agg(F.sum(row_bytes)).first()[0] or 0


def fits_broadcast(table: DataFrame) -> bool:
    """Return whether a materialized table's rows and hash table fit within ``MAX_BROADCAST_BYTES`` of memory.

    If the table fits but exceeds ``_LARGE_BROADCAST_BYTES``, also free unused broadcasts to make room on the driver.
    """
    size_bytes = _estimate_hash_table_bytes(table)
    if _LARGE_BROADCAST_BYTES < size_bytes <= MAX_BROADCAST_BYTES:
        free_unused_broadcasts(table.sparkSession)
    return size_bytes <= MAX_BROADCAST_BYTES


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Broadcast a materialized table if it fits, to avoid shuffling the other side. The join key must not be skewed.

    A large table gets a merge hint, or Spark would estimate its size from the compressed files and might broadcast it.
    """
    return broadcast(table) if fits_broadcast(table) else table.hint("merge")


def lookup(
    rows: DataFrame,
    table: DataFrame,
    key: str,
    spread_by: str,
    how: str = "inner",
    hot: DataFrame | None = None,
) -> DataFrame:
    """Join ``rows`` to a materialized ``table`` with few rows per key: broadcast if it is small, otherwise salted."""
    if fits_broadcast(table):
        return rows.join(broadcast(table), key, how)
    return salted_join(rows, table, key, spread_by, how, hot)


def bulk_lookup_join(
    rows: DataFrame, table: DataFrame, key: str, spread_by: str, hot: DataFrame
) -> DataFrame:
    """Run an inner :func:`lookup` for a very large number of narrow rows, which cost more to sort than to join.

    A shuffle hash join avoids the sort when a partition of ``table`` fits within the broadcast size limit.
    """
    if fits_broadcast(table):
        return rows.join(broadcast(table), key)
    fits_hash_join = _estimate_hash_table_bytes(table) <= MAX_BROADCAST_BYTES * int(
        rows.sparkSession.conf.get(_SHUFFLE_PARTITIONS_CONF)
    )
    return salted_join(
        rows,
        table,
        key,
        spread_by,
        hot=hot,
        method="shuffle_hash" if fits_hash_join else "merge",
    )


def salted_join(
    rows: DataFrame,
    table: DataFrame,
    key: str,
    spread_by: str,
    how: str = "inner",
    hot: DataFrame | None = None,
    method: str = "merge",
) -> DataFrame:
    """Run an inner or left join, salting hot keys with a hash of ``spread_by``.

    A hot key's rows in ``table`` are replicated once per salt. The keys of ``rows`` are scanned twice, unless the
    result of :func:`find_hot_keys` is passed as ``hot``.
    """
    hot = find_hot_keys(rows, key) if hot is None else hot
    replicated = with_salt_counts(table, hot, key).withColumn(
        "_salt", explode(sequence(lit(0), col("_salts") - 1))
    )
    salted = with_salt_counts(rows, hot, key).withColumn(
        "_salt", compute_salt(spread_by)
    )
    return (
        salted.drop("_salts")
        .join(replicated.drop("_salts").hint(method), [key, "_salt"], how)
        .drop("_salt")
    )


def find_hot_keys(rows: DataFrame, key: str, row_weight: int | Column = 1) -> DataFrame:
    """Return the hashes of up to ``MAX_HOT_KEYS`` frequent keys, with the number of salts to use for each."""
    n_salts = ceil(col("count") / ROWS_PER_SALT)
    return (
        rows.groupBy(xxhash64(key).alias("_hot_key"))
        .agg(F.sum(lit(row_weight)).alias("count"))
        .filter(n_salts > 1)
        .orderBy(desc("count"), "_hot_key")
        .limit(MAX_HOT_KEYS)
        .select(
            "_hot_key",
            least(n_salts, lit(get_shuffle_partitions(rows.sparkSession))).alias(
                "_salts"
            ),
        )
    )


def with_salt_counts(rows: DataFrame, hot: DataFrame, key: str) -> DataFrame:
    """Add the ``_salts`` column from :func:`find_hot_keys`, defaulting to 1 for all other keys."""
    joined = rows.join(broadcast(hot), xxhash64(key) == col("_hot_key"), "left")
    return joined.withColumn("_salts", coalesce("_salts", lit(1))).drop("_hot_key")


def compute_salt(spread_by: str) -> Column:
    """Return a row's salt in ``[0, _salts)``, derived from the hash of ``spread_by``."""
    return pmod(xxhash64(spread_by), col("_salts"))
