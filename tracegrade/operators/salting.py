"""Join a per-group summary back to its rows, salting hot keys to avoid skew."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from tracegrade.runtime.storage import checkpoint

ROWS_PER_SALT = 200_000

# Only the largest groups are salted; any group beyond this limit holds less than 0.01% of the rows.
_MAX_HOT_GROUPS = 10_000


def join_salted(
    df: DataFrame,
    summary_df: DataFrame,
    join_keys: Sequence[str],
    size_col: str,
    id_col: str,
) -> DataFrame:
    """Join ``summary_df`` to ``df`` with a null-safe, salted inner join.

    ``summary_df`` must have one row per group, with the group's row count in ``size_col``. Rows with a hot key
    are salted by a hash of ``id_col``, and the matching summary row is replicated for each salt.
    """
    summary_df = checkpoint(
        summary_df.withColumn("_key", struct(*join_keys)).drop(*join_keys)
    )
    df = df.withColumn("_key", struct(*join_keys))
    hot_groups_df = (
        summary_df.filter(col(size_col) > ROWS_PER_SALT)
        .orderBy(desc(size_col))
        .limit(_MAX_HOT_GROUPS)
    )
    hot_keys_df = hot_groups_df.select(
        "_key", ceil(col(size_col) / ROWS_PER_SALT).alias("_salts")
    )
    hot_keys_table = hot_keys_df.toArrow()
    if not hot_keys_table.num_rows:
        return df.join(summary_df, "_key").drop("_key")

    hot_keys_df = broadcast(
        df.sparkSession.createDataFrame(hot_keys_table, hot_keys_df.schema)
    )
    num_salts = coalesce("_salts", lit(1))
    salted_df = df.join(hot_keys_df, "_key", "left").withColumn(
        "_salt", pmod(xxhash64(id_col), num_salts)
    )
    replicated_df = summary_df.join(hot_keys_df, "_key", "left").withColumn(
        "_salt", explode(sequence(lit(0), num_salts - 1))
    )
    return (
        salted_df.drop("_salts")
        .join(replicated_df.drop("_salts"), ["_key", "_salt"])
        .drop("_key", "_salt")
    )
