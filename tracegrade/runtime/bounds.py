"""Size checks for collect and broadcast operations."""

from __future__ import annotations

import pickle
from collections.abc import Iterable, Sequence
from typing import Any

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import broadcast
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tracegrade.runtime.shipping import ship_package

MAX_CLASSES = 10_000
MAX_LOOKUP_ROWS = 100_000
MAX_BROADCAST_BYTES = 512 * 2**20


class TooLargeError(ValueError):
    """Raised when a value, such as the set of classes or a model, exceeds its size limit."""


def collect_bounded(df: DataFrame, max_rows: int, description: str) -> list[Row]:
    """Collect ``df``, raising an error that includes ``description`` if it exceeds ``max_rows``."""
    rows = df.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise TooLargeError(
            f"Expected at most {max_rows:,} {description}, but found more."
        )
    return rows


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_LOOKUP_ROWS) -> DataFrame:
    """Mark a narrow aggregate for a broadcast join, or return it unchanged if it exceeds ``max_rows``.

    Checking the size first avoids shuffling the large side. The planner cannot know the size of an aggregate in
    advance and would start shuffling both sides, often on a join key with only three distinct values.
    """
    head = df.limit(max_rows + 1).toArrow()
    if head.num_rows > max_rows:
        return df
    return broadcast(df.sparkSession.createDataFrame(head, df.schema))


def broadcast_checked(spark: SparkSession, value: Any, description: str) -> Broadcast:
    """Broadcast a model or similar object to Python workers, enforcing a size limit to protect their memory."""
    size_bytes = len(pickle.dumps(value, pickle.HIGHEST_PROTOCOL))
    if size_bytes > MAX_BROADCAST_BYTES:
        raise TooLargeError(
            f"Cannot broadcast {description}: {size_bytes:,} bytes exceed {MAX_BROADCAST_BYTES:,}."
        )
    ship_package(spark)
    return spark.sparkContext.broadcast(value)


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame from local rows, using Arrow to avoid running a job on Python workers."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
