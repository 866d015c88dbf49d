"""Streaming deduplication."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import sha2, to_json, unhex

from tracegrade.functions.columns import quoted

_TIMESTAMP_MICROS_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"
_SERIALIZATION_OPTIONS = {
    "timestampFormat": f"{_TIMESTAMP_MICROS_FORMAT}XXX",
    "timestampNTZFormat": _TIMESTAMP_MICROS_FORMAT,
    "timeZone": "UTC",
}


def content_digest(df: DataFrame) -> Column:
    """Return the 32-byte SHA-256 digest of each row. The risk of a collision is negligible."""
    # Adding zero normalises -0.0 to 0.0; the two would otherwise serialise differently.
    column_exprs = [
        f"{quoted(name)} + 0D" if dtype == "double" else quoted(name)
        for name, dtype in df.dtypes
    ]
    row_struct = F.expr(
        f"struct({', '.join(f'{expr} AS `{index}`' for index, expr in enumerate(column_exprs))})"
    )
    return unhex(
        sha2(
            to_json(row_struct, _SERIALIZATION_OPTIONS | {"ignoreNullFields": "true"}),
            256,
        )
    )


def deduplicate_stream(stream_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate a stream on ``keys``, regardless of how late duplicates arrive.

    Streaming deduplication shuffles every duplicate to the task that holds its key's state. Deduplicating each
    Arrow batch first prevents a hot key from overloading that task.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed_keys = pa.table(batch.select(keys)).append_column(
                "_at", pa.array(np.arange(batch.num_rows))
            )
            first_indices = indexed_keys.group_by(keys, use_threads=False).aggregate(
                [("_at", "min")]
            )["_at_min"]
            yield batch.take(first_indices.combine_chunks())

    return stream_df.mapInArrow(deduplicate_batches, stream_df.schema).dropDuplicates(
        keys
    )
