"""Process millions of small groups in batches, since the overhead of a window or call per group would dominate."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tracegrade.llm.words import Batches
from tracegrade.runtime.shipping import ship_package


def map_groups(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str, key: str
) -> DataFrame:
    """Apply ``func`` to batches of complete groups sorted by ``key``, which must be a non-null integer column.

    Each group must fit in memory.
    """
    ship_package(df.sparkSession)
    partitioned = df.repartition(key).sortWithinPartitions(key)
    return partitioned.mapInArrow(
        lambda batches: func(rebatch_by_group(batches, key)), schema
    )


def rebatch_by_group(batches: Batches, key: str) -> Batches:
    """Rebatch rows already sorted by ascending ``key`` so that no group spans batches. Never yields an empty batch."""
    pending, last_key = [], None
    for batch in filter(len, batches):
        keys = batch[key].to_numpy()
        split_index = keys.searchsorted(keys[-1])
        if split_index or (pending and keys[-1] != last_key):
            yield pa.concat_batches([*pending, batch[:split_index]])
            pending = []
        pending.append(batch[split_index:])
        last_key = keys[-1]
    if pending:
        yield pa.concat_batches(pending)


def group_start_mask(batch: pa.RecordBatch, *keys: str) -> np.ndarray:
    """Return a boolean mask of the rows whose keys differ from the previous row's."""
    columns = [batch[key].to_numpy() for key in keys]
    is_start = np.ones(len(batch), bool)
    is_start[1:] = np.logical_or.reduce(
        [values[1:] != values[:-1] for values in columns]
    )
    return is_start


def sort_ascending(batch: pa.RecordBatch, *columns: str) -> pa.RecordBatch:
    return batch.sort_by([(column, "ascending") for column in columns])
