"""Find overlapping intervals within each group using a sweep line instead of a pairwise join."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tracegrade.llm.groups import sort_ascending, group_start_mask, map_groups

# The aggregate function (``np.minimum`` or ``np.maximum``) and its source column.
MinMaxAggregate = tuple[np.ufunc, str]


def find_overlaps(
    intervals: DataFrame, by: Sequence[str], depth: int, **extremes: MinMaxAggregate
) -> DataFrame:
    """Return the maximal ranges ``[start, stop)`` covered by at least ``depth`` of a group's half-open intervals.

    ``extremes`` are aggregated over the intervals that start or end within a range, endpoints included. All columns
    must be non-null integers, with 32-bit bounds. Intervals with the same ``by[0]`` value are processed in one sweep.
    """
    dtypes = dict(intervals.dtypes)
    source_cols = {name: name for name in (*by, "start", "stop")} | {
        name: col for name, (_, col) in extremes.items()
    }
    schema = ", ".join(f"`{name}` {dtypes[col]}" for name, col in source_cols.items())
    sweep = partial(_sweep_intervals, by=by, depth=depth, extremes=extremes)
    return map_groups(intervals, partial(map, sweep), schema, by[0])


def _sweep_intervals(
    intervals: pa.RecordBatch,
    by: Sequence[str],
    depth: int,
    extremes: dict[str, MinMaxAggregate],
) -> pa.RecordBatch:
    intervals = sort_ascending(
        intervals, *by, *[name for name in intervals.schema.names if name not in by]
    )
    positions = np.concatenate(
        [intervals["start"].to_numpy(), intervals["stop"].to_numpy()]
    )
    # Start events sort before stop events at the same position. Coverage returns to zero at the end of each group.
    events = np.argsort(
        np.tile(group_start_mask(intervals, *by).cumsum() << 32, 2) + positions,
        kind="stable",
    )
    is_stop = events >= len(intervals)
    coverage = np.cumsum(1 - 2 * is_stop) + is_stop
    in_overlap = coverage >= depth
    events, (first_idx, last_idx) = (
        events[in_overlap],
        np.flatnonzero(coverage[in_overlap] == depth).reshape(-1, 2).T,
    )
    row_idx = events % len(intervals)
    start = positions[events[first_idx]]
    stop = positions[events[last_idx]]
    overlaps = {name: intervals[name].take(row_idx[first_idx]) for name in by} | {
        "start": start,
        "stop": stop,
    }
    for name, (agg_func, col) in extremes.items():
        overlaps[name] = agg_func.reduceat(
            intervals[col].to_numpy()[row_idx], first_idx
        )
    return pa.record_batch(overlaps).filter(start < stop)
