"""Nearest-neighbour estimator of mutual information between numeric columns and a label (Ross 2014).

For each point the estimator needs ``m``, the number of points closer than its k-th neighbour of the same class.
Each column's points are sorted globally and split into runs of bounded size. Nearly all points have their
neighbours within their own run. The few at run boundaries are handled in a small second pass, which computes
their interval bounds and looks up the rank of each bound in the run that contains it.

Ties are broken with infinitesimal noise: a point is encoded as the complex number ``value + i * noise``, which
NumPy sorts by value first. Adding noise to the value itself would hit floating-point precision limits on large tables.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    expr,
    inline,
    last,
    lit,
    posexplode,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tracegrade.functions.columns import as_double_array, literal_at
from tracegrade.functions.numeric import digamma_sql
from tracegrade.functions.randomness import gaussian
from tracegrade.operators.profile import filled_counts, add_missing_column_rows
from tracegrade.runtime.arrays import rebatch, to_vector
from tracegrade.runtime.bounds import MAX_CLASSES, collect_bounded, create_local_df
from tracegrade.runtime.parallel import get_shuffle_partitions, repartition_to_cores
from tracegrade.runtime.shipping import ship_package
from tracegrade.runtime.storage import materialize

RUN_POINTS = 2_000_000

_RUN_SCHEMA = """feature int, value double, noise double, size long, points binary,
    tally array<struct<m: long, weight: long>>,
    edges array<struct<class_no: long, k: long, value: double, noise: double, unresolved: boolean>>"""


def _to_complex_points(table: pa.Table) -> np.ndarray:
    return to_vector(table["value"]) + 1j * to_vector(table["noise"])


def _knn_intervals(points: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Given one class's sorted points, return the open interval around each that extends to its k-th neighbour."""
    padded = np.concatenate([np.full(k, -np.inf), points, np.full(k, np.inf)])
    left = np.arange(len(points)) + k
    right = left.copy()
    for _ in range(k):
        move_left = points - padded[left - 1] < padded[right + 1] - points
        left -= move_left
        right += ~move_left
    neighbour = padded[np.where(move_left, left, right)]
    mirrored = points + (points - neighbour)
    return np.where(move_left, neighbour, mirrored), np.where(
        move_left, mirrored, neighbour
    )


def _summarize_run(run: pa.Table) -> dict:
    """Build a run's record: first point, serialized points, interior ``m`` frequencies and boundary points."""
    points = _to_complex_points(run)
    classes = to_vector(run["class_no"])
    k_values = to_vector(run["k"])
    counts, edges = [], []
    for class_no, first_idx in zip(*np.unique(classes, return_index=True)):
        class_points, k = points[classes == class_no], int(k_values[first_idx])
        low, high = _knn_intervals(class_points, k)
        counts.append(
            np.searchsorted(points, high[k:-k])
            - np.searchsorted(points, low[k:-k], "right")
        )
        # The outermost k points on each side are unresolved; the next k are their candidate neighbours.
        offsets = np.minimum(
            np.arange(len(class_points)), np.arange(len(class_points))[::-1]
        )
        edges += [
            {
                "class_no": int(class_no),
                "k": k,
                "value": point.real,
                "noise": point.imag,
                "unresolved": bool(offset < k),
            }
            for point, offset in zip(
                class_points[offsets < 2 * k], offsets[offsets < 2 * k]
            )
        ]
    m_frequencies = zip(*np.unique(np.concatenate(counts), return_counts=True))
    return {
        "feature": run["feature"][0].as_py(),
        "value": points[0].real,
        "noise": points[0].imag,
        "size": len(points),
        "points": points.tobytes(),
        "tally": [{"m": m, "weight": weight} for m, weight in m_frequencies],
        "edges": edges,
    }


def _build_runs(
    batches: Iterator[pa.RecordBatch], run_points: int, schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    for table in rebatch(batches, run_points):
        starts = np.unique(to_vector(table["feature"]), return_index=True)[1]
        for start, stop in zip(starts, [*starts[1:], table.num_rows]):
            yield pa.RecordBatch.from_pylist(
                [_summarize_run(table[start:stop])], schema
            )


def _compute_interval_bounds(edges: pa.Table) -> pa.Table:
    """Return the lower (``sign`` -1) and upper (+1) interval bounds of one class's unresolved boundary points."""
    edges = edges.sort_by([("value", "ascending"), ("noise", "ascending")])
    unresolved = np.flatnonzero(to_vector(edges["unresolved"]))
    low, high = _knn_intervals(_to_complex_points(edges), edges["k"][0].as_py())
    bounds = np.concatenate([low[unresolved], high[unresolved]])
    point_idx = np.tile(unresolved, 2)
    return pa.table(
        {
            "feature": edges["feature"].take(point_idx),
            "class_no": edges["class_no"].take(point_idx),
            "point": point_idx,
            "sign": np.repeat([-1, 1], len(unresolved)),
            "value": bounds.real.copy(),
            "noise": bounds.imag.copy(),
        }
    )


def _compute_signed_ranks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Count the points below each interval bound, signed so that a point's two ranks sum to its ``m``."""
    for batch in batches:
        for serialized_points, bound_list in zip(batch["points"], batch["ends"]):
            points = np.frombuffer(serialized_points.as_buffer(), complex)
            bounds = pa.Table.from_struct_array(bound_list.values)
            sign = to_vector(bounds["sign"])
            values = _to_complex_points(bounds)
            local_rank = np.where(
                sign > 0,
                np.searchsorted(points, values),
                np.searchsorted(points, values, "right"),
            )
            rank = pa.array(sign * (to_vector(bounds["start"]) + local_rank))
            yield from bounds.select(["feature", "class_no", "point"]).append_column(
                "rank", rank
            ).to_batches()


def _count_boundary_neighbours(runs: DataFrame) -> DataFrame:
    """Return ``(feature, m)`` for each point that could not be resolved within its own run."""
    bounds = (
        runs.select("feature", inline("edges"))
        .groupBy("feature", "class_no")
        .applyInArrow(
            _compute_interval_bounds,
            "feature int, class_no long, point long, sign long, value double, noise double",
        )
    )
    # Assign each bound to the last run that starts at or before it. A bound below all runs has rank 0.
    run_key = struct("feature", "value", "noise").alias("run")
    combined = runs.select("feature", "value", "noise", "size", run_key).unionByName(
        bounds, allowMissingColumns=True
    )
    window = (
        Window.partitionBy("feature")
        .orderBy("value", "noise", "sign")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    run_offset = F.sum("size").over(window) - last("size", True).over(window)
    assigned = combined.select(
        *bounds.columns,
        last("run", True).over(window).alias("run"),
        run_offset.alias("start"),
    )
    per_run = assigned.dropna(subset=["sign", "start"]).groupBy("run")
    lookups = per_run.agg(collect_list(struct(*bounds.columns, "start")).alias("ends"))
    ranks = (
        runs.select(run_key, "points")
        .join(lookups, "run")
        .mapInArrow(
            _compute_signed_ranks, "feature int, class_no long, point long, rank long"
        )
    )
    return (
        ranks.groupBy("feature", "class_no", "point")
        .agg(F.sum("rank").alias("m"))
        .select("feature", "m")
    )


def mutual_information(
    df: DataFrame,
    columns: Sequence[str],
    label: str,
    key: str,
    neighbours: int = 3,
    seed: int = 42,
    run_points: int = RUN_POINTS,
) -> DataFrame:
    """Return ``(column_name, n, information)`` in nats, estimated from each column's non-missing values.

    Classes with only one such value have no neighbour and are excluded. Tie-breaking noise is derived from ``key``.
    """
    spark = df.sparkSession
    ship_package(spark)
    counts = filled_counts(df.dropna(subset=[label]), columns, [label]).where(
        "n_filled > 1"
    )
    sizes = collect_bounded(
        counts.selectExpr("col_no - 1", label, "n_filled"),
        MAX_CLASSES * len(columns),
        "classes",
    )
    classes = create_local_df(
        spark,
        [
            (feature, value, i, size, min(neighbours, size - 1))
            for i, (feature, value, size) in enumerate(sizes)
        ],
        f"feature int, {label} {dict(df.dtypes)[label]}, class_no int, size long, k int",
    )
    points = (
        repartition_to_cores(
            df.select(key, label, as_double_array(columns).alias("_values"))
        )
        .select(key, label, posexplode("_values").alias("feature", "value"))
        .where("value IS NOT NULL")
        .join(broadcast(classes), ["feature", label])
        .withColumns(
            {
                "value": col("value") + 0.0,
                "noise": gaussian("ties", seed, key, "feature"),
            }
        )
        .select("feature", "value", "noise", "class_no", "k")
    )
    sort_keys = ["feature", "value", "noise"]
    sorted_points = points.repartitionByRange(
        get_shuffle_partitions(spark), *sort_keys
    ).sortWithinPartitions(*sort_keys)
    build_runs = functools.partial(
        _build_runs,
        run_points=run_points,
        schema=to_arrow_schema(StructType.fromDDL(_RUN_SCHEMA)),
    )
    runs = materialize(sorted_points.mapInArrow(build_runs, _RUN_SCHEMA), "runs")

    m_counts = runs.select("feature", inline("tally")).union(
        _count_boundary_neighbours(runs).withColumn("weight", lit(1))
    )
    m_terms = m_counts.selectExpr(
        "feature", "0 AS size", f"-weight * {digamma_sql('greatest(m, 1)')} AS term"
    )
    class_terms = classes.selectExpr(
        "feature", "size", f"size * ({digamma_sql('k')} - {digamma_sql('size')})"
    )
    totals = (
        m_terms.union(class_terms)
        .groupBy("feature")
        .agg(F.sum("size").alias("n"), F.sum("term").alias("total"))
    )
    # Round away floating-point differences caused by summation order, so results are reproducible.
    information = expr(f"round(greatest(0D, {digamma_sql('n')} + total / n), 10)")
    estimates = totals.select(
        literal_at(columns, "feature").alias("column_name"),
        "n",
        information.alias("information"),
    )
    return add_missing_column_rows(estimates, columns).fillna(0, ["n"])
