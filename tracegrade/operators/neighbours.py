"""Approximate nearest-neighbour search within each class, avoiding an all-pairs comparison.

Each class is partitioned into cells around randomly sampled pivots. A point is indexed in the cell of its nearest
pivot and probes the cells of its few nearest pivots for neighbours. The probe count is tuned empirically:
a full scan finds the exact neighbours of a random sample, and the count is set high enough to reach the
target recall on that sample.

Each query probes its own cell first. The results give an upper bound on its neighbour distances, so the other cells
return only the few candidates within that bound.

Only the top level of pivots is broadcast, and its size is capped. Once the cap is reached, cells grow up to a maximum
size. Beyond that, levels are added, each with many times more pivots, and points are assigned to them by the same
nearest-neighbour search. The cost per point then grows with the logarithm of the class size and with the probe count.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    broadcast,
    col,
    collect_list,
    count,
    expr,
    lit,
    row_number,
    struct,
)

from tracegrade.functions.randomness import uniform
from tracegrade.operators.frequencies import count_class_sizes
from tracegrade.operators.salting import join_salted
from tracegrade.operators.sampling import sample_vectors
from tracegrade.runtime.arrays import from_matrix, to_matrix, to_vector
from tracegrade.runtime.bounds import (
    broadcast_checked,
    create_local_df,
    broadcast_if_small,
)
from tracegrade.runtime.parallel import get_shuffle_partitions
from tracegrade.runtime.storage import materialize

CELL_POINTS, MAX_CELL_POINTS = 256, 8_192
TILE_POINTS = 50_000

# Maximum number of top-level pivots per class, and the factor by which the pivot count grows at each level.
TOP_PIVOTS, FAN_OUT = 2_048, 32

_RECALL_SAMPLE_SIZE = 400
_DISTANCE_BATCH_SIZE = 2**20
_PREFILTER_BATCH_SIZE = 2**18

ArraysByClass = dict[Any, np.ndarray]


def _knn_indices(queries: np.ndarray, points: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of each query's ``k`` nearest points, nearest first."""
    k = min(k, len(points))
    sq_norms = (points**2).sum(axis=1)
    results = []
    batch_size = max(1, _DISTANCE_BATCH_SIZE // len(points))
    for start in range(0, len(queries), batch_size):
        partial_distances = (
            sq_norms - 2 * queries[start : start + batch_size] @ points.T
        )
        top_k = np.argpartition(partial_distances, k - 1, axis=1)[:, :k]
        order = np.argsort(
            np.take_along_axis(partial_distances, top_k, 1), axis=1, kind="stable"
        )
        results.append(np.take_along_axis(top_k, order, 1))
    return np.concatenate(results)


def _knn_matches(
    queries: np.ndarray, points: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return query indices, point indices and squared distances for each query's ``k`` nearest points."""
    top_k = _knn_indices(queries, points, k)
    query_idx = np.repeat(np.arange(len(queries)), top_k.shape[1])
    point_idx = top_k.ravel()
    return (
        query_idx,
        point_idx,
        ((queries[query_idx] - points[point_idx]) ** 2).sum(axis=1),
    )


def _prefilter_pairs(
    queries: np.ndarray, points: np.ndarray, bounds: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield query and point indices for all pairs within the query's squared distance bound.

    Uses one float32 matrix product with a rounding tolerance, so a few pairs just beyond the bound may be included.
    """
    centre = points.mean(axis=0)
    n_dims = points.shape[1]
    scale = max(np.abs(matrix - centre).max() for matrix in (queries, points)) or 1.0
    queries, points = (queries - centre) / scale, (points - centre) / scale
    tolerance = 4 * (n_dims + 4) * float(np.finfo(np.float32).eps)
    scaled_bounds = (
        np.minimum(bounds / scale / scale, 4 * n_dims) * (1 + tolerance) + 1e-30
    )
    query_sq_norms, point_sq_norms = (
        (matrix**2).sum(axis=1) * (1 - tolerance) for matrix in (queries, points)
    )
    left = np.column_stack(
        [queries, query_sq_norms - scaled_bounds, np.ones(len(queries))]
    ).astype(np.float32)
    right = np.vstack([-2 * points.T, np.ones(len(points)), point_sq_norms]).astype(
        np.float32
    )
    batch_size = max(1, _PREFILTER_BATCH_SIZE // len(points))
    for start in range(0, len(queries), batch_size):
        query_idx, point_idx = np.divmod(
            np.flatnonzero(left[start : start + batch_size] @ right <= 0), len(points)
        )
        yield start + query_idx, point_idx


def _knn_matches_within_bounds(
    queries: np.ndarray, points: np.ndarray, k: int, bounds: np.ndarray
) -> list[np.ndarray]:
    """Return the :func:`_knn_matches` results within each query's squared distance bound.

    Only queries that are unbounded or have more than ``k`` candidates are ranked.
    """
    needs_ranking, results = np.isinf(bounds), []
    if len(bounded_idx := np.flatnonzero(~needs_ranking)):
        for local_idx, point_idx in _prefilter_pairs(
            queries[bounded_idx], points, bounds[bounded_idx]
        ):
            query_idx = bounded_idx[local_idx]
            needs_ranking[query_idx[k:][query_idx[k:] == query_idx[:-k]]] = True
            query_idx, point_idx = (
                query_idx[~needs_ranking[query_idx]],
                point_idx[~needs_ranking[query_idx]],
            )
            results.append(
                (
                    query_idx,
                    point_idx,
                    ((queries[query_idx] - points[point_idx]) ** 2).sum(axis=1),
                )
            )
    if len(ranked_idx := np.flatnonzero(needs_ranking)):
        local_idx, point_idx, distance = _knn_matches(queries[ranked_idx], points, k)
        results.append((ranked_idx[local_idx], point_idx, distance))
    query_idx, point_idx, distance = map(np.concatenate, zip(*results))
    return [
        array[~(distance > bounds[query_idx])]
        for array in (query_idx, point_idx, distance)
    ]


def _to_vector_matrix(rows: pa.RecordBatch | pa.Table) -> np.ndarray:
    return to_matrix(rows["vector"], len(rows["vector"][0]))


def _split_by_class(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[Any, pa.RecordBatch]]:
    for batch in batches:
        for label in batch["label"].unique():
            yield label.as_py(), batch.filter(pc.equal(batch["label"], label))


def _find_exact_neighbours(
    points: DataFrame, samples: ArraysByClass, k: int
) -> list[Row]:
    """Collect ``(label, asker, vector)`` for the ``k`` nearest other points of each sampled query, using a full scan."""
    broadcast_samples = broadcast_checked(
        points.sparkSession, samples, "the audited points"
    )

    def find_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for label, rows in _split_by_class(batches):
            query_idx, point_idx, distance = _knn_matches(
                broadcast_samples.value[label], _to_vector_matrix(rows), k + 1
            )
            yield rows.take(point_idx).append_column(
                "asker", pa.array(query_idx)
            ).append_column("distance", pa.array(distance))

    vectors = points.select("label", "vector")
    candidates = vectors.mapInArrow(
        find_candidates,
        f"{vectors.schema.toNullable().toDDL()}, asker long, distance double",
    )
    rank = row_number().over(
        Window.partitionBy("label", "asker").orderBy("distance", "vector")
    )
    nearest = candidates.withColumn("rank", rank).filter(col("rank").between(2, k + 1))
    return nearest.select("label", "asker", "vector").collect()


def _tune_probe_counts(
    ground_truth: list[Row],
    pivots: ArraysByClass,
    samples: ArraysByClass,
    recall: float,
) -> dict:
    """Return, per class, the number of cells to probe to reach the target ``recall`` on the sampled queries."""
    required_probes: dict[Any, list[int]] = {label: [1] for label in pivots}
    for label, query_idx, vector in ground_truth:
        pivot_distances = ((pivots[label] - samples[label][query_idx]) ** 2).sum(axis=1)
        neighbour_cell = _knn_indices(np.array([vector]), pivots[label], 1)[0, 0]
        required_probes[label].append(
            int((pivot_distances <= pivot_distances[neighbour_cell]).sum())
        )
    return {
        label: int(np.quantile(ranks, recall, method="higher"))
        for label, ranks in required_probes.items()
    }


def _search_tile(tile: pa.Table, k: int) -> pa.Table:
    """Find each query's ``k`` nearest indexed points in the tile, limited to those within its ``bound``."""
    tile = tile.sort_by("id")
    members = tile.filter(tile["stored"])
    queries = tile.filter(pc.invert(tile["stored"]))
    query_idx = np.zeros(0, int)
    point_idx = np.zeros(0, int)
    distance = np.zeros(0)
    if members.num_rows and queries.num_rows:
        query_idx, point_idx, distance = _knn_matches_within_bounds(
            _to_vector_matrix(queries),
            _to_vector_matrix(members),
            k,
            to_vector(queries["bound"]),
        )
    ids = {
        "asker": to_vector(queries["id"])[query_idx],
        "id": to_vector(members["id"])[point_idx],
    }
    return pa.table({**ids, "distance": distance})


def _search_cells(
    placed: DataFrame,
    is_member: Column,
    asks: Column,
    k: int,
    tile_points: int,
    lead: int = 1,
) -> DataFrame:
    """Return ``(asker, id, distance, rank)`` for the ``k`` nearest members of the cells each query probes.

    The first ``lead`` cells are probed in an initial pass, whose ``k``-th distance bounds the search of the rest.
    """
    members = placed.filter(is_member).selectExpr(
        "label", "cells[0] AS cell", "id", "vector"
    )
    queries = placed.filter(asks).select("label", "cells", "id", "vector")
    initial_probes = queries.withColumns(
        {"cells": F.slice("cells", 1, lead), "bound": lit(math.inf)}
    )
    initial_matches = materialize(
        _keep_top_k(_probe_cells(members, initial_probes, k, tile_points), k), "nearby"
    )
    bounds = initial_matches.filter(col("rank") == k).selectExpr(
        "asker AS id", "distance AS bound"
    )
    remaining_probes = queries.withColumn(
        "cells", F.slice("cells", lead + 1, F.size("cells"))
    ).join(bounds, "id", "left")
    remaining_matches = _probe_cells(
        members, remaining_probes.fillna({"bound": math.inf}), k, tile_points
    )
    return _keep_top_k(initial_matches.drop("rank").union(remaining_matches), k)


def _keep_top_k(candidates: DataFrame, k: int) -> DataFrame:
    rank = row_number().over(Window.partitionBy("asker").orderBy("distance", "id"))
    return candidates.withColumn("rank", rank).filter(col("rank") <= k)


def _probe_cells(
    members: DataFrame, queries: DataFrame, k: int, tile_points: int
) -> DataFrame:
    """Return ``(asker, id, distance)`` for the nearest members within a query's ``bound`` in each of its ``cells``.

    To handle skew, a large cell is split into a grid of tiles, each with a bounded number of members and queries.
    """
    probes = queries.selectExpr(
        "label", "explode(cells) AS cell", "id", "vector", "bound", "false AS stored"
    )
    combined = members.selectExpr("*", "0D AS bound", "true AS stored").union(probes)
    grid_sizes = combined.groupBy("label", "cell").agg(
        expr(f"ceil(count_if(stored) / {tile_points}) AS across"),
        expr(f"ceil(count_if(NOT stored) / {tile_points}) AS down"),
    )
    tiles = (
        combined.join(
            broadcast_if_small(grid_sizes.filter("across > 0 AND down > 0")),
            ["label", "cell"],
        )
        .withColumn(
            "other", expr("explode(sequence(0L, IF(stored, down, across) - 1))")
        )
        .withColumn("own", expr("pmod(xxhash64(id), IF(stored, across, down))"))
        .selectExpr(
            *combined.columns,
            "IF(stored, own * down + other, other * down + own) AS tile",
        )
    )
    return (
        tiles.repartition(
            get_shuffle_partitions(members.sparkSession), "label", "cell", "tile"
        )
        .groupBy("label", "cell", "tile")
        .applyInArrow(
            lambda tile: _search_tile(tile, k), "asker long, id long, distance double"
        )
    )


def _assign_cells(
    points: DataFrame, pivots: ArraysByClass, probe_counts: dict
) -> DataFrame:
    """Add a ``cells`` column listing the top-level cells each point probes, starting with its own."""
    broadcast_pivots = broadcast_checked(points.sparkSession, pivots, "the pivots")

    def add_nearest_cells(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for label, rows in _split_by_class(batches):
            cells = _knn_indices(
                _to_vector_matrix(rows),
                broadcast_pivots.value[label],
                probe_counts[label],
            )
            yield rows.append_column("cells", from_matrix(cells))

    return materialize(
        points.mapInArrow(
            add_nearest_cells, f"{points.schema.toDDL()}, cells array<long>"
        ),
        "cells",
    )


def _refine_cells(
    placed: DataFrame, is_pivot: Column, n_probes: int, tile_points: int
) -> DataFrame:
    """Replace ``cells`` with those of the nearest next-level pivots. A class with no pivots gets a single cell."""
    nearest_pivots = _search_cells(
        placed,
        is_pivot,
        lit(True),
        n_probes,
        tile_points,
        math.ceil(2 * n_probes / FAN_OUT),
    )
    sorted_cells = array_sort(collect_list(struct("rank", "id")))["id"].alias("cells")
    cell_lists = (
        nearest_pivots.groupBy("asker")
        .agg(sorted_cells)
        .withColumnRenamed("asker", "id")
    )
    refined = placed.drop("cells").join(cell_lists, "id", "left")
    return materialize(
        refined.withColumn("cells", expr("coalesce(cells, array(0L))")), "cells"
    )


def _measure_recall(
    points: DataFrame,
    matches: DataFrame,
    samples: ArraysByClass,
    ground_truth: list[Row],
) -> float:
    """Compute recall on the sampled queries, counting any match as close as a true neighbour as a hit."""
    sq_radii: dict[tuple, float] = {}
    for label, query_idx, vector in ground_truth:
        sq_radii[label, query_idx] = max(
            sq_radii.get((label, query_idx), 0.0),
            ((samples[label][query_idx] - vector) ** 2).sum(),
        )
    rows = [
        (label, samples[label][query_idx].tolist(), sq_radius * (1 + 1e-9))
        for (label, query_idx), sq_radius in sq_radii.items()
    ]
    schema = f"label {dict(points.dtypes)['label']}, vector array<double>, reach double"
    bounds = create_local_df(points.sparkSession, rows, schema)
    queries = (
        points.filter("asks")
        .join(broadcast(bounds), ["label", "vector"])
        .selectExpr("id AS asker", "reach")
    )
    return matches.join(broadcast(queries), "asker").filter(
        "rank > 1 AND distance <= reach"
    ).count() / len(ground_truth)


def _find_neighbours(
    points: DataFrame,
    k: int,
    seed: int,
    recall: float,
    cell_points: int | None,
    tile_points: int,
) -> DataFrame:
    """Return ``(asker, id, distance, rank)`` for each query point itself and its ``k`` nearest neighbours."""
    queries = points.filter("asks")
    is_query = col("asks")
    class_sizes = count_class_sizes(queries, "label")
    max_class_size = max(class_sizes.values(), default=0)
    # Comparing more points within a task is much cheaper than the shuffles needed for another level.
    cell_points = cell_points or min(
        MAX_CELL_POINTS, max(CELL_POINTS, math.ceil(max_class_size / TOP_PIVOTS))
    )
    # Points per pivot at each level, from the top down.
    cell_sizes = [cell_points]
    while max_class_size // cell_sizes[0] > TOP_PIVOTS:
        cell_sizes.insert(0, cell_sizes[0] * FAN_OUT)
    pivot_counts = {
        label: max(1, size // cell_sizes[0]) for label, size in class_sizes.items()
    }
    pivots = sample_vectors(queries, "id", class_sizes, pivot_counts, "pivots", seed)
    probe_counts, samples, ground_truth = class_sizes, {}, []
    if recall < 1 and max_class_size >= 2 * cell_points:
        samples = sample_vectors(
            queries,
            "id",
            class_sizes,
            dict.fromkeys(class_sizes, _RECALL_SAMPLE_SIZE),
            "audited points",
            seed,
        )
        ground_truth = _find_exact_neighbours(points, samples, k)
        probe_counts = _tune_probe_counts(ground_truth, pivots, samples, recall)
    if ground_truth and len(cell_sizes) > 1:
        # Downsample so top-level cells match the leaf cell size, to estimate the probe count needed at the leaf level.
        downsampled = points.filter(
            uniform("thinned", seed, "id") < cell_points / cell_sizes[0]
        )
        probe_counts = _tune_probe_counts(
            _find_exact_neighbours(downsampled, samples, k),
            pivots,
            samples,
            (3 + recall) / 4,
        )
    while True:
        placed = _assign_cells(points, pivots, probe_counts)
        for cell_size in cell_sizes[1:]:
            is_pivot = is_query & (uniform("pivots", seed, "id") < 1 / cell_size)
            placed = _refine_cells(
                placed, is_pivot, max(probe_counts.values()), tile_points
            )
        matches = _search_cells(placed, lit(True), is_query, k + 1, tile_points)
        # Probe counts were tuned on the top level only, so a multi-level search also validates its final recall.
        if len(cell_sizes) == 1 or not ground_truth:
            return matches
        matches = materialize(matches, "neighbours")
        if (
            min(probe_counts.values()) >= max_class_size
            or _measure_recall(points, matches, samples, ground_truth) >= recall
        ):
            return matches
        probe_counts = {label: 2 * n_probes for label, n_probes in probe_counts.items()}


def with_neighbours(
    points: DataFrame,
    k: int,
    seed: int,
    recall: float = 0.98,
    cell_points: int | None = None,
    tile_points: int = TILE_POINTS,
) -> DataFrame:
    """Add ``neighbours`` to ``(id, label, vector)``: the id and vector of the ``k`` nearest other points in the class.

    ``recall`` is the target fraction of true neighbours; the rest are the next closest found. A value of 1 probes
    every cell and is exact. Classes with fewer than ``k`` other points yield shorter lists. Unless ``cell_points``
    is set, the cell size is derived from the size of the largest class.
    """
    # Duplicate vectors need at most k + 1 copies as candidates and only one as a query.
    copy_no = row_number().over(Window.partitionBy("label", "vector").orderBy("id"))
    capped = points.withColumn("copy_no", copy_no).filter(col("copy_no") <= k + 1)
    candidates = materialize(
        capped.selectExpr("id", "label", "vector", "copy_no = 1 AS asks"), "points"
    )
    matches = _find_neighbours(
        candidates, k, seed, recall, cell_points, tile_points
    ).join(candidates.select("id", "vector"), "id")
    neighbour_lists = matches.groupBy(col("asker").alias("id")).agg(
        array_sort(collect_list(struct("rank", matches["id"], "vector"))).alias(
            "neighbours"
        )
    )
    distinct_vectors = points.groupBy("label", "vector").agg(
        F.min("id").alias("id"), count("*").alias("copies")
    )
    joined = join_salted(
        points,
        distinct_vectors.join(neighbour_lists, "id").drop("id"),
        ["label", "vector"],
        "copies",
        "id",
    )
    exclude_self_sql = f"slice(filter(neighbours, other -> other.id != id), 1, {k})"
    return joined.selectExpr(
        *points.columns,
        f"transform({exclude_self_sql}, it -> struct(it.id, it.vector)) AS neighbours",
    )
