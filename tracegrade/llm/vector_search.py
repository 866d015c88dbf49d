"""Approximate maximum inner product search (MIPS), using one robust-pruned graph per shard.

Vectors are hash-partitioned by id into shards of bounded size, so duplicates and dense regions do not cause skew. Each
query block is searched against every shard, and the per-shard results are rescored exactly and merged.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    desc,
    exists,
    explode,
    forall,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    sqrt,
    xxhash64,
)

from tracegrade.llm.documents import deduplicate_by_id
from tracegrade.llm.joins import lookup, stored
from tracegrade.llm.pruned_graph import beam_search, build_graph
from tracegrade.llm.words import lengths_to_offsets
from tracegrade.runtime.arrays import from_matrix, to_matrix
from tracegrade.runtime.parallel import get_shuffle_partitions
from tracegrade.runtime.shipping import ship_package

# Shard size scales with the square root of the row count, balancing index build cost against query fan-out.
_SHARD_ROWS_PER_ROOT = 16
MAX_SHARD_ROWS, MAX_SHARD_VALUES = 2**17, 2**23

_AUDIT_QUERIES, _SEARCHED_AT_ONCE = 64, 256

_SHARD = ("dimensions", "shard")
_VISIT = ("dimensions", "shard", "block")
_INDEX_SCHEMA = "dimensions int, shard long, vec_id long, vector array<double>, node int, edges array<int>"


@dataclass(frozen=True)
class GraphConfig:
    """Graph build parameters: neighbours per node (``degree``), search width (``beam``), pruning factor (``alpha``)."""

    degree: int = 32
    beam: int = 64
    alpha: float = 1.2


def build_index(vectors: DataFrame, config: GraphConfig = GraphConfig()) -> DataFrame:
    """Index ``vectors`` (``vec_id``, ``embedding``) as a DataFrame with one row per vector, its shard and its edges.

    Drops rows with a null id, and vectors that are null, empty, all zero or contain a null or non-finite value. Rows
    are deduplicated by id, keeping the greatest vector. Identical vectors within a shard share a node. Other columns
    are ignored, and empty input produces an empty index.
    """
    ship_package(vectors.sparkSession)
    valid_vectors = _filter_valid_vectors(vectors)
    partitioned = _assign_partitions(
        valid_vectors,
        _count_partitions(valid_vectors, sqrt("count") * _SHARD_ROWS_PER_ROOT),
        "shard",
    )
    shards = partitioned.repartition(
        get_shuffle_partitions(vectors.sparkSession), *_SHARD
    ).groupBy(*_SHARD)
    return stored(
        shards.applyInArrow(lambda shard: _index_shard(shard, config), _INDEX_SCHEMA),
        "vector-index",
    )


def search(
    index: DataFrame, queries: DataFrame, k: int = 20, recall: float = 0.97
) -> DataFrame:
    """Return the approximate top ``k`` as ``query_id``, 1-based ``rank``, ``vec_id`` and exact inner product ``score``.

    Queries are filtered and deduplicated as in :func:`build_index`. Each is compared with vectors of the same
    dimension, excluding the one with its own id. Ties go to the smaller id. In each shard, the beam is widened until a
    sample of the queries reaches ``recall`` against a brute-force search.
    """
    ship_package(index.sparkSession)
    valid_queries = _filter_valid_vectors(queries)
    block_counts = _count_partitions(valid_queries, lit(MAX_SHARD_ROWS))
    shard_counts = stored(
        index.groupBy("dimensions").agg((F.max("shard") + 1).alias("parts")),
        "shard-counts",
    )
    replicated_queries = _replicate_to_partitions(
        _assign_partitions(valid_queries, block_counts, "block"), shard_counts, "shard"
    )
    n_partitions = get_shuffle_partitions(index.sparkSession)
    query_groups = replicated_queries.repartition(n_partitions, *_VISIT).groupBy(
        *_VISIT
    )
    index_groups = (
        _replicate_to_partitions(index, block_counts, "block")
        .repartition(n_partitions, *_VISIT)
        .groupBy(*_VISIT)
    )
    candidates = query_groups.cogroup(index_groups).applyInArrow(
        lambda block, shard: _search_shard(block, shard, k, recall),
        "query_id long, vec_id long, score double",
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    df = vectors.select(
        col("vec_id").cast("long"),
        col("embedding").cast("array<double>").alias("vector"),
    )
    is_finite = forall("vector", lambda value: F.abs(value) < float("inf"))
    df = df.filter(
        col("vec_id").isNotNull()
        & is_finite
        & exists("vector", lambda value: value != 0)
    )
    return deduplicate_by_id(df, "vec_id", "vector").withColumn(
        "dimensions", size("vector")
    )


def _count_partitions(vectors: DataFrame, target_rows: Column) -> DataFrame:
    """Return the number of bounded-size partitions (``parts``) needed for each vector dimensionality."""
    rows_per_partition = least(
        target_rows, lit(MAX_SHARD_ROWS), MAX_SHARD_VALUES / col("dimensions")
    )
    counts = vectors.groupBy("dimensions").count()
    return stored(
        counts.select(
            "dimensions", ceil(col("count") / rows_per_partition).alias("parts")
        ),
        "part-counts",
    )


def _assign_partitions(
    vectors: DataFrame, partition_counts: DataFrame, partition_col: str
) -> DataFrame:
    joined = lookup(vectors, partition_counts, "dimensions", spread_by="vec_id")
    return joined.withColumn(
        partition_col, pmod(xxhash64("vec_id"), col("parts"))
    ).drop("parts")


def _replicate_to_partitions(
    vectors: DataFrame, partition_counts: DataFrame, partition_col: str
) -> DataFrame:
    joined = lookup(vectors, partition_counts, "dimensions", spread_by="vec_id")
    return joined.withColumn(
        partition_col, explode(sequence(lit(0), col("parts") - 1))
    ).drop("parts")


def _to_vector_matrix(table: pa.Table) -> np.ndarray:
    return to_matrix(table["vector"], table["dimensions"][0].as_py())


def _rescale_vectors(vectors: np.ndarray, axis: int | None = None) -> np.ndarray:
    """Scale to [-1, 1] so that products cannot overflow, then cast to float32. Scaling preserves the ranking."""
    return (vectors / np.abs(vectors).max(axis=axis, keepdims=True)).astype(np.float32)


def _index_shard(shard: pa.Table, config: GraphConfig) -> pa.Table:
    unique, inverse = np.unique(_to_vector_matrix(shard), axis=0, return_inverse=True)
    order = np.random.default_rng(0).permutation(len(unique))
    points = _rescale_vectors(unique[order])
    nodes = np.argsort(order).astype(np.int32)[inverse]
    # Add a coordinate that places all points on a sphere, reducing MIPS to nearest-neighbour search.
    squared_norms = (points**2).sum(axis=1)
    augmented = np.column_stack([points, np.sqrt(squared_norms.max() - squared_norms)])
    edges = build_graph(augmented, config.degree, config.beam, config.alpha)
    table = shard.select([*_SHARD, "vec_id", "vector"])
    return table.append_column("node", pa.array(nodes)).append_column(
        "edges", from_matrix(edges[nodes])
    )


def _search_shard(block: pa.Table, shard: pa.Table, k: int, recall: float) -> pa.Table:
    results = [
        pa.table(
            {
                "query_id": np.empty(0, np.int64),
                "vec_id": np.empty(0, np.int64),
                "score": np.empty(0),
            }
        )
    ]
    if block.num_rows and shard.num_rows:
        block = block.sort_by("vec_id")
        shard = shard.sort_by([("node", "ascending"), ("vec_id", "ascending")])
        offsets = lengths_to_offsets(np.bincount(shard["node"].to_numpy()))
        nodes = shard.take(offsets[:-1])
        ids = shard["vec_id"].to_numpy()
        vectors = _to_vector_matrix(nodes)
        edges = to_matrix(nodes["edges"], len(nodes["edges"][0]))
        points = _rescale_vectors(vectors)
        queries = _rescale_vectors(_to_vector_matrix(block), axis=1)
        beam_width = _tune_beam_width(
            points, edges, queries[:: -(-len(queries) // _AUDIT_QUERIES)], k + 1, recall
        )
        for start in range(0, block.num_rows, _SEARCHED_AT_ONCE):
            batch = slice(start, start + _SEARCHED_AT_ONCE)
            # Rescore twice as many candidates as needed, in case float32 rounding misordered close scores.
            candidates = beam_search(points, edges, queries[batch], beam_width)[
                :, : 2 * (k + 1)
            ]
            results.append(
                _select_top_k(block[batch], candidates, vectors, offsets, ids, k)
            )
    return pa.concat_tables(results)


def _tune_beam_width(
    points: np.ndarray,
    edges: np.ndarray,
    sample_queries: np.ndarray,
    k: int,
    recall: float,
) -> int:
    """Double the beam width until recall@k on the sample queries reaches ``recall``."""
    k = min(k, len(points))
    scores = sample_queries @ points.T
    kth_scores = np.sort(scores, axis=1)[:, [-k]]
    beam_width = 2 * k
    while beam_width < len(points):
        candidates = beam_search(points, edges, sample_queries, beam_width)[:, :k]
        if (
            np.mean(
                (np.take_along_axis(scores, candidates, axis=1) >= kth_scores)
                & (candidates >= 0)
            )
            >= recall
        ):
            break
        beam_width *= 2
    return beam_width


def _select_top_k(
    block: pa.Table,
    candidates: np.ndarray,
    vectors: np.ndarray,
    offsets: np.ndarray,
    ids: np.ndarray,
    k: int,
) -> pa.Table:
    """Return each query's top ``k`` rows from its candidate nodes. Node ``i`` has rows ``offsets[i]:offsets[i + 1]``."""
    query_indices = np.nonzero(candidates >= 0)[0]
    nodes = candidates[candidates >= 0]
    # Sum from left to right so that identical vectors get exactly the same score in every shard.
    scores = np.cumsum(
        _to_vector_matrix(block)[query_indices] * vectors[nodes], axis=1
    )[:, -1]
    rows_per_node = np.minimum(np.diff(offsets)[nodes], k + 1)
    hits = np.repeat(np.arange(len(nodes)), rows_per_node)
    vec_ids = ids[
        offsets[nodes[hits]]
        + np.arange(len(hits))
        - lengths_to_offsets(rows_per_node)[hits]
    ]
    query_ids = block["vec_id"].to_numpy()[query_indices[hits]]
    table = pa.table(
        {"query_id": query_ids, "vec_id": vec_ids, "score": scores[hits]}
    ).filter(query_ids != vec_ids)
    table = table.sort_by(
        [("query_id", "ascending"), ("score", "descending"), ("vec_id", "ascending")]
    )
    sorted_query_ids = table["query_id"].to_numpy()
    return table.filter(
        np.arange(len(sorted_query_ids))
        - np.searchsorted(sorted_query_ids, sorted_query_ids)
        < k
    )
