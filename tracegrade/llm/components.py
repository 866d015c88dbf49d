"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from tracegrade.llm.joins import lookup, stored


def connected_components(pairs_df: DataFrame) -> DataFrame:
    """Given edges ``(doc_id, other_id)``, return ``(doc_id, component_id)`` for all but each component's smallest id.

    The iteration count is roughly logarithmic in the graph's diameter. High-degree nodes are only aggregated or
    salted, which limits skew. Each step's edges are materialized, so losing an executor recomputes at most one step.
    """
    high = greatest("doc_id", "other_id")
    low = least("doc_id", "other_id")
    edges_df = stored(
        pairs_df.select(high.alias("high"), low.alias("low"))
        .filter("high > low")
        .distinct(),
        "edges",
    )
    while not _has_converged(edges_df):
        edges_df = stored(_large_star(stored(_small_star(edges_df), "edges")), "edges")
    return edges_df.select(
        col("high").alias("doc_id"), col("low").alias("component_id")
    )


def _has_converged(edges_df: DataFrame) -> bool:
    """Return True if every node with a smaller neighbour has degree 1."""
    endpoints_df = edges_df.select(
        posexplode(array("low", "high")).alias("is_high", "node")
    )
    degrees_df = endpoints_df.groupBy("node").agg(
        F.max("is_high").alias("is_high"), count("*").alias("degree")
    )
    return degrees_df.filter("is_high = 1 AND degree > 1").isEmpty()


def _min_neighbours(edges_df: DataFrame, join_key: str) -> DataFrame:
    return stored(
        edges_df.groupBy(col("high").alias(join_key)).agg(F.min("low").alias("least")),
        "least-neighbours",
    )


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    joined_df = lookup(
        edges_df, _min_neighbours(edges_df, "high"), "high", spread_by="low"
    )
    node = when(col("low") == col("least"), col("high")).otherwise(col("low"))
    return joined_df.select(node.alias("high"), col("least").alias("low"))


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined_df = lookup(
        edges_df, _min_neighbours(edges_df, "low"), "low", spread_by="high", how="left"
    )
    return joined_df.select("high", coalesce("least", "low").alias("low")).distinct()
