"""Deduplication and filtering by id for the operators that compare documents with each other."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, max_by, struct

from tracegrade.llm.joins import broadcast_if_small, stored


def deduplicate_by_id(
    df: DataFrame,
    key: str = "doc_id",
    content_col: str = "text",
    ids: DataFrame | None = None,
) -> DataFrame:
    """Keep one row per id, choosing the maximum ``content_col``. All rows with a null id are kept.

    Only the ids are shuffled unless there are duplicates. Pass ``ids`` to read them from a cheaper table.
    """
    non_null_ids = (df if ids is None else ids).filter(col(key).isNotNull())
    duplicate_ids = non_null_ids.groupBy(key).count().filter("count > 1").select(key)
    if duplicate_ids.isEmpty():
        return df
    duplicate_ids = broadcast_if_small(stored(duplicate_ids, "repeated-ids"))
    packed = df.select(key, struct("*").alias("row"))
    max_row = max_by("row", struct(col("row")[content_col])).alias("row")
    deduplicated = (
        packed.join(duplicate_ids, key, "left_semi").groupBy(key).agg(max_row)
    )
    return (
        packed.join(duplicate_ids, key, "left_anti")
        .unionByName(deduplicated)
        .select("row.*")
    )


def select_texts_by_id(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, drop null ids, and deduplicate with :func:`deduplicate_by_id`."""
    texts = docs.select(col("doc_id").cast("long"), col("text").cast("string"))
    return deduplicate_by_id(texts.filter(col("doc_id").isNotNull()))


def exclude_ids(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` whose ``doc_id`` is not in ``excluded``, with columns unchanged."""
    ids = broadcast_if_small(stored(excluded.select("doc_id"), "unwanted-ids"))
    return docs.join(ids, docs["doc_id"] == ids["doc_id"], "left_anti")
