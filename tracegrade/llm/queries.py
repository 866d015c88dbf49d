"""Predefined queries over a directory with ``documents``, ``labels``, ``benchmark``, ``pages`` and ``embeddings``."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array_join,
    coalesce,
    col,
    crc32,
    greatest,
    lit,
    octet_length,
    regexp_extract,
    sha2,
    size,
    xxhash64,
)

from tracegrade.llm import vector_search
from tracegrade.llm.byte_bpe import ByteBpe
from tracegrade.llm.decontamination import find_contamination
from tracegrade.llm.jaccard_join import cluster_near_duplicates
from tracegrade.llm.joins import salted_join
from tracegrade.llm.quality import fit_quality
from tracegrade.llm.sharding import assign_shards
from tracegrade.llm.substring_dedup import remove_repeats, find_repeats
from tracegrade.llm.text_classifier import TextClassifier
from tracegrade.llm.toxicity import fit_toxicity
from tracegrade.llm.url_filter import Rule, classify_urls
from tracegrade.llm.urls import extract_path
from tracegrade.runtime.storage import materialize
from tracegrade.sources.tables import read_table

URL_RULES = (
    Rule("allow", "com", "/"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
)
SHARDS, ID_BYTES = 24, 8
QUALITY_THRESHOLD, TOXICITY_THRESHOLD = 0.5, 0.7
RANKS_FILE = "byte_bpe_50k.tiktoken"


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked using ``URL_RULES``, falling back to host reputation.

    The trailing number in a page's path is the id of its document. The page is bad if that document is labelled toxic
    or low quality, and unlabelled if the document has no labels.
    """
    pages = read_table(spark, data_dir, "pages")
    doc_id = regexp_extract(
        extract_path(col("url")), r"/(\d++)(/|\.\w++)?\z", 1
    ).try_cast("long")
    is_bad = greatest(col("quality") == 0, col("toxic") == 1)
    labels = read_table(spark, data_dir, "labels").select("doc_id", is_bad.alias("bad"))
    outcomes = salted_join(
        pages.select("page_id", "url", doc_id.alias("doc_id")),
        labels,
        "doc_id",
        spread_by="page_id",
    )
    return classify_urls(pages, outcomes, URL_RULES)


def shingle_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents into connected components, linking pairs with three-word shingle Jaccard similarity >= 0.9."""
    return cluster_near_duplicates(
        read_table(spark, data_dir, "documents"), shingle_words=3, threshold=0.9
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 24 shards of nearly equal byte size. Identical texts share a shard; null counts as empty."""
    text = coalesce(col("text"), lit("")).cast("binary")
    manifest = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (octet_length(text).cast("long") + ID_BYTES).alias("size"),
        crc32(text).alias("text_crc32"),
        xxhash64(text).alias("text_hash"),
    )
    assignments = assign_shards(
        materialize(manifest), SHARDS, col("text_hash"), col("size"), col("doc_id")
    )
    balance_metric = lit("bytes").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    return assignments.select(
        "doc_id", "size", "text_crc32", balance_metric, "shard", "slot", grown_shard
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search the graph index for the 20 approximate nearest neighbours, by inner product, of every 20th vector."""
    vectors = read_table(spark, data_dir, "embeddings")
    return vector_search.search(
        vector_search.build_index(vectors),
        vectors.filter(col("vec_id") % 20 == 0),
        k=20,
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50 or more words that occur in an earlier document, and report the removed spans."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    deduplicated = remove_repeats(docs, find_repeats(docs), spans_as="removed_spans")
    removed_bytes = aggregate(
        "removed_spans", lit(0), lambda acc, span: acc + (span["end"] - span["start"])
    )
    return deduplicated.withColumns(
        {"n_removed_spans": size("removed_spans"), "removed_bytes": removed_bytes}
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being high quality, using a model fitted on the training split."""
    docs = read_table(spark, data_dir, "documents")
    return _apply_threshold(
        fit_quality_model(spark, docs, data_dir).score(docs), QUALITY_THRESHOLD
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair each document with the benchmark items it contains, verbatim or with different template slot values."""
    return find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being toxic, using a model fitted on the training split."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_toxicity(docs, load_training_labels(spark, data_dir, "toxic"))
    return _apply_threshold(model.score(docs), TOXICITY_THRESHOLD)


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and the SHA-256 digests of its token ids and decoded bytes."""
    encoded = load_default_tokenizer(spark, tokenizer_dir).round_trip(
        read_table(spark, data_dir, "documents")
    )
    return encoded.select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def fit_quality_model(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> TextClassifier:
    """Train the quality classifier on ``docs``, using the recorded size as metadata but not language or source."""
    size_bucket_expr = "floor(log2(coalesce(n_chars, length(text), 0) + 1.0))"
    return fit_quality(
        docs,
        load_training_labels(spark, data_dir, "quality"),
        metadata=[size_bucket_expr],
    )


def load_default_tokenizer(
    spark: SparkSession, tokenizer_dir: str | None = None
) -> ByteBpe:
    """Load the tokenizer from ``RANKS_FILE`` in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return ByteBpe(
        spark, Path(tokenizer_dir or os.environ["TOKENIZER_DIR"]) / RANKS_FILE
    )


def load_training_labels(
    spark: SparkSession, data_dir: str, label_col: str
) -> DataFrame:
    """Load ``label_col`` as ``label``, excluding the third of the documents held out for testing."""
    return (
        read_table(spark, data_dir, "labels")
        .filter(~_is_held_out())
        .select("doc_id", col(label_col).alias("label"))
    )


def _is_held_out() -> Column:
    return crc32(col("doc_id").cast("string").cast("binary")) % 3 == 1


def _apply_threshold(scores: DataFrame, threshold: float) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int")
    return scores.select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )
