"""From raw documents to token ids: filter by quality, drop near copies, cut repeats, decontaminate, encode.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` contains the ``labels`` and ``benchmark`` tables. All but
the last preserve the input schema, including extra columns. Every stage treats null text as an empty string, never
truncates long texts, and returns an empty DataFrame for empty input. Rows with a null id are scored and encoded but
excluded from comparisons. Stages that compare documents keep one row per id.
"""

from __future__ import annotations

import argparse
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, length, size

from tracegrade.llm.decontamination import drop_contaminated
from tracegrade.llm.jaccard_join import drop_near_duplicates
from tracegrade.llm.quality import filter_by_quality
from tracegrade.llm.queries import (
    QUALITY_THRESHOLD,
    load_default_tokenizer,
    fit_quality_model,
)
from tracegrade.llm.stages import resume_stages, run_stages, fingerprint_tables
from tracegrade.llm.substring_dedup import remove_repeats, find_repeats
from tracegrade.runtime.session import build_session
from tracegrade.sources.tables import read_table


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the labelled ones. Keep all rows if there are no labels."""
    return filter_by_quality(
        docs, fit_quality_model(spark, docs, sf_dir), QUALITY_THRESHOLD
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster (Jaccard similarity threshold 0.8 on five-word shingles)."""
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages of 50 or more words that appear in an earlier document, and recompute ``n_chars``."""
    deduplicated_df = remove_repeats(docs, find_repeats(docs))
    return deduplicated_df.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item, verbatim or re-parameterised."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document and return its ``doc_id``, ``token_ids`` and ``n_tokens``."""
    encoded_df = docs.select(
        "doc_id", load_default_tokenizer(spark).encode(col("text")).alias("token_ids")
    )
    return encoded_df.withColumn("n_tokens", size("token_ids").cast("long"))


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", drop_near_copies),
    ("repeated_passages", cut_repeated_passages),
    ("decontamination", decontaminate),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output in the shared directory."""
    return run_stages(read_table(spark, sf_dir, "documents"), STAGES, sf_dir)


def run_resumable(spark: SparkSession, sf_dir: str, folder: str) -> DataFrame:
    """Like :func:`run`, but checkpoint each stage under ``folder`` and resume after the last completed stage.

    Changes to the input tables are detected and trigger a full rerun. Code or tokenizer changes require a new folder.
    """
    tables = [
        read_table(spark, sf_dir, name) for name in ("documents", "labels", "benchmark")
    ]
    return resume_stages(tables[0], STAGES, sf_dir, folder, fingerprint_tables(tables))


def main(argv: Sequence[str] | None = None) -> None:
    """Run or resume the pipeline, and print the output's document and token counts."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--input",
        required=True,
        help="the folder with the documents, labels and benchmark tables",
    )
    parser.add_argument(
        "--output",
        required=True,
        help="the folder for each stage's result; name it again to resume",
    )
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tracegrade").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session(args.master)
    encoded_df = run_resumable(spark, args.input, args.output)
    encoded_df.agg(
        count("*").alias("documents"), F.sum("n_tokens").alias("tokens")
    ).show()


if __name__ == "__main__":
    main()
