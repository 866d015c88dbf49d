"""Fit a factorisation machine to labelled documents, and score a corpus with it in one pass without a shuffle."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    col,
    count,
    count_if,
    desc,
    greatest,
    lit,
    log,
    sqrt,
    struct,
    xxhash64,
)

from tracegrade.llm.factorization import (
    FactorizationMachine,
    SparseRows,
    fit_factorization_machine,
)
from tracegrade.llm.joins import stored
from tracegrade.llm.words import (
    Batches,
    TokenizedTexts,
    distinct,
    lengths_to_offsets,
    slice_batches,
)
from tracegrade.runtime.arrays import (
    from_matrix,
    serialize_arrays,
    to_matrix,
    deserialize_arrays,
)
from tracegrade.runtime.bounds import broadcast_checked, create_local_df
from tracegrade.runtime.shipping import ship_package

_BATCH_ROWS = 128

# A term's feature value is the absolute log ratio of its class frequencies, shrunk by this many standard errors.
# The floor is added to every term, because a term with no signal on its own may still matter in an interaction.
_STANDARD_ERRORS, _VALUE_FLOOR = 2.0, 0.05


class Features(NamedTuple):
    """Features for a batch of texts: hashed ``terms``, their row indices in ``rows``, and per-text ``statistics``."""

    rows: np.ndarray
    terms: np.ndarray
    statistics: np.ndarray


FeatureExtractor = Callable[[pa.Array], Features]


@dataclass(frozen=True)
class TrainingConfig:
    """Settings for training on the driver, limited to ``sample_rows`` documents and ``max_terms`` vocabulary terms."""

    sample_rows: int = 20_000
    max_terms: int = 8_192
    rank: int = 8
    penalty: float = 0.02
    """L2 penalty relative to the summed loss, so regularisation weakens as the training set grows."""
    steps: int = 400
    seed: int = 0


@dataclass(frozen=True)
class TextClassifier:
    """A fitted factorisation machine with its feature extractor, metadata columns, vocabulary and term values."""

    extract: FeatureExtractor
    metadata: tuple[str, ...]
    vocabulary: np.ndarray
    term_values: np.ndarray
    machine: FactorizationMachine

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id`` and ``score`` (the probability of label 1) for every row, including duplicate and null ids.

        Null text is scored as empty text. Texts are never truncated, and extra non-metadata columns are ignored.
        """
        return docs.select(
            "doc_id", self.score_column(docs.sparkSession).alias("score")
        )

    def score_column(self, spark: SparkSession) -> Column:
        """Return the score as an expression over ``text`` and the metadata columns."""
        broadcast_model = broadcast_checked(spark, self, "the text classifier")

        @arrow_udf("double")
        def probability(texts: pa.Array, metadata: pa.Array) -> pa.Array:
            batches = slice_batches(
                [pa.record_batch({"text": texts, "metadata": metadata})]
            )
            return pa.array(
                np.concatenate([[], *map(broadcast_model.value.probabilities, batches)])
            )

        return probability(col("text").cast("string"), _metadata_terms(self.metadata))

    def probabilities(self, batch: pa.RecordBatch) -> np.ndarray:
        features = _extract_features(batch, self.extract)
        rows, columns = _lookup_terms(features, self.vocabulary)
        return self.machine.probabilities(
            _build_feature_matrix(rows, columns, features.statistics, self.term_values)
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model as a one-row Parquet table. The path must not already exist."""
        arrays = serialize_arrays(
            vocabulary=self.vocabulary,
            term_values=self.term_values,
            **vars(self.machine),
        )
        model_df = create_local_df(
            spark,
            [(list(self.metadata), arrays)],
            "metadata array<string>, arrays binary",
        )
        model_df.write.parquet(path)

    @classmethod
    def load(
        cls, spark: SparkSession, path: str, extract: FeatureExtractor
    ) -> TextClassifier:
        """Load a saved model. ``extract`` must be the feature extractor it was trained with."""
        row = spark.read.parquet(path).first()
        arrays = deserialize_arrays(row["arrays"])
        model = FactorizationMachine(arrays["weights"], arrays["factors"])
        return cls(
            extract,
            tuple(row["metadata"]),
            arrays["vocabulary"],
            arrays["term_values"],
            model,
        )


def fit_classifier(
    docs: DataFrame,
    labels: DataFrame,
    extract: FeatureExtractor,
    metadata: Sequence[str],
    training: TrainingConfig,
) -> TextClassifier:
    """Train a binary classifier on the documents labelled 0 or 1 in ``labels`` (``doc_id``, ``label``).

    Other label values, null ids and ids with conflicting labels are ignored. Duplicate rows and near duplicates count
    once. With no training data, every score is 0.5.
    """
    ship_package(docs.sparkSession)
    sample = _sample_labelled_docs(docs, labels, metadata, training)
    vocabulary, term_values = _select_vocabulary(sample, extract, training.max_terms)
    encode = partial(_encode_batches, extract=extract, vocabulary=vocabulary)
    table = sample.mapInArrow(
        encode, "doc_id long, label int, terms array<int>, statistics array<double>"
    ).toArrow()
    num_statistics = extract(pa.array([""])).statistics.shape[1]
    model = fit_factorization_machine(
        _iter_training_batches(
            table.sort_by("doc_id"), num_statistics, term_values, training.seed
        ),
        training.steps,
        width=len(vocabulary) + num_statistics + 1,
        rank=training.rank if table.num_rows else 0,
        penalty=training.penalty / max(table.num_rows, 1),
        seed=training.seed,
    )
    return TextClassifier(extract, tuple(metadata), vocabulary, term_values, model)


def _sample_labelled_docs(
    docs: DataFrame,
    labels: DataFrame,
    metadata: Sequence[str],
    training: TrainingConfig,
) -> DataFrame:
    """Sample up to ``sample_rows`` labelled documents by id hash, without shuffling the corpus itself."""
    sampled_labels = (
        labels.filter(col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("label").cast("int").alias("label"), F.max("label").alias("highest"))
        .filter("label = highest")
        .join(docs.select("doc_id"), "doc_id", "left_semi")
        .orderBy(xxhash64("doc_id", lit(training.seed)), "doc_id")
        .limit(training.sample_rows)
    )
    content = struct(
        col("text").cast("string").alias("text"),
        _metadata_terms(metadata).alias("metadata"),
    )
    sample = docs.select(col("doc_id").cast("long"), content.alias("content")).join(
        broadcast(sampled_labels), "doc_id"
    )
    sample = (
        sample.groupBy("doc_id", "label")
        .agg(F.max("content").alias("content"))
        .select("doc_id", "label", "content.*")
    )
    sample = stored(sample, "labelled-sample")
    # Drop near duplicates, since many variants of one toxic text would make all of its words look toxic.
    min_hashes = sample.mapInArrow(
        _compute_min_hashes, "doc_id long, label int, family long"
    )
    representatives = min_hashes.groupBy("family", "label").agg(
        F.min("doc_id").alias("doc_id")
    )
    return sample.join(
        broadcast(stored(representatives, "distinct-sample")), "doc_id", "left_semi"
    )


def _select_vocabulary(
    sample: DataFrame, extract: FeatureExtractor, max_terms: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top terms and their feature values, ranked by class association and document frequency."""
    num_docs, num_positives = sample.agg(
        count("*"), count_if(col("label") == 1)
    ).first()
    doc_terms = sample.mapInArrow(
        partial(_extract_term_sets, extract=extract), "label int, term long"
    )
    counts = doc_terms.groupBy("term").agg(
        count("*").alias("documents"), F.sum("label").alias("positives")
    )
    prior = (num_positives + 1) / (num_docs + 2)
    positive = col("positives") + prior
    negative = col("documents") - col("positives") + (1 - prior)
    log_ratio = log(positive / negative * ((1 - prior) / prior))
    std_error = sqrt(1 / positive + 1 / negative)
    value = (
        greatest(F.abs(log_ratio) - _STANDARD_ERRORS * std_error, lit(0.0))
        + _VALUE_FLOOR
    )
    ranked = counts.filter("documents > 1").orderBy(
        desc(value**2 * sqrt("documents")), "term"
    )
    top_terms = ranked.limit(max_terms).select("term", value.alias("value")).toArrow()
    return top_terms["term"].to_numpy().view(np.uint64), top_terms["value"].to_numpy()


def _iter_training_batches(
    sample: pa.Table, width: int, term_values: np.ndarray, seed: int
) -> Iterator[tuple[SparseRows, np.ndarray]]:
    labels = sample["label"].to_numpy()
    terms = sample["terms"].combine_chunks()
    statistics = to_matrix(sample["statistics"], width)
    rng = np.random.default_rng(seed)
    while len(labels):
        for indices in np.array_split(
            rng.permutation(len(labels)), -(-len(labels) // _BATCH_ROWS)
        ):
            batch_terms = terms.take(indices)
            rows = pc.list_parent_indices(batch_terms).to_numpy()
            columns = batch_terms.flatten().to_numpy().astype(np.int64)
            yield _build_feature_matrix(
                rows, columns, statistics[indices], term_values
            ), labels[indices]


def _metadata_terms(metadata: Sequence[str]) -> Column:
    """Hash each value of a metadata column or SQL expression, including null, into its own term."""
    return array(
        *[xxhash64(lit(expr), F.expr(expr).cast("string")) for expr in metadata]
    ).cast("array<long>")


def _extract_features(batch: pa.RecordBatch, extract: FeatureExtractor) -> Features:
    rows, terms, statistics = extract(batch["text"])
    rows = np.concatenate([rows, pc.list_parent_indices(batch["metadata"]).to_numpy()])
    return Features(
        rows,
        np.concatenate([terms, batch["metadata"].flatten().to_numpy().view(np.uint64)]),
        statistics,
    )


def _lookup_terms(
    features: Features, vocabulary: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return distinct (row, vocabulary index) pairs for the terms found in ``vocabulary``, sorted by row."""
    columns = pc.index_in(features.terms, pa.array(vocabulary)).fill_null(-1).to_numpy()
    width = max(len(vocabulary), 1)
    return np.divmod(distinct((features.rows * width + columns)[columns >= 0]), width)


def _build_feature_matrix(
    rows: np.ndarray,
    columns: np.ndarray,
    statistics: np.ndarray,
    term_values: np.ndarray,
) -> SparseRows:
    """Concatenate term values (scaled to an L2 norm below 1 to keep long texts in range), statistics and a bias."""
    values = term_values[columns]
    num_rows = len(statistics)
    values = values / np.sqrt(1 + np.bincount(rows, values**2, num_rows))[rows]
    dense = np.column_stack([statistics, np.ones(num_rows)])
    dense_rows, dense_columns = np.divmod(np.arange(dense.size), dense.shape[1])
    return SparseRows(
        num_rows,
        np.concatenate([rows, dense_rows]),
        np.concatenate([columns, dense_columns + len(term_values)]),
        np.concatenate([values, dense.ravel()]),
    )


def _compute_min_hashes(batches: Batches) -> Batches:
    """Compute the min-hash of each text's shingles, which most of its near duplicates share."""
    for batch in slice_batches(batches):
        shingles = TokenizedTexts.of(batch["text"]).shingles_by_text(5)
        min_hashes = np.array(
            [hashes.view(np.int64).min(initial=2**63 - 1) for hashes in shingles]
        )
        yield batch.select(["doc_id", "label"]).append_column(
            "family", pa.array(min_hashes)
        )


def _extract_term_sets(batches: Batches, extract: FeatureExtractor) -> Batches:
    for batch in slice_batches(batches):
        features = _extract_features(batch, extract)
        terms = distinct(features.terms)
        rows, columns = _lookup_terms(features, terms)
        yield pa.record_batch(
            {"label": batch["label"].take(rows), "term": terms[columns].view(np.int64)}
        )


def _encode_batches(
    batches: Batches, extract: FeatureExtractor, vocabulary: np.ndarray
) -> Batches:
    for batch in slice_batches(batches):
        features = _extract_features(batch, extract)
        rows, columns = _lookup_terms(features, vocabulary)
        terms = pa.ListArray.from_arrays(
            lengths_to_offsets(np.bincount(rows, minlength=len(batch))),
            columns.astype(np.int32),
        )
        statistics = from_matrix(features.statistics)
        yield batch.select(["doc_id", "label"]).append_column(
            "terms", terms
        ).append_column("statistics", statistics)
