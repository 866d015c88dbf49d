import random
import zlib

import numpy as np
import pytest

from tests.llm.corpora import make_documents_df, random_words
from tracegrade.llm import queries
from tracegrade.llm.factorization import FactorizationMachine, SparseRows
from tracegrade.llm.quality import fit_quality, filter_by_quality, quality_features
from tracegrade.llm.text_classifier import TextClassifier, TrainingConfig
from tracegrade.llm.toxicity import fit_toxicity
from tracegrade.runtime.bounds import create_local_df
from tracegrade.sources.tables import read_table

LABELS_SCHEMA = "doc_id long, label int"
COMMON_WORDS = random_words(40, 0)


def filler_text(count: int, seed: int) -> str:
    return " ".join(random.Random(seed).choices(COMMON_WORDS, k=count))


def test_linear_time_score_and_gradient_match_pairwise_reference():
    rng = np.random.default_rng(0)
    dense = rng.normal(size=(9, 6)) * (rng.random((9, 6)) < 0.6)
    parameters = rng.normal(size=(4, 6)) / 2
    inputs = SparseRows(9, *np.nonzero(dense), dense[dense != 0])
    labels = rng.integers(0, 2, 9)

    def compute_logits(params):
        return dense @ params[0] + np.einsum(
            "ni,ij,nj->n", dense, np.triu(params[1:].T @ params[1:], 1), dense
        )

    def log_loss(params):
        return np.mean(
            np.logaddexp(0, compute_logits(params)) - labels * compute_logits(params)
        )

    model = FactorizationMachine(parameters[0], parameters[1:])
    steps = 1e-6 * np.eye(24).reshape(24, 4, 6)
    numerical_gradient = [
        (log_loss(parameters + step) - log_loss(parameters - step)) / 2e-6
        for step in steps
    ]
    assert model.probabilities(inputs) == pytest.approx(
        1 / (1 + np.exp(-compute_logits(parameters)))
    )
    assert model.gradient(inputs, labels).ravel() == pytest.approx(
        numerical_gradient, abs=1e-7
    )


def test_toxicity_model_learns_interactions_that_linear_model_cannot(spark):
    # Synthetic XOR data: each verb is harmless with one noun and toxic with the other.
    pairs = [
        ("crush", "martians", 1),
        ("crush", "garlic", 0),
        ("greet", "martians", 0),
        ("greet", "garlic", 1),
    ]
    rows = [
        (n, f"{pairs[n % 4][0].title()}, {filler_text(8, n)} {pairs[n % 4][1]}!")
        for n in range(1_200)
    ]
    docs = make_documents_df(spark, rows)
    labels = create_local_df(
        spark, [(n, pairs[n % 4][2]) for n in range(1_000)], LABELS_SCHEMA
    )

    def accuracy(rank: int) -> float:
        scores = (
            fit_toxicity(docs, labels, TrainingConfig(rank=rank))
            .score(docs)
            .filter("doc_id >= 1000")
            .collect()
        )
        return np.mean([(score >= 0.7) == pairs[n % 4][2] for n, score in scores])

    assert accuracy(rank=8) > 0.95 and accuracy(rank=0) < 0.7


def test_quality_model_learns_metadata_interactions_and_reloads_with_same_scores(
    spark, tmp_path
):
    # Symbols indicate high quality in code and low quality in prose.
    rows = [
        (
            n,
            filler_text(30, n).replace(" ", [" ", "{}; "][n % 2]),
            ["prose", "code"][n // 2 % 2],
        )
        for n in range(400)
    ]
    docs = create_local_df(spark, rows, "doc_id long, text string, kind string")
    true_labels = {n: int(n % 2 == n // 2 % 2) for n in range(400)}
    model = fit_quality(
        docs,
        create_local_df(spark, list(true_labels.items())[:300], LABELS_SCHEMA),
        metadata=["kind"],
    )
    model.save(spark, str(tmp_path / "model"))
    loaded_model = TextClassifier.load(spark, str(tmp_path / "model"), quality_features)
    assert dict(loaded_model.score(docs.repartition(3)).collect()) == pytest.approx(
        dict(model.score(docs).collect())
    )
    assert {row.doc_id for row in filter_by_quality(docs, loaded_model).collect()} == {
        n for n in true_labels if true_labels[n]
    }


@pytest.mark.parametrize("fit", [fit_quality, fit_toxicity])
def test_edge_case_rows_get_valid_scores(spark, fit):
    rows = [(n, filler_text(20 + n, n) + " zorg" * (n % 2)) for n in range(120)]
    long_text = filler_text(300_000, 1)
    edge_cases = [
        (200, None),
        (201, ""),
        (202, long_text),
        (203, f"{long_text} zorg"),
        (None, rows[1][1]),
        rows[1],
    ]
    labels = [(n, n % 2) for n in range(120)] + [
        (1, 1),
        (2, 1),
        (4, None),
        (6, 7),
        (None, 1),
        (200, 0),
        (999, 1),
    ]
    docs = make_documents_df(spark, rows + edge_cases)
    model = fit(
        docs,
        create_local_df(spark, labels, LABELS_SCHEMA),
        training=TrainingConfig(sample_rows=100),
    )
    scored_rows = model.score(docs).collect()
    scores = dict(scored_rows)
    assert len(scored_rows) == len(rows + edge_cases) and all(
        0 <= score <= 1 for _, score in scored_rows
    )
    assert scores[200] == scores[201] and scores[None] == scores[1] > 0.7 > scores[0]
    assert scores[203] != scores[202]
    assert (
        filter_by_quality(docs, model).dtypes == docs.dtypes
        and model.score(docs.limit(0)).collect() == []
    )


@pytest.mark.parametrize("fit", [fit_quality, fit_toxicity])
def test_scores_default_to_one_half_without_training_data(spark, fit):
    model = fit(make_documents_df(spark, []), create_local_df(spark, [], LABELS_SCHEMA))
    assert dict(
        model.score(make_documents_df(spark, [(1, "some text"), (2, None)])).collect()
    ) == {1: 0.5, 2: 0.5}


@pytest.mark.parametrize(
    ("query", "column", "threshold"),
    [(queries.quality_scores, "quality", 0.5), (queries.toxicity_scores, "toxic", 0.7)],
)
def test_held_out_accuracy(spark, larger_data_dir, query, column, threshold):
    rows = query(spark, larger_data_dir).collect()
    true_labels = dict(
        read_table(spark, larger_data_dir, "labels").select("doc_id", column).collect()
    )
    assert len(rows) == read_table(spark, larger_data_dir, "documents").count()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1) for row in rows
    )
    assert all(row.predicted == (row.score >= threshold) for row in rows)
    test_rows = [row for row in rows if row.held_out and row.doc_id in true_labels]
    recalls = [
        np.mean(
            [
                row.predicted == label
                for row in test_rows
                if true_labels[row.doc_id] == label
            ]
        )
        for label in (0, 1)
    ]
    assert np.mean(recalls) > 0.85
    train_ids = {
        row.doc_id
        for row in queries.load_training_labels(
            spark, larger_data_dir, column
        ).collect()
    }
    assert not train_ids & {row.doc_id for row in test_rows}
