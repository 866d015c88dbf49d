"""Test reports on small tables against hand-calculated results."""

import math

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.support import run_queries_concurrently
from tracegrade.exams import FEATURES
from tracegrade.plans import cleaning, evaluation, profiling, scoring

LONG_EXAM = dict.fromkeys(FEATURES, 0) | {"t_begin": 0, "t_end": 700}
FITS = [
    (1, "compare", "forest"),
    (1, "compare", "svm"),
    *[(2, "search", name) for name in ("svm", "svm", "logreg")],
]
LEAF_NODE = {
    "tree_id": 1,
    "feature": "",
    "threshold": 0,
    "cover": 1,
    "p1": 0,
    "p2": 0,
    "p3": 0,
}


def make_prediction(fit_id, case_id, fold, y_true, y_pred, probs=None):
    return {
        "fit_id": fit_id,
        "case_id": case_id,
        "fold": fold,
        "y_true": y_true,
        "y_pred": y_pred,
        "probs": probs,
    }


TABLES = {
    "exams": [
        LONG_EXAM | {"row_id": 1, "nsp": 1, "lb": 100, "ac": 4},
        LONG_EXAM | {"row_id": 2, "nsp": 1, "lb": 101, "ac": 3},
        LONG_EXAM | {"row_id": 3, "nsp": 1, "lb": 102, "ac": 2},
        LONG_EXAM | {"row_id": 4, "nsp": 1, "lb": 130, "ac": 1},
        LONG_EXAM | {"row_id": 5, "nsp": 3, "lb": 140, "ds": 1},
        LONG_EXAM | {"row_id": 6, "nsp": 3, "lb": 140, "ds": 1, "lbe": math.nan},
        LONG_EXAM | {"row_id": 7, "nsp": 3, "lb": None, "t_end": 600},
        {"row_id": 8},
        {"row_id": 9, "nsp": math.nan},
    ],
    "model_fits": [
        {
            "fit_id": fit_id,
            "run_id": run_id,
            "run_kind": kind,
            "model_name": name,
            "params": f"p{fit_id}",
        }
        for fit_id, (run_id, kind, name) in enumerate(FITS, 1)
    ],
    "predictions": [
        *[make_prediction(1, 1, 0, 1, 1, [0.9, 0.1, 0])] * 2,
        make_prediction(1, 2, 0, 1, 2, [0.2, 0.8, 0]),
        make_prediction(1, 3, 0, 3, 1, [1, 0, 0]),
        make_prediction(1, 4, 1, 2, 2, [0, 1, 0]),
        make_prediction(2, 1, 0, 1, 3, [0.7, 0, 0.3]),
        make_prediction(2, 2, 0, 1, None),
        *[
            make_prediction(3, 1, 1, 1, 1),
            make_prediction(3, 2, 1, 2, 1),
            make_prediction(3, 3, 2, 1, 2),
        ],
        *[
            make_prediction(4, 1, 1, 1, 1),
            make_prediction(4, 2, 1, 2, 1),
            make_prediction(4, 3, 2, 1, 1),
        ],
        make_prediction(5, 1, 1, 1, 1),
    ],
    # The linear model predicts Pathologic when the baseline (lb) exceeds 120; the forest never predicts it.
    "saved_linear": [
        {
            "term": term,
            "center": 120 * (term == "lb"),
            "spread": 1,
            "w1": 0,
            "w2": 0,
            "w3": int(term == "lb"),
        }
        for term in [*FEATURES, "intercept"]
    ],
    "saved_forest": [LEAF_NODE | {"node_id": 1, "left_id": 1, "right_id": 1, "p1": 1}],
}

# Maps each query to its expected rows and an optional predicate that selects the result rows to compare.
EXAMPLES = {
    profiling.box_stats: (
        [
            ("lb", 1, 4, 100.75, 101.5, 109, 100, 109, 0, 1),
            ("lb", 3, 2, 140, 140, 140, 140, 140, 0, 0),
        ],
        lambda row: row[0] == "lb",
    ),
    profiling.crosstab_by_class: (
        [("ds", 1, 0, 4), ("ds", 1, 1, 0), ("ds", 3, 0, 1), ("ds", 3, 1, 2)],
        lambda row: row[0] == "ds",
    ),
    profiling.histogram_by_class: (
        [("lb", 1, bin_no, 100 + bin_no, 101 + bin_no, 1) for bin_no in (0, 1, 2, 29)]
        + [("lb", 3, 15, 140, 140 + 1 / 30, 2)],
        lambda row: row[0] == "lb" and row[-1],
    ),
    profiling.value_counts: (
        [
            ("nsp", 1, None, 1, 4, 4 / 9, 4 / 7),
            ("nsp", 2, None, 3, 3, 3 / 9, 3 / 7),
            ("nsp", 3, None, None, 2, 2 / 9, None),
        ],
        lambda row: row[0] == "nsp",
    ),
    # The lb ranks are 1, 2, 3, 4, 5.5, 5.5; the label ranks are 2.5, 2.5, 2.5, 2.5, 5.5, 5.5.
    profiling.feature_screening: (
        [
            ("lb", 0, 5, 0, math.sqrt(12 / 17), "ac", -908 / math.sqrt(11_861 * 80)),
            ("lbe", 6, 0, 0, None, None, None),
        ],
        lambda row: row[0].startswith("lb"),
    ),
    cleaning.duplicate_rows: ([(6, 5, 2, 2), (9, 8, 2, 2)], None),
    cleaning.cleaning_audit: (
        [
            ("all_null", 2, 7, 0),
            ("any_null", 9, 0, 3),
            ("any_rule", 9, 0, 3),
            ("duration", 3, 6, 1),
            ("no_label", 2, 7, 0),
            ("repeat", 2, 7, 1),
        ],
        None,
    ),
    evaluation.accuracy_by_class: (
        [(1, 1, 2, 1, 0.5), (1, 3, 1, 0, 0), (2, 1, 1, 0, 0)],
        None,
    ),
    evaluation.confidence_analysis: (
        [(1, 3, 0.9, 2, 1, 0.5), (2, 1, 0.3, 0, 0, None)],
        None,
    ),
    evaluation.prediction_comparison: (
        [
            (1, 1, 1, 1, None, 3, None),
            (1, 2, 1, 2, None, None, None),
            (1, 3, 3, 1, None, None, None),
        ],
        None,
    ),
    evaluation.search_summary: (
        [(2, "logreg", 1, 5, 1, "p5", 1), (2, "svm", 2, 4, 0.75, "p4", 2)],
        None,
    ),
    scoring.saved_model_audit: (
        [
            ("forest", 6, 4, 4 / 6, 0.5, 0.4, 2),
            ("linear", 6, 5, 5 / 6, 7 / 8, (6 / 7 + 4 / 5) / 2, 0),
        ],
        None,
    ),
}


@pytest.fixture(scope="module")
def results(spark, data_dir, tmp_path_factory):
    examples_dir = tmp_path_factory.mktemp("examples")
    for name, records in TABLES.items():
        schema = pq.read_schema(f"{data_dir}/{name}.parquet")
        pq.write_table(
            pa.Table.from_pylist(records, schema), examples_dir / f"{name}.parquet"
        )
    return run_queries_concurrently(spark, str(examples_dir), EXAMPLES)


@pytest.mark.parametrize("query", EXAMPLES, ids=lambda query: query.__name__)
def test_report_matches_worked_example(results, query):
    expected, predicate = EXAMPLES[query]
    actual = sorted(
        filter(predicate, zip(*results[query].result().to_pydict().values()))
    )
    assert actual == [pytest.approx(row) for row in expected]
