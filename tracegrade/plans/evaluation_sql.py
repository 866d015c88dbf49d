"""DuckDB reference queries for model evaluation."""

from tracegrade.plans.common_sql import class_name, expand_template

DISTINCT_PREDICTIONS = "(SELECT DISTINCT * FROM predictions WHERE y_pred IS NOT NULL)"

_HOLDOUT = f"(SELECT * FROM {DISTINCT_PREDICTIONS} WHERE fold = 0)"


def _class_counts_sql(table: str, group_keys: str) -> str:
    return f"""(
    SELECT {group_keys}, label, count(*) FILTER (y_true = label) AS n_actual, count(*) FILTER (y_pred = label) AS n_predicted,
           count(*) FILTER (y_true = y_pred) AS hits, 2 * hits / (n_actual + n_predicted) AS f1
    FROM (SELECT *, unnest(list_distinct([y_true, y_pred])) AS label FROM {table}) GROUP BY {group_keys}, label
)"""


def scores_sql(table: str, group_keys: str) -> str:
    """Build a query for accuracy, balanced accuracy and macro F1 per group from ``y_true`` and ``y_pred``."""
    return f"""
SELECT {group_keys}, sum(n_actual)::BIGINT AS n, sum(hits)::BIGINT AS n_correct, n - n_correct AS n_wrong,
       n_correct / n AS accuracy, avg(hits / nullif(n_actual, 0)) AS balanced_accuracy, avg(f1) AS macro_f1
FROM {_class_counts_sql(table, group_keys)} GROUP BY {group_keys}
"""


FOLD_SCORES = scores_sql(DISTINCT_PREDICTIONS, "fit_id, fold")

HOLDOUT_LABELS = f"SELECT fit_id, label, n_actual, n_predicted FROM {_class_counts_sql(_HOLDOUT, 'fit_id')}"

CONFUSION_MATRICES = f"""
SELECT fit_id, y_true, y_pred, coalesce(n, 0) AS n, coalesce(n, 0) / sum(n) OVER (PARTITION BY fit_id, y_true) AS share
FROM (SELECT *, unnest([1, 2, 3]) AS y_pred FROM (SELECT DISTINCT fit_id, unnest([1, 2, 3]) AS y_true FROM {_HOLDOUT}))
LEFT JOIN (SELECT fit_id, y_true, y_pred, count(*) AS n FROM {_HOLDOUT} GROUP BY ALL) USING (fit_id, y_true, y_pred)
"""

CLASSIFICATION_REPORTS = f"""
WITH line AS (
    SELECT *, hits / greatest(n_predicted, 1) AS p, hits / greatest(n_actual, 1) AS r,
           (sum(n_actual) OVER (PARTITION BY fit_id))::BIGINT AS n
    FROM {_class_counts_sql(_HOLDOUT, "fit_id")}
)
SELECT fit_id, {class_name("label")} AS line_name, p AS precision_score, r AS recall_score, f1 AS f1_score,
       n_actual AS support
FROM line
UNION ALL SELECT fit_id, 'macro avg', avg(p), avg(r), avg(f1), n FROM line GROUP BY fit_id, n
UNION ALL SELECT fit_id, 'weighted avg', {expand_template("sum(@ * n_actual) / n", ["p", "r", "f1"])}, n
          FROM line GROUP BY fit_id, n
UNION ALL SELECT fit_id, 'accuracy', NULL, NULL, sum(hits) / n, n FROM line GROUP BY fit_id, n
"""

CLASS_ACCURACIES = f"""
SELECT fit_id, y_true, count(*) AS n, count(*) FILTER (y_true = y_pred) AS n_correct, n_correct / n AS accuracy
FROM {_HOLDOUT} GROUP BY fit_id, y_true
"""

CONFIDENCE_SUMMARIES = f"""
SELECT fit_id, count(*) AS n, avg(p) AS mean_confidence, count(*) FILTER (p > 0.8) AS n_high,
       count(*) FILTER (p > 0.8 AND y_true = y_pred) AS n_high_correct,
       n_high_correct / nullif(n_high, 0) AS high_accuracy
FROM (SELECT *, probs[y_pred] AS p FROM {_HOLDOUT}) WHERE NOT isnan(p) GROUP BY fit_id
"""

PREDICTIONS_BY_MODEL = f"""
SELECT run_id, case_id, min(y_true) AS y_true,
       {expand_template("first(y_pred ORDER BY fit_id) FILTER (model_name = '@') AS @", ["forest", "logreg", "svm", "boosted"])}
FROM predictions JOIN model_fits USING (fit_id) WHERE fold = 0 AND run_kind = 'compare' GROUP BY ALL
"""

_LEADERBOARD_METRICS = {
    "cv_bal_acc_mean": "avg(balanced_accuracy) FILTER (fold > 0)",
    "cv_f1_macro_mean": "avg(macro_f1) FILTER (fold > 0)",
    "cv_acc_mean": "avg(accuracy) FILTER (fold > 0)",
    "test_balanced_accuracy": "max(balanced_accuracy) FILTER (fold = 0)",
    "test_macro_f1": "max(macro_f1) FILTER (fold = 0)",
    "test_accuracy": "max(accuracy) FILTER (fold = 0)",
}

LEADERBOARDS = f"""
WITH board AS (
    SELECT run_id, fit_id, model_name,
           {", ".join(f"round_even({score} * 1e4, 0) / 1e4 AS {name}" for name, score in _LEADERBOARD_METRICS.items())}
    FROM ({FOLD_SCORES}) JOIN model_fits USING (fit_id) WHERE run_kind = 'compare'
    GROUP BY ALL HAVING bool_or(fold = 0)
)
SELECT *, (row_number() OVER standing)::INT AS place, place = 1 AS is_best FROM board
WINDOW standing AS (
    PARTITION BY run_id
    ORDER BY cv_bal_acc_mean DESC NULLS LAST, test_balanced_accuracy DESC, test_macro_f1 DESC, fit_id
)
"""

BEST_SEARCH_CANDIDATES = f"""
WITH candidate AS (
    SELECT run_id, model_name, fit_id, params, avg(balanced_accuracy) AS best_score
    FROM ({FOLD_SCORES}) JOIN model_fits USING (fit_id) WHERE run_kind = 'search' AND fold > 0 GROUP BY ALL
), winner AS (
    SELECT run_id, model_name, count(*) OVER rivals AS n_candidates, fit_id, best_score, params FROM candidate
    WINDOW rivals AS (PARTITION BY run_id, model_name)
    QUALIFY row_number() OVER (rivals ORDER BY round(best_score, 9) DESC, fit_id) = 1
)
SELECT *, (row_number() OVER (PARTITION BY run_id ORDER BY round(best_score, 9) DESC, fit_id))::INT AS place FROM winner
"""
