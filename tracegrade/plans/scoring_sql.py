"""DuckDB SQL queries for scoring with the deployed models."""

from tracegrade.exams import CLASSES, FEATURES
from tracegrade.plans.common_sql import (
    HAS_FEATURES,
    NEW_EXAMS,
    TRAINABLE,
    unpivot_sql,
    class_name,
    expand_template,
)
from tracegrade.plans.evaluation_sql import scores_sql


def _linear_predictions_sql(table: str) -> str:
    inputs_sql = unpivot_sql(
        f"(SELECT *, 1.0 AS intercept FROM {table})", [*FEATURES, "intercept"]
    )
    return f"""(
    SELECT row_id, list_position([s1, s2, s3], greatest(s1, s2, s3)) AS predicted,
           {expand_template("exp(s@ - greatest(s1, s2, s3)) AS e@", CLASSES)}, {expand_template("e@ / (e1 + e2 + e3) AS p@", CLASSES)}
    FROM (
        SELECT row_id, {expand_template("sum(w@ * (x - center) / spread) AS s@", CLASSES)}
        FROM {inputs_sql} JOIN saved_linear ON term = column_name GROUP BY row_id HAVING count(x) = count(*)
    )
)"""


def _forest_predictions_sql(table: str) -> str:
    return f"""(
    WITH RECURSIVE walk AS (
        SELECT row_id, [{expand_template("@", FEATURES)}] AS inputs, unnest((
            SELECT list(node_id) FROM saved_forest WHERE node_id NOT IN (
                SELECT unnest([left_id, right_id]) FROM saved_forest WHERE left_id <> node_id))) AS node_id
        FROM {table} WHERE {HAS_FEATURES}
        UNION ALL
        SELECT row_id, inputs, if(inputs[list_position({FEATURES}, feature)] <= threshold, left_id, right_id)
        FROM walk JOIN saved_forest USING (node_id) WHERE left_id <> node_id
    )
    SELECT *, list_position([p1, p2, p3], greatest(p1, p2, p3)) AS predicted FROM (
        SELECT row_id, {expand_template("avg(p@) AS p@", CLASSES)}
        FROM walk JOIN saved_forest USING (node_id) WHERE left_id = node_id GROUP BY row_id
    )
)"""


LINEAR_PREDICTIONS_SQL = f"""
SELECT row_id, predicted, {class_name("predicted")} AS class_name, p1, p2, p3
FROM new_exams LEFT JOIN {_linear_predictions_sql(NEW_EXAMS)} USING (row_id)
"""

FOREST_PREDICTIONS_SQL = f"""
SELECT row_id, predicted, greatest(p1, p2, p3) AS confidence, p1, p2, p3
FROM new_exams LEFT JOIN {_forest_predictions_sql(NEW_EXAMS)} USING (row_id)
"""

MODEL_AUDIT_SQL = f"""
WITH history AS {TRAINABLE}, graded AS (
    SELECT 'linear' AS model_name, nsp AS y_true, predicted AS y_pred
    FROM history JOIN {_linear_predictions_sql("history")} USING (row_id)
    UNION ALL
    SELECT 'forest', nsp, predicted FROM history JOIN {_forest_predictions_sql("history")} USING (row_id)
)
SELECT * EXCLUDE (n_wrong) FROM ({scores_sql("graded", "model_name")})
JOIN (SELECT model_name, count(*) FILTER (y_true = 3 AND y_pred = 1) AS n_missed FROM graded GROUP BY ALL)
USING (model_name)
"""
