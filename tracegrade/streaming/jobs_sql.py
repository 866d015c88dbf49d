"""DuckDB SQL for the expected output of the streaming jobs once all input has been processed."""

from tracegrade.plans.common_sql import LABELLED
from tracegrade.plans.evaluation_sql import DISTINCT_PREDICTIONS
from tracegrade.plans.scoring_sql import LINEAR_PREDICTIONS_SQL

DISTINCT_LABELLED_SQL = f"SELECT DISTINCT * EXCLUDE (row_id) FROM {LABELLED}"

CONFUSION_COUNTS_SQL = f"SELECT fit_id, fold, y_true, y_pred, count(*) AS n FROM {DISTINCT_PREDICTIONS} GROUP BY ALL"

DAILY_CLASSES_SQL = f"""
SELECT make_timestamp(epoch_us(recorded_at))::DATE AS recorded_day, predicted, count(*) AS n,
       count(*) FILTER (greatest(p1, p2, p3) > 0.8) AS n_confident, avg(greatest(p1, p2, p3)) AS mean_confidence
FROM ({LINEAR_PREDICTIONS_SQL}) JOIN new_exams USING (row_id)
WHERE predicted IS NOT NULL AND recorded_at IS NOT NULL GROUP BY ALL
"""
