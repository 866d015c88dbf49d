"""DuckDB SQL queries for class weighting and label encoding."""

from tracegrade.plans.common_sql import EXAMS, LONG_LABELLED, class_name

CLASS_WEIGHTS_SQL = f"""
SELECT nsp, count(*) AS n, sum(count(*)) OVER () / (count(*) OVER () * count(*)) AS weight
FROM {LONG_LABELLED} GROUP BY nsp
"""

ROW_WEIGHTS_SQL = f"SELECT row_id, nsp, weight FROM {LONG_LABELLED} JOIN ({CLASS_WEIGHTS_SQL}) USING (nsp)"


def _label_code_expr(label_col: str) -> str:
    return f"if({label_col} IS NULL, NULL, dense_rank() OVER (ORDER BY {label_col} NULLS LAST) - 1)::INT"


LABEL_CODES_SQL = f"""
SELECT row_id, {_label_code_expr("nsp")} AS nsp_code, {_label_code_expr("pat_class")} AS pattern_code, {class_name("nsp")} AS class_name
FROM {EXAMS}
"""
