"""DuckDB SQL queries for preprocessing."""

from tracegrade.exams import FEATURES
from tracegrade.plans.common_sql import (
    CLIPPED,
    LONG_LABELLED,
    NEW_EXAMS,
    QUARTILES,
    unpivot_sql,
    expand_template,
)
from tracegrade.plans.preprocessing import SHEET_CATEGORIES


def _fit_transform_sql(
    fit_aggs: str, transform_expr: str, extra_projections: str = ""
) -> str:
    return f"""
SELECT row_id, {expand_template("max(y) FILTER (column_name = '@') AS @", FEATURES)} {extra_projections} FROM (
    SELECT *, {transform_expr} AS y FROM {unpivot_sql(NEW_EXAMS, FEATURES)}
    LEFT JOIN (SELECT column_name, {fit_aggs} FROM {unpivot_sql(LONG_LABELLED, FEATURES)} GROUP BY ALL) USING (column_name)
) GROUP BY row_id
"""


STANDARDIZED = _fit_transform_sql(
    "avg(x) AS centre, if(min(x) = max(x), 1, stddev_pop(x)) AS spread",
    "(x - centre) / spread",
)

MEDIAN_FILLED = _fit_transform_sql(
    "median(x) AS middle",
    "coalesce(x, middle)",
    ", (count(y) - count(x))::INT AS n_filled",
)

IQR_CLIPPED = _fit_transform_sql(QUARTILES, CLIPPED)

_CATEGORY_CTES = f"""
cell AS {unpivot_sql("ward_sheet", SHEET_CATEGORIES, "row_id, nsp")}, known AS (
    SELECT column_name, x AS category, count(*) AS n, row_number() OVER (PARTITION BY column_name ORDER BY x) - 1 AS no
    FROM cell WHERE nsp IS NOT NULL AND x IS NOT NULL GROUP BY column_name, x
), filled AS (
    SELECT row_id, column_name, coalesce(x, commonest) AS x FROM cell LEFT JOIN (
        SELECT column_name, first(category ORDER BY n DESC, category) AS commonest FROM known GROUP BY ALL
    ) USING (column_name)
)"""

MODE_FILLED = f"""
WITH {_CATEGORY_CTES}
SELECT row_id, {expand_template("max(x) FILTER (column_name = '@') AS @", SHEET_CATEGORIES)} FROM filled GROUP BY row_id
"""

ONE_HOT_ENCODED = f"""
WITH {_CATEGORY_CTES}
SELECT row_id, column_name, no::INT AS category_no, category, (x = category)::INT AS is_set
FROM filled JOIN known USING (column_name)
"""
