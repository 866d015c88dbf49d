"""DuckDB SQL queries for data profiling."""

from tracegrade.exams import (
    DATA_COLUMNS,
    FEATURES,
    MEASUREMENT_COLUMNS,
    NUMERIC_COLUMNS,
    NON_LABEL_NUMERIC_COLUMNS,
    TEXT_COLUMNS,
)
from tracegrade.plans.common_sql import (
    EXAMS,
    IQR_UPPER_BOUND,
    LABELLED,
    LONG_LABELLED,
    IQR_LOWER_BOUND,
    QUARTILES,
    unpivot_sql,
    expand_template,
)
from tracegrade.plans.profiling import (
    DISCRETE_COLUMNS,
    KEY_MEASURES,
    RARE_EVENTS,
    SIGNAL_MEASURES,
)

_SUMMARY_AGGS = f"avg(x) AS mean_value, stddev_samp(x) AS std_value, min(x) AS min_value, {QUARTILES}, max(x) AS max_value"


def _non_null_flags_sql(table: str, columns: list[str]) -> str:
    return unpivot_sql(
        f"(SELECT nsp AS label, {expand_template('@ IS NOT NULL AS @', columns)} FROM {table})",
        columns,
        "label",
    )


TABLE_PROFILE = f"""
SELECT column_name, list_position({DATA_COLUMNS}, column_name) AS col_no,
       if(column_name IN {tuple(TEXT_COLUMNS)}, 'string', 'double') AS data_type,
       count(*) AS n_rows, count(*) FILTER (x) AS n_filled, count(*) FILTER (NOT x) AS n_missing
FROM {_non_null_flags_sql(EXAMS, DATA_COLUMNS)} GROUP BY column_name
"""

NULL_COUNTS = f"""
SELECT column_name, count(*) AS n_missing FROM {_non_null_flags_sql(LABELLED, DATA_COLUMNS)} WHERE NOT x GROUP BY ALL
"""

FIRST_EXAMS = f"SELECT * FROM {EXAMS} ORDER BY row_id LIMIT 3"

LABEL_VALUES = f"SELECT DISTINCT nsp FROM {LABELLED} ORDER BY nsp"

VALUE_COUNTS = f"""
WITH counted AS (
    SELECT column_name, x AS text_value, NULL::DOUBLE AS num_value, count(*) AS n, count(x) AS filled
    FROM {unpivot_sql(EXAMS, [name for name in DISCRETE_COLUMNS if name in TEXT_COLUMNS])} GROUP BY column_name, x
    UNION ALL
    SELECT column_name, NULL, x, count(*), count(x)
    FROM {unpivot_sql(EXAMS, [name for name in DISCRETE_COLUMNS if name in NUMERIC_COLUMNS])} GROUP BY column_name, x
)
SELECT column_name, row_number() OVER (own ORDER BY text_value NULLS LAST, num_value NULLS LAST) AS value_no,
       text_value, num_value, n, n / sum(n) OVER own AS share,
       nullif(filled, 0) / sum(filled) OVER own AS share_of_filled
FROM counted WINDOW own AS (PARTITION BY column_name)
"""

COLUMN_SUMMARIES = f"SELECT column_name, count(x) AS n, {_SUMMARY_AGGS} FROM {unpivot_sql(EXAMS, NUMERIC_COLUMNS)} GROUP BY ALL"

FEATURE_MOMENTS = f"""
SELECT column_name AS feature, {_SUMMARY_AGGS},
       if(count(x) >= 3, if(min(x) = max(x), 0, skewness(x - centre)), NULL) AS skew,
       if(count(x) >= 4, if(min(x) = max(x), 0, kurtosis(x - centre)), NULL) AS excess_kurtosis
FROM (SELECT *, avg(x) OVER (PARTITION BY column_name) AS centre FROM {unpivot_sql(LONG_LABELLED, FEATURES)})
GROUP BY column_name
"""

MEASURE_SUMMARIES = f"""
SELECT column_name, count(x) AS n, min(x) AS min_value, max(x) AS max_value, avg(x) AS mean_value,
       stddev_samp(x) AS std_value, count(DISTINCT x) AS n_distinct
FROM {unpivot_sql(LABELLED, MEASUREMENT_COLUMNS)} GROUP BY ALL
"""

SUMMARIES_BY_CLASS = f"""
SELECT nsp, column_name, count(x) AS n, {_SUMMARY_AGGS}
FROM {unpivot_sql(LABELLED, MEASUREMENT_COLUMNS, "nsp")} WHERE x IS NOT NULL GROUP BY ALL
"""

NON_NULL_COUNTS_BY_CLASS = f"""
SELECT label AS nsp, column_name, count(*) AS n_rows, count(*) FILTER (x) AS n_filled
FROM {_non_null_flags_sql(LABELLED, TEXT_COLUMNS + NON_LABEL_NUMERIC_COLUMNS)} GROUP BY ALL
"""

CROSSTABS = f"""
WITH cell AS (SELECT * FROM {unpivot_sql(LABELLED, RARE_EVENTS, "nsp")} WHERE x IS NOT NULL)
SELECT column_name, nsp, x AS num_value, coalesce(n, 0) AS n
FROM (SELECT DISTINCT column_name, nsp FROM cell) JOIN (SELECT DISTINCT column_name, x FROM cell) USING (column_name)
LEFT JOIN (SELECT *, count(*) AS n FROM cell GROUP BY ALL) USING (column_name, nsp, x)
"""

CLASS_ATTRITION = f"""
SELECT *, n_kept / nullif(sum(n_kept) OVER (), 0) AS kept_share FROM (
    SELECT nsp, count(*) AS n_total, count(*) FILTER (span < 600) AS n_short,
           count(*) FILTER (span = 600) AS n_boundary, count(*) FILTER (span > 600) AS n_kept,
           count(*) FILTER (span IS NULL) AS n_unknown
    FROM (SELECT nsp, t_end - t_begin AS span FROM {LABELLED}) GROUP BY nsp
)
"""


def _histogram_sql(
    source: str, group_keys: str, num_bins_expr: str, bin_type: str
) -> str:
    return f"""
WITH cell AS (SELECT * FROM {source} WHERE x IS NOT NULL), axes AS (
    SELECT {group_keys}, lo, hi, ({num_bins_expr})::BIGINT AS k FROM (
        SELECT {group_keys}, count(*) AS m, {QUARTILES},
               min(x) - if(min(x) = max(x), 0.5, 0) AS lo, max(x) + if(min(x) = max(x), 0.5, 0) AS hi
        FROM cell GROUP BY ALL
    )
), counted AS (
    SELECT {group_keys}, least(floor((x - lo) * k / (hi - lo))::BIGINT, k - 1) AS bin_no, count(*) AS n
    FROM cell JOIN axes USING ({group_keys}) GROUP BY ALL
)
SELECT {group_keys}, bin_no::{bin_type} AS bin_no, lo + bin_no * (hi - lo) / k AS bin_left,
       lo + (bin_no + 1) * (hi - lo) / k AS bin_right, coalesce(n, 0) AS n
FROM (SELECT *, unnest(range(k)) AS bin_no FROM axes) LEFT JOIN counted USING ({group_keys}, bin_no)
"""


HISTOGRAMS = _histogram_sql(
    unpivot_sql(LONG_LABELLED, MEASUREMENT_COLUMNS),
    "column_name",
    "if(q3 - q1 < 1e-12, 1, ceil((hi - lo) / (2 * (q3 - q1) * pow(m, -1 / 3))))",
    "BIGINT",
)

HISTOGRAMS_BY_CLASS = _histogram_sql(
    unpivot_sql(LABELLED, SIGNAL_MEASURES, "nsp"), "column_name, nsp", "30", "INT"
)

BOX_STATISTICS = f"""
WITH cell AS (SELECT * FROM {unpivot_sql(LABELLED, KEY_MEASURES, "nsp")} WHERE x IS NOT NULL)
SELECT column_name, nsp, count(*) AS n, q1, q2, q3,
       least(min(x) FILTER (x >= {IQR_LOWER_BOUND}), q1) AS whisker_low,
       greatest(max(x) FILTER (x <= {IQR_UPPER_BOUND}), q3) AS whisker_high,
       count(*) FILTER (x < {IQR_LOWER_BOUND}) AS n_low, count(*) FILTER (x > {IQR_UPPER_BOUND}) AS n_high
FROM cell JOIN (SELECT column_name, nsp, {QUARTILES} FROM cell GROUP BY ALL) USING (column_name, nsp)
GROUP BY column_name, nsp, q1, q2, q3
"""


def _correlation_sql(
    table: str, left_columns: list[str], right_columns: list[str], method: str
) -> str:
    def average_rank_expr(value_col: str) -> str:
        partition_clause = "PARTITION BY column_a, column_b, shared"
        return f"rank() OVER ({partition_clause} ORDER BY {value_col}) + (count(*) OVER ({partition_clause}, {value_col}) - 1) / 2"

    left_expr, right_expr = (
        (average_rank_expr("x"), average_rank_expr("y"))
        if method == "spearman"
        else ("x", "y")
    )
    return f"""
SELECT column_a, column_b, count(u) AS n, if(min(u) < max(u) AND min(v) < max(v), corr(u, v), NULL) AS {method}
FROM (
    SELECT column_a, column_b, if(shared, {left_expr}, NULL) AS u, if(shared, {right_expr}, NULL) AS v FROM (
        SELECT a.column_name AS column_a, b.column_name AS column_b, a.x, b.x AS y, a.x + b.x IS NOT NULL AS shared
        FROM {unpivot_sql(table, left_columns)} AS a JOIN {unpivot_sql(table, right_columns)} AS b USING (row_id)
    )
) GROUP BY ALL
"""


PEARSON_MATRIX = _correlation_sql(
    EXAMS, NON_LABEL_NUMERIC_COLUMNS, NON_LABEL_NUMERIC_COLUMNS, "pearson"
)

SPEARMAN_MATRIX_SQL = _correlation_sql(
    LONG_LABELLED, [*FEATURES, "nsp"], [*FEATURES, "nsp"], "spearman"
)

SPEARMAN_WITH_LABEL_SQL = f"""
SELECT column_a AS feature, n, spearman FROM ({_correlation_sql(LONG_LABELLED, FEATURES, ["nsp"], "spearman")})
"""

MEASURE_SCREENING_SQL = f"""
WITH cell AS {unpivot_sql(LONG_LABELLED, MEASUREMENT_COLUMNS)}, tallies AS (
    SELECT column_name, count(*) - count(x) AS n_missing, count(DISTINCT x) AS n_distinct,
           count(*) FILTER (x < {IQR_LOWER_BOUND} - 1e-9 OR x > {IQR_UPPER_BOUND} + 1e-9) AS n_outliers
    FROM cell JOIN (SELECT column_name, {QUARTILES} FROM cell GROUP BY ALL) USING (column_name) GROUP BY ALL
), links AS ({_correlation_sql(LONG_LABELLED, MEASUREMENT_COLUMNS, ["nsp"], "spearman")}), closest AS (
    SELECT * FROM ({_correlation_sql(LONG_LABELLED, MEASUREMENT_COLUMNS, MEASUREMENT_COLUMNS, "pearson")})
    WHERE column_a <> column_b AND pearson IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY column_a ORDER BY round(abs(pearson), 9) DESC, column_b) = 1
)
SELECT tallies.*, spearman AS label_spearman, closest.column_b AS closest_measure, pearson AS closest_pearson
FROM tallies JOIN links ON links.column_a = column_name LEFT JOIN closest ON closest.column_a = column_name
"""
