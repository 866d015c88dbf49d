"""DuckDB reference queries for the cleaning steps and jobs."""

from tracegrade.exams import (
    DATA_COLUMNS,
    FEATURES,
    MEASUREMENT_COLUMNS,
    PLAUSIBLE_RANGES,
    NON_LABEL_NUMERIC_COLUMNS,
    SHEET_MEASUREMENT_COLUMNS,
)
from tracegrade.plans.common_sql import (
    CLIPPED,
    EXAMS,
    LABELLED,
    LONG_LABELLED,
    QUARTILES,
    WHITESPACE_PATTERN,
    MISSING_TOKENS_SQL,
    unpivot_sql,
    class_name,
    expand_template,
    strip,
    to_number,
)
from tracegrade.plans.ingest_sql import CSV_RECORDS

_SPACER_COLUMNS = ["unnamed_1", "unnamed_2", "unnamed_3"]
_SHEET_COLUMNS = [
    "ward",
    "monitor_type",
    "gest_age",
    *SHEET_MEASUREMENT_COLUMNS,
    *_SPACER_COLUMNS,
    "remark",
    "nsp",
]
_SHEET_CELLS = unpivot_sql("ward_sheet", _SHEET_COLUMNS)
_DATA_COLUMNS_SQL = expand_template("@", DATA_COLUMNS)


def _normalize_label_sql(expr: str) -> str:
    normalized = f"lower({strip(expr)})"
    return f"""CASE WHEN {expr} IS NULL OR {expr} IN {MISSING_TOKENS_SQL} THEN 'Unknown'
        WHEN {normalized} IN ('1', 'n') THEN 'Normal' WHEN {normalized} IN ('2', 's') THEN 'Suspect'
        WHEN {normalized} IN ('3', 'p') THEN 'Pathologic' ELSE upper({normalized}[1]) || {normalized}[2:] END"""


_SHEET_COLUMN_STATS = f"""(
    SELECT column_name,
           count(*) FILTER (x IS NULL OR x IN {MISSING_TOKENS_SQL}) AS n_missing,
           count(DISTINCT x) FILTER (x NOT IN {MISSING_TOKENS_SQL}) AS n_distinct,
           count(*) FILTER (regexp_full_match(x, '[-+]?[0-9]*[.]?[0-9]+([eE][-+]?[0-9]+)?')) AS n_numeric_like,
           count(x) = 0 OR count(*) FILTER (regexp_full_match(x, '{WHITESPACE_PATTERN}*')) = count(*) AS is_empty,
           n_numeric_like > 0.6 * count(*) AS is_numeric
    FROM {_SHEET_CELLS} GROUP BY column_name
)"""

COLUMN_ROLES = f"""
SELECT column_name,
       CASE WHEN is_empty THEN 'empty' WHEN column_name = 'nsp' THEN 'target' WHEN is_numeric THEN 'numeric'
            WHEN n_distinct <= 20 THEN 'categorical' ELSE 'text' END AS column_role,
       n_missing, n_distinct, n_numeric_like
FROM {_SHEET_COLUMN_STATS}
"""

TOP_MISSING_COLUMNS = f"""
SELECT (row_number() OVER (ORDER BY n_missing DESC, column_name))::INT AS place, column_name, n_missing
FROM {_SHEET_COLUMN_STATS} QUALIFY place <= 10
"""

NUMERIC_SHEET_MEASURES = f"SELECT row_id, {expand_template(to_number('@') + ' AS @', SHEET_MEASUREMENT_COLUMNS)} FROM ward_sheet"

SHEET_WITHOUT_TOKENS = f"SELECT row_id, {expand_template(f'if(@ IN {MISSING_TOKENS_SQL}, NULL, @) AS @', _SHEET_COLUMNS)} FROM ward_sheet"

TIDY_SHEET = f"""
SELECT * EXCLUDE ({expand_template("@", _SPACER_COLUMNS)}) FROM ward_sheet WHERE coalesce({expand_template("@", _SHEET_COLUMNS)}) IS NOT NULL
"""

_TYPED_CELLS = f"""(
    SELECT row_id, column_name, is_numeric, if(is_numeric, {to_number("x")}, NULL) AS num_value,
           if(is_numeric OR x IN {MISSING_TOKENS_SQL}, NULL, x) AS text_value
    FROM {_SHEET_CELLS} JOIN {_SHEET_COLUMN_STATS} USING (column_name) WHERE NOT is_empty
)"""

TYPED_SHEET_CELLS = f"SELECT * EXCLUDE (is_numeric) FROM {_TYPED_CELLS}"

LABEL_NAMES = f"""
SELECT 'exams' AS source_table, row_id, coalesce({class_name("nsp")}, 'Unknown') AS label FROM exams
UNION ALL
SELECT 'ward_sheet', row_id, {_normalize_label_sql("nsp")} FROM ward_sheet
"""

RECODED_LABELS = f"""
SELECT row_id, nsp::INT AS nsp, nsp::INT - 1 AS class_index, {class_name("nsp")} AS class_name
FROM {EXAMS} WHERE nsp IN (1, 2, 3)
"""

LONG_EXAMS = f"SELECT row_id, {expand_template('@', MEASUREMENT_COLUMNS)}, nsp, t_end - t_begin AS duration FROM {LONG_LABELLED}"

DISTINCT_EXAMS = f"""
SELECT min(row_id) AS row_id, {_DATA_COLUMNS_SQL}, count(*) AS n_copies
FROM {EXAMS} WHERE {expand_template("@ IS NOT NULL", DATA_COLUMNS, " OR ")} GROUP BY ALL
"""

_OUT_OF_RANGE_CONDITIONS = {
    name: f"{name} NOT BETWEEN {low} AND {high}"
    for name, (low, high) in PLAUSIBLE_RANGES.items()
}

PLAUSIBLE_READINGS = f"""
SELECT row_id, {", ".join(f"if({condition}, NULL, {name}) AS {name}" for name, condition in _OUT_OF_RANGE_CONDITIONS.items())}, n_nulled
FROM (SELECT *, {expand_template("if(@, 1, 0)", _OUT_OF_RANGE_CONDITIONS.values(), " + ")} AS n_nulled FROM {EXAMS})
"""

WINSORIZED_READINGS = f"""
WITH cell AS {unpivot_sql(EXAMS, NON_LABEL_NUMERIC_COLUMNS)},
summary AS (SELECT column_name, count(x) AS n, {QUARTILES} FROM cell GROUP BY ALL),
capped AS (SELECT row_id, column_name, if(n < 20, x, {CLIPPED}) AS x FROM cell JOIN summary USING (column_name))
SELECT row_id, {expand_template("max(x) FILTER (column_name = '@') AS @", NON_LABEL_NUMERIC_COLUMNS)} FROM capped GROUP BY row_id
"""

MEDIAN_FILLED_MEASURES = f"SELECT row_id, {expand_template('coalesce(@, median(@) OVER ()) AS @', MEASUREMENT_COLUMNS)} FROM {EXAMS}"

_FFILL_BFILL_TEMPLATE = "coalesce(last_value(@ IGNORE NULLS) OVER so_far, first_value(@ IGNORE NULLS) OVER whole) AS @"

FILLED_READINGS = f"""
SELECT row_id, {expand_template(_FFILL_BFILL_TEMPLATE, NON_LABEL_NUMERIC_COLUMNS)}, nsp FROM {EXAMS}
WINDOW so_far AS (ORDER BY row_id ROWS UNBOUNDED PRECEDING),
       whole AS (ORDER BY row_id ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
"""

DUPLICATE_EXAMS = f"""
SELECT row_id, min(row_id) OVER copies AS first_row_id, row_number() OVER (copies ORDER BY row_id) AS copy_no,
       count(*) OVER copies AS n_copies
FROM {EXAMS} WINDOW copies AS (PARTITION BY {_DATA_COLUMNS_SQL}) QUALIFY copy_no > 1
"""

RULE_AUDIT = f"""
WITH judged AS (
    SELECT nsp, nsp IS NULL AS no_label, {expand_template("@ IS NULL", DATA_COLUMNS, " OR ")} AS any_null,
           {expand_template("@ IS NULL", DATA_COLUMNS, " AND ")} AS all_null,
           row_id > min(row_id) OVER (PARTITION BY {_DATA_COLUMNS_SQL}) AS repeat,
           NOT coalesce(t_end - t_begin > 600, false) AS duration
    FROM {EXAMS}
), combined AS (SELECT *, no_label OR any_null OR all_null OR repeat OR duration AS any_rule FROM judged)
SELECT column_name AS rule_name, count(*) FILTER (x) AS n_removed, count(*) FILTER (NOT x) AS n_left,
       count(*) FILTER (x AND nsp = 3) AS n_pathologic_removed
FROM {unpivot_sql("combined", ["no_label", "any_null", "all_null", "repeat", "duration", "any_rule"], "nsp")} GROUP BY ALL
"""

TRAINING_TABLE = f"""
SELECT line_id, {expand_template("@", FEATURES)}, nsp FROM ({CSV_RECORDS}) WHERE nsp IS NOT NULL AND t_end - t_begin > 600
"""

COMPLETE_CASES = f"""
SELECT row_id, (t_end - t_begin) / 60 AS duration_minutes, {expand_template("@", FEATURES)}, nsp
FROM {EXAMS} WHERE {expand_template("@ IS NOT NULL", DATA_COLUMNS, " AND ")} AND duration_minutes > 10
"""

LABELLED_DISTINCT = f"SELECT * FROM {LABELLED} QUALIFY row_id = min(row_id) OVER (PARTITION BY {_DATA_COLUMNS_SQL})"

_RANGE_VALUES = ", ".join(
    f"('{name}', {low}, {high})" for name, (low, high) in PLAUSIBLE_RANGES.items()
)

CLEAN_SHEET_CELLS = f"""
WITH named AS (
    SELECT row_id, column_name, is_numeric AND column_name <> 'nsp' AS was_converted,
           if(column_name = 'nsp', NULL, num_value) AS amount,
           CASE WHEN column_name <> 'nsp' THEN text_value
                WHEN is_numeric THEN coalesce({class_name("num_value")}, 'Unknown')
                ELSE {_normalize_label_sql("text_value")} END AS wording
    FROM {_TYPED_CELLS}
), firsts AS (
    SELECT min(row_id) AS row_id
    FROM (SELECT row_id, list((amount, wording) ORDER BY column_name) AS content FROM named GROUP BY row_id)
    GROUP BY content
), bounded AS (
    SELECT row_id, column_name, was_converted OR low IS NOT NULL AS is_numeric,
           if(low IS NULL, amount, coalesce(amount, {to_number("wording")})) AS reading,
           if(reading < low OR reading > high, NULL, reading) AS x, if(is_numeric, NULL, wording) AS word
    FROM named JOIN firsts USING (row_id)
    LEFT JOIN (VALUES {_RANGE_VALUES}) AS ranges (column_name, low, high) USING (column_name)
), capped AS (
    SELECT row_id, column_name, is_numeric, word, if(n < 20, x, {CLIPPED}) AS x
    FROM bounded JOIN (SELECT column_name, count(x) AS n, {QUARTILES} FROM bounded GROUP BY ALL) USING (column_name)
), typical AS (
    SELECT column_name, median(x) AS middle, count(DISTINCT word) AS n_words,
           first(word ORDER BY uses DESC, word) AS commonest
    FROM (SELECT *, count(word) OVER (PARTITION BY column_name, word) AS uses FROM capped) GROUP BY ALL
)
SELECT row_id, column_name, coalesce(x, middle) AS num_value,
       if(NOT is_numeric AND n_words <= 20, coalesce(word, commonest, 'Unknown'), word) AS text_value
FROM capped JOIN typical USING (column_name)
"""
