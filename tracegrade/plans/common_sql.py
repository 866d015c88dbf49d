"""SQL fragments shared by the DuckDB reference queries."""

from __future__ import annotations

from collections.abc import Iterable

from tracegrade.exams import CLASS_NAMES, FEATURES, MEASUREMENT_COLUMNS, NUMERIC_COLUMNS


def expand_template(template: str, names: Iterable, separator: str = ", ") -> str:
    """Substitute each name for every ``@`` in ``template`` and join the results with ``separator``."""
    return separator.join(template.replace("@", str(name)) for name in names)


def unpivot_sql(table: str, columns: list[str], id_columns: str = "row_id") -> str:
    """Build a subquery that unpivots ``columns`` into ``id_columns``, ``column_name`` and value ``x``, keeping nulls."""
    names_sql = expand_template("'@'", columns)
    values_sql = expand_template("@", columns)
    return f"(SELECT {id_columns}, unnest([{names_sql}]) AS column_name, unnest([{values_sql}]) AS x FROM {table})"


def to_number(expr: str) -> str:
    """Build SQL that parses ``expr`` as a finite double, returning null on failure."""
    trimmed = f"trim({expr}, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))"
    pattern = "[-+]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][-+]?[0-9]+)?"
    parsed = f"TRY_CAST({trimmed} AS DOUBLE)"
    return f"CASE WHEN regexp_full_match({trimmed}, '{pattern}') AND isfinite({parsed}) THEN {parsed} END"


def strip(expr: str) -> str:
    """Build SQL that trims leading and trailing Unicode whitespace from ``expr``."""
    return f"regexp_replace({expr}, '^{WHITESPACE_PATTERN}+|{WHITESPACE_PATTERN}+$', '', 'g')"


def class_name(code_expr: str) -> str:
    """Build SQL that maps ``code_expr`` to its class name, or null for an unknown code."""
    return f"CASE {code_expr} {' '.join(f"WHEN {label} THEN '{name}'" for label, name in CLASS_NAMES.items())} END"


WHITESPACE_PATTERN = r"[\t-\r\x{85}\p{Z}]"
MISSING_TOKENS_SQL = "('', ' ', 'na', 'n/a', 'null', 'none', '?', '-', '--')"

# Avoid isnan: DuckDB can evaluate it from Parquet statistics, which exclude NaN.
EXAMS = f"(SELECT * REPLACE ({expand_template('if(isfinite(@), @, NULL) AS @', NUMERIC_COLUMNS)}) FROM exams)"
NEW_EXAMS = f"(SELECT * REPLACE ({expand_template('if(isfinite(@), @, NULL) AS @', MEASUREMENT_COLUMNS)}) FROM new_exams)"
LABELLED = f"(SELECT * FROM {EXAMS} WHERE nsp IS NOT NULL)"
LONG_LABELLED = f"(SELECT * FROM {LABELLED} WHERE t_end - t_begin > 600)"
HAS_FEATURES = expand_template("@ IS NOT NULL", FEATURES, " AND ")
TRAINABLE = f"(SELECT * FROM {LONG_LABELLED} WHERE nsp IN (1, 2, 3) AND {HAS_FEATURES})"

QUARTILES = "quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS q2, quantile_cont(x, 0.75) AS q3"
IQR_LOWER_BOUND = "(q1 - 1.5 * (q3 - q1))"
IQR_UPPER_BOUND = "(q3 + 1.5 * (q3 - q1))"
CLIPPED = f"CASE WHEN x < {IQR_LOWER_BOUND} THEN {IQR_LOWER_BOUND} WHEN x > {IQR_UPPER_BOUND} THEN {IQR_UPPER_BOUND} ELSE x END"
