"""Row and column cleaning operations for typed DataFrames."""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    expr,
    greatest,
    inline,
    lit,
    struct,
    try_divide,
    when,
)
from pyspark.sql.types import DoubleType, FloatType

from tracegrade.functions.columns import (
    column,
    double_sql,
    number_sql,
    quoted,
    require_columns,
)
from tracegrade.functions.headers import (
    MAX_GUESSED_CLASSES,
    TARGET_CANDIDATES,
    TargetColumn,
    deduplicate_names,
    normalize_headers,
    find_target_by_name,
)
from tracegrade.functions.numeric import clip_sql
from tracegrade.operators.frequencies import IQR_MULTIPLIER, Frequencies, iqr_bounds

# With fewer values than this, quartile estimates are too unstable to use for clipping.
MIN_VALUES_TO_WINSORIZE = 20

# Default names that spreadsheet exports and Spark's CSV reader give to columns without a header.
_PLACEHOLDER = re.compile(r"unnamed.*|_c\d+|", re.IGNORECASE | re.DOTALL)


def replace_columns(df: DataFrame, expressions: Mapping[str, str]) -> DataFrame:
    """Replace columns with SQL expressions in a single projection, preserving column order."""
    return df.selectExpr(
        *[
            f"{expressions.get(name, quoted(name))} AS {quoted(name)}"
            for name in df.columns
        ]
    )


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null. Spark orders NaN above every number, so ``NaN > 600`` is true."""
    float_columns = [
        field.name
        for field in df.schema
        if isinstance(field.dataType, (DoubleType, FloatType))
    ]
    return replace_columns(df, {name: number_sql(name) for name in float_columns})


def _select_by_position(df: DataFrame, names: Mapping[int, str]) -> DataFrame:
    """Select and rename columns by position, since Spark resolves names case-insensitively."""
    positional_df = df.toDF(*[f"c{position}" for position in range(len(df.columns))])
    return positional_df.select(*[f"c{position}" for position in names]).toDF(
        *names.values()
    )


def keep_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Select the given columns in order, matching names case-sensitively."""
    require_columns(df, names, "the columns to keep")
    return _select_by_position(df, {df.columns.index(name): name for name in names})


def drop_columns(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Drop the given columns, matching names case-sensitively. Missing columns are ignored."""
    to_drop = set(names)
    return _select_by_position(
        df, {i: name for i, name in enumerate(df.columns) if name not in to_drop}
    )


def normalize_names(df: DataFrame) -> DataFrame:
    """Rename columns to unique, portable snake_case names."""
    return df.toDF(*normalize_headers(df.columns))


def drop_null_rows(
    df: DataFrame, how: str = "any", columns: Sequence[str] | None = None
) -> DataFrame:
    """Drop rows in which ``any`` or ``all`` of the columns are null or NaN."""
    return df.dropna(how, subset=[quoted(name) for name in columns or df.columns])


def clean_table(
    df: DataFrame, renames: Mapping[str, str] | None = None, key: str | None = None
) -> DataFrame:
    """Remove spreadsheet export artifacts, then rename columns.

    Trims column names and drops empty columns, unnamed columns, duplicate names (keeping the first) and
    rows that are null except for ``key``. Names that differ only in case are disambiguated with a suffix.
    """
    positional_df = nan_to_null(
        _select_by_position(df, {i: f"c{i}" for i in range(len(df.columns))})
    )
    non_null_counts = positional_df.selectExpr(
        *[f"count({name})" for name in positional_df.columns]
    ).first()
    positions: dict[str, int] = {}
    for position, name in enumerate(name.strip() for name in df.columns):
        if (
            non_null_counts[position]
            and not _PLACEHOLDER.fullmatch(name)
            or name == key
        ):
            positions.setdefault(name, position)
    names = deduplicate_names((renames or {}).get(name, name) for name in positions)
    non_empty_df = positional_df.dropna(
        "all", subset=[f"c{i}" for i, name in enumerate(df.columns) if name != key]
    )
    return _select_by_position(non_empty_df, dict(zip(positions.values(), names)))


def find_target(
    df: DataFrame, candidates: Sequence[str] = TARGET_CANDIDATES, guess: bool = True
) -> TargetColumn:
    """Find the label column by name. If ``guess`` is set, fall back to a low-cardinality last column."""
    target = find_target_by_name(df.columns, candidates)
    if target:
        return target
    if guess:
        distinct_values = (
            _select_by_position(df, {len(df.columns) - 1: "value"}).dropna().distinct()
        )
        if (
            distinct_values.limit(MAX_GUESSED_CLASSES + 1).count()
            <= MAX_GUESSED_CLASSES
        ):
            return TargetColumn("last_column", len(df.columns), df.columns[-1])
    raise ValueError(
        f"No label column: expected one of {', '.join(candidates)} among {', '.join(df.columns)}"
    )


def _out_of_range_sql(name: str, bounds: tuple[float, float]) -> str:
    return f"{number_sql(name)} < {double_sql(bounds[0])} OR {number_sql(name)} > {double_sql(bounds[1])}"


def nullify_out_of_range(
    df: DataFrame,
    ranges: Mapping[str, tuple[float, float]],
    count_as: str | None = None,
) -> DataFrame:
    """Set values outside their column's inclusive range to null. Ranges for missing columns are ignored.

    If ``count_as`` is given, add a column of that name with the number of values nullified in each row.
    """
    conditions = {
        name: _out_of_range_sql(name, bounds)
        for name, bounds in ranges.items()
        if name in df.columns
    }
    if count_as:
        df = df.withColumn(
            count_as,
            expr(
                " + ".join(
                    ["0", *[f"IF({cond}, 1, 0)" for cond in conditions.values()]]
                )
            ),
        )
    return replace_columns(
        df,
        {
            name: f"IF({cond}, NULL, {number_sql(name)})"
            for name, cond in conditions.items()
        },
    )


def winsorize(
    df: DataFrame,
    columns: Sequence[str],
    factor: float = IQR_MULTIPLIER,
    min_values: int = MIN_VALUES_TO_WINSORIZE,
    keep_rare_events: bool = False,
) -> DataFrame:
    """Clip each column to ``[q1 - factor * IQR, q3 + factor * IQR]``, using exact quartiles.

    A mostly-zero column has an IQR of zero and becomes constant, unless ``keep_rare_events`` is set.
    """
    expressions = {name: number_sql(name) for name in columns}
    for name, (n, q1, q3) in Frequencies.of(df, columns).learn("n", "q1", "q3").items():
        if n >= min_values and not (keep_rare_events and q1 == q3):
            expressions[name] = clip_sql(number_sql(name), *iqr_bounds(q1, q3, factor))
    return replace_columns(df, expressions)


def attrition(df: DataFrame, label: str, measure: Column, minimum: float) -> DataFrame:
    """Summarize the filter ``measure > minimum`` per class: rows below, at and above the threshold, or null."""
    counts = df.groupBy(label).agg(
        count("*").alias("n_total"),
        count_if(measure < minimum).alias("n_short"),
        count_if(measure == minimum).alias("n_boundary"),
        count_if(measure > minimum).alias("n_kept"),
        count_if(measure.isNull()).alias("n_unknown"),
    )
    global_window = Window.partitionBy()
    return counts.withColumn(
        "kept_share", try_divide("n_kept", F.sum("n_kept").over(global_window))
    )


def audit_rules(
    df: DataFrame, columns: Sequence[str], rules: Mapping[str, Column], watched: Column
) -> DataFrame:
    """Count the rows each rule would remove on its own: ``(rule_name, n_removed, n_left, n_watched_removed)``.

    Two rules are added: ``repeat`` deduplicates on ``columns``, and ``any_rule`` is the union of all rules.
    The rules and ``watched`` may only reference ``columns``.
    """
    groups = (
        nan_to_null(df).groupBy(*map(column, columns)).agg(count("*").alias("_copies"))
    )
    copies = col("_copies")
    removed = {
        name: when(rule, copies).otherwise(0) for name, rule in rules.items()
    } | {"repeat": copies - 1}
    removed["any_rule"] = greatest(lit(0), *removed.values())
    per_group = groups.select(
        copies,
        watched.alias("_watched"),
        *[n.alias(name) for name, n in removed.items()],
    )
    report_rows = [
        struct(
            lit(name).alias("rule_name"),
            expr(f"coalesce(sum({quoted(name)}), 0) AS n_removed"),
            expr(f"coalesce(sum(_copies - {quoted(name)}), 0) AS n_left"),
            expr(
                f"coalesce(sum(IF(_watched, {quoted(name)}, 0)), 0) AS n_watched_removed"
            ),
        )
        for name in removed
    ]
    return per_group.agg(array(*report_rows).alias("lines")).select(inline("lines"))
