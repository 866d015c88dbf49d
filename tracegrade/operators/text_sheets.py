"""Type inference and imputation for tables whose values were all entered as strings."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit, min_by, struct, when
from pyspark.sql.types import BooleanType, NumericType

from tracegrade.functions.columns import (
    column,
    double_sql,
    number_sql,
    literal_at,
    quoted,
    text_sql,
)
from tracegrade.functions.labels import UNKNOWN
from tracegrade.functions.text import (
    MISSING_TOKENS,
    is_blank,
    looks_numeric,
    null_if_token,
    to_number_sql,
)
from tracegrade.operators.cleaning import drop_columns, replace_columns
from tracegrade.operators.frequencies import Frequencies
from tracegrade.operators.profile import add_missing_column_rows
from tracegrade.runtime.parallel import run_concurrently

# A string column is inferred as numeric when strictly more than this percentage of all rows look numeric.
MIN_NUMERIC_PERCENT = 60

# A string column with more distinct values than this is treated as free text rather than categorical.
MAX_CATEGORIES = 20


class ColumnRoles(NamedTuple):
    """Numeric and categorical feature columns of a typed table. Free-text columns are excluded."""

    numeric: list[str]
    categorical: list[str]


def _unpivot_text(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    values_sql = ", ".join(f"string({quoted(name)})" for name in columns)
    return df.selectExpr(
        f"posexplode(CAST(array({values_sql}) AS array<string>)) AS (position, value)"
    )


def _with_column_name(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return df.withColumn("column_name", literal_at(columns, "position")).drop(
        "position"
    )


def text_frequencies(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return value counts for string columns, including nulls, as ``(value, n, column_name)``."""
    return _with_column_name(
        _unpivot_text(df, columns)
        .groupBy("position", "value")
        .agg(count("*").alias("n")),
        columns,
    )


def _cell_count_aggs(weight: Column) -> list[Column]:
    value = col("value")
    conditions = {
        "n_rows": lit(True),
        "n_null": value.isNull(),
        "n_blank": is_blank(value),
        "n_missing": null_if_token(value).isNull(),
        "n_numeric_like": looks_numeric(value),
    }
    return [
        F.sum(when(condition, weight).otherwise(0)).alias(name)
        for name, condition in conditions.items()
    ]


def _with_type_flags(counts_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return (
        add_missing_column_rows(counts_df, columns)
        .fillna(0)
        .withColumns(
            {
                "is_empty": expr("n_null = n_rows OR n_blank = n_rows"),
                "is_numeric": expr(
                    f"100 * n_numeric_like > {MIN_NUMERIC_PERCENT} * n_rows"
                ),
            }
        )
    )


def profile_text_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count null, blank, missing and numeric-like values per column, and flag ``is_empty`` and ``is_numeric``.

    A column is empty only if its values are all null or all blank; a mix of the two indicates it has been used.
    """
    return _with_type_flags(
        _with_column_name(
            _unpivot_text(df, columns)
            .groupBy("position")
            .agg(*_cell_count_aggs(lit(1))),
            columns,
        ),
        columns,
    )


def infer_roles(df: DataFrame, columns: Sequence[str], target: str) -> DataFrame:
    """Classify string columns as ``empty``, ``target``, ``numeric``, ``categorical`` or ``text``, with supporting counts."""
    distinct_count = count(null_if_token(col("value"))).alias("n_distinct")
    counts_df = (
        text_frequencies(df, columns)
        .groupBy("column_name")
        .agg(distinct_count, *_cell_count_aggs(col("n")))
    )
    role = (
        when(col("is_empty"), "empty")
        .when(col("column_name") == target, "target")
        .when(col("is_numeric"), "numeric")
        .when(col("n_distinct") <= MAX_CATEGORIES, "categorical")
        .otherwise("text")
    )
    return _with_type_flags(counts_df, columns).select(
        "column_name",
        role.alias("column_role"),
        "n_missing",
        "n_distinct",
        "n_numeric_like",
    )


def nullify_missing_tokens(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace missing-value tokens with null."""
    tokens_sql = ", ".join(map(text_sql, MISSING_TOKENS))
    return replace_columns(
        df,
        {
            name: f"IF({quoted(name)} IN ({tokens_sql}), NULL, {quoted(name)})"
            for name in columns
        },
    )


def coerce_numeric(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Cast the string columns in ``columns`` to double. Unparseable values become null."""
    string_columns = [
        name for name, dtype in df.dtypes if name in columns and dtype == "string"
    ]
    return replace_columns(
        df, {name: to_number_sql(quoted(name)) for name in string_columns}
    )


def infer_types(df: DataFrame) -> DataFrame:
    """Drop empty string columns, nullify missing-value tokens and cast mostly numeric columns, using one scan."""
    string_columns = [name for name, dtype in df.dtypes if dtype == "string"]
    profiles = (
        profile_text_columns(df, string_columns)
        .select("column_name", "is_empty", "is_numeric")
        .collect()
    )
    pruned_df = drop_columns(df, [row.column_name for row in profiles if row.is_empty])
    typed_df = coerce_numeric(
        pruned_df, [row.column_name for row in profiles if row.is_numeric]
    )
    return nullify_missing_tokens(
        typed_df, [name for name, dtype in typed_df.dtypes if dtype == "string"]
    )


def compute_modes(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each string column's ``n_distinct`` and mode (``commonest``), ignoring nulls. Ties use the lowest value."""
    counts_df = text_frequencies(df, columns).filter(col("value").isNotNull())
    summary_df = counts_df.groupBy("column_name").agg(
        count("*").alias("n_distinct"),
        min_by("value", struct(-col("n"), "value")).alias("commonest"),
    )
    return add_missing_column_rows(summary_df, columns).fillna(0)


def numeric_columns(df: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    """Return the names of the numeric and boolean columns of a typed table."""
    fields = [
        field
        for field in df.schema
        if isinstance(field.dataType, (NumericType, BooleanType))
    ]
    return [field.name for field in fields if field.name not in exclude]


def _categorical_modes(df: DataFrame, exclude: Sequence[str]) -> dict[str, str | None]:
    """Return the mode of each categorical string column, in schema order."""
    string_columns = [
        name for name, dtype in df.dtypes if dtype == "string" and name not in exclude
    ]
    summary_df = compute_modes(df, string_columns).filter(
        col("n_distinct") <= MAX_CATEGORIES
    )
    modes = {row.column_name: row.commonest for row in summary_df.collect()}
    return {name: modes[name] for name in string_columns if name in modes}


def get_column_roles(df: DataFrame, exclude: Sequence[str] = ()) -> ColumnRoles:
    """Split the columns of a typed table into numeric and categorical features."""
    return ColumnRoles(
        numeric_columns(df, exclude), list(_categorical_modes(df, exclude))
    )


def impute_median_and_mode(df: DataFrame, exclude: Sequence[str] = ()) -> DataFrame:
    """Impute missing values with the median for numeric columns and the mode for categorical columns.

    Free text is unchanged. Statistics come from the whole table, so use this for exports but not for model input.
    """
    frequencies = Frequencies.of(df, numeric_columns(df, exclude))
    medians, modes = run_concurrently(
        df.sparkSession,
        [lambda: frequencies.learn("q2"), lambda: _categorical_modes(df, exclude)],
    )
    imputed_df = replace_columns(
        df,
        {
            name: f"coalesce({number_sql(name)}, {double_sql(median)})"
            for name, (median,) in medians.items()
        },
    )
    return imputed_df.withColumns(
        {
            name: coalesce(column(name), lit(value), lit(UNKNOWN))
            for name, value in modes.items()
        }
    )
