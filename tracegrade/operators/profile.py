"""Column profiling statistics, computed from a single scan or from a shared frequency table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    expr,
    floor,
    greatest,
    least,
    lit,
    map_from_entries,
    posexplode,
    row_number,
    spark_partition_id,
    struct,
    try_element_at,
    when,
)
from pyspark.sql.types import NumericType

from tracegrade.functions.columns import number_sql, literal_at, quoted
from tracegrade.operators.cleaning import nan_to_null
from tracegrade.operators.frequencies import Frequencies, iqr_bounds
from tracegrade.operators.ordering import with_running_totals
from tracegrade.runtime.bounds import create_local_df, broadcast_if_small

SUMMARY_COLUMNS = [
    "mean_value",
    "std_value",
    "min_value",
    "q1",
    "q2",
    "q3",
    "max_value",
]

# Sketch sizes: one standard error is about 0.015% of the rows for a rank, and 0.8% for a distinct count.
_QUANTILE_SKETCH_SIZE = 8192
_DISTINCT_LOG_BUCKETS = 14
_SKETCHES_PER_MERGE = 500


def add_missing_column_rows(summary_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add a row of nulls to a per-column summary for each column that had no values to summarize."""
    names_df = create_local_df(
        summary_df.sparkSession, [(name,) for name in columns], "column_name string"
    )
    return names_df.join(broadcast(summary_df), "column_name", "left")


def with_rank(summary_df: DataFrame, *order_by: Column | str) -> DataFrame:
    """Add a one-based rank, ``place``, to a summary that has one row per column."""
    return summary_df.withColumn("place", row_number().over(Window.orderBy(*order_by)))


def unpivot_cells(
    df: DataFrame, columns: Sequence[str], id_cols: Sequence[str] = ()
) -> DataFrame:
    """Unpivot to one row per cell: ``(*id_cols, column_name, num_value, text_value)``; the unused value is null."""
    return _unpivot_typed_cells(df, columns, id_cols).select(
        *id_cols,
        literal_at(columns, "position").alias("column_name"),
        "num_value",
        "text_value",
    )


def _is_numeric(df: DataFrame, name: str) -> bool:
    return isinstance(df.schema[name].dataType, NumericType)


def _unpivot_typed_cells(
    df: DataFrame, columns: Sequence[str], id_cols: Sequence[str] = ()
) -> DataFrame:
    value_exprs = [
        (number_sql(name), "NULL") if _is_numeric(df, name) else ("NULL", quoted(name))
        for name in columns
    ]
    cells_sql = ", ".join(
        f"struct(double({number}) AS num_value, string({text}) AS text_value)"
        for number, text in value_exprs
    )
    array_sql = f"CAST(array({cells_sql}) AS array<struct<num_value: double, text_value: string>>)"
    exploded_df = df.selectExpr(
        *id_cols, f"posexplode({array_sql}) AS (position, cell)"
    )
    return exploded_df.select(*id_cols, "position", "cell.*")


def first_rows(df: DataFrame, order_by: str, n: int) -> DataFrame:
    """Return the first ``n`` rows by ``order_by``. Each task keeps only its own top ``n``, avoiding a full sort."""
    return nan_to_null(df).orderBy(order_by).limit(n)


def distinct_values(df: DataFrame, name: str) -> DataFrame:
    """Return the sorted distinct non-missing values of a column."""
    return df.select(quoted(name)).dropna().distinct().orderBy(quoted(name))


def filled_counts(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Count missing (null or NaN) and non-missing values per column and group.

    Returns ``(*by, column_name, col_no, data_type, n_rows, n_filled, n_missing)``.
    """
    dtypes = dict(df.dtypes)
    non_null_counts = expr(
        f"array({', '.join(f'count({quoted(name)})' for name in columns)})"
    )
    counts_df = (
        nan_to_null(df)
        .groupBy(*by)
        .agg(count("*").alias("n_rows"), non_null_counts.alias("filled"))
    )
    return counts_df.select(
        *by, "n_rows", posexplode("filled").alias("position", "n_filled")
    ).select(
        *by,
        literal_at(columns, "position").alias("column_name"),
        (col("position") + 1).alias("col_no"),
        literal_at([dtypes[name] for name in columns], "position").alias("data_type"),
        "n_rows",
        "n_filled",
        (col("n_rows") - col("n_filled")).alias("n_missing"),
    )


def top_missing_columns(counts_df: DataFrame, top_n: int = 10) -> DataFrame:
    """Return ``(place, column_name, n_missing)`` for the ``top_n`` columns with the most missing values."""
    ranked_df = with_rank(counts_df, desc("n_missing"), "column_name")
    return ranked_df.filter(col("place") <= top_n).select(
        "place", "column_name", "n_missing"
    )


def class_counts(df: DataFrame, label: str) -> DataFrame:
    """Return the class distribution as ``(label, n, share)``."""
    counts_df = df.groupBy(label).agg(count("*").alias("n"))
    global_window = Window.partitionBy()
    return counts_df.withColumn(
        "share", col("n") / F.sum("n").over(global_window)
    ).sortWithinPartitions(label)


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's distinct values with their sort position (nulls last), count and proportions."""
    counts_df = (
        _unpivot_typed_cells(df, columns)
        .groupBy("position", "text_value", "num_value")
        .agg(count("*").alias("n"))
    )
    flagged_df = counts_df.selectExpr(
        "*", "text_value IS NULL AND num_value IS NULL AS missing", "1 AS entry"
    )
    measures_df = flagged_df.withColumn("filled", expr("IF(missing, 0, n)"))
    totals_df = with_running_totals(
        measures_df,
        ["position"],
        ["missing", "text_value", "num_value"],
        ["entry", "n", "filled"],
    )
    return totals_df.withColumn(
        "column_name", literal_at(columns, "position")
    ).selectExpr(
        "column_name",
        "entry_before + 1 AS value_no",
        "text_value",
        "num_value",
        "n",
        "n / n_total AS share",
        "IF(missing, NULL, n / filled_total) AS share_of_filled",
    )


def describe(values: Frequencies) -> DataFrame:
    """Return the count, mean, sample standard deviation, min, max and exact quartiles per column and group."""
    summary_df = values.statistics().select(
        *values.by, "column_name", "n", *SUMMARY_COLUMNS
    )
    return (
        summary_df
        if values.by
        else add_missing_column_rows(summary_df, values.columns).fillna(0, ["n"])
    )


def describe_shape(values: Frequencies) -> DataFrame:
    """Return summary statistics plus bias-corrected ``skew`` and ``excess_kurtosis``, both 0 for a constant column."""
    summary_df = values.statistics().withColumn("n", col("n").cast("double"))
    skew_sql = "m3 / pow(m2, 1.5D) * sqrt(n * (n - 1)) / (n - 2)"
    kurtosis_sql = (
        "((n + 1) * (m4 / (m2 * m2) - 3) + 6) * (n - 1) / ((n - 2) * (n - 3))"
    )
    shape_stats_df = summary_df.selectExpr(
        *values.keys,
        *SUMMARY_COLUMNS,
        f"CASE WHEN n < 3 THEN NULL WHEN m2 * m2 = 0 THEN 0D ELSE {skew_sql} END AS skew",
        f"CASE WHEN n < 4 THEN NULL WHEN m2 * m2 = 0 THEN 0D ELSE {kurtosis_sql} END AS excess_kurtosis",
    )
    return add_missing_column_rows(shape_stats_df, values.columns)


def describe_variety(values: Frequencies) -> DataFrame:
    """Return the count, min, max, mean, sample standard deviation and exact distinct count per column."""
    stat_cols = ["n", "min_value", "max_value", "mean_value", "std_value", "n_distinct"]
    summary_df = values.statistics().select(*values.keys, *stat_cols)
    return add_missing_column_rows(summary_df, values.columns).fillna(
        0, ["n", "n_distinct"]
    )


def _sketches_sql(name: str, is_numeric: bool) -> str:
    # Adding zero normalizes -0.0 to 0.0.
    value_sql = f"({number_sql(name)} + 0D)" if is_numeric else quoted(name)
    numeric_value_sql = value_sql if is_numeric else "double(NULL)"
    return f"""struct(
        count({value_sql}) AS n, min({numeric_value_sql}) AS min_value, max({numeric_value_sql}) AS max_value,
        hll_sketch_agg(IF({value_sql} IS NULL, NULL, xxhash64({value_sql})), {_DISTINCT_LOG_BUCKETS}) AS variety,
        kll_sketch_agg_double({numeric_value_sql}, {_QUANTILE_SKETCH_SIZE}) AS ranks
    )"""


def describe_approx(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return exact count, min and max with approximate quartiles and distinct counts; only sketches are shuffled."""
    sketch_exprs = ", ".join(
        _sketches_sql(name, _is_numeric(df, name)) for name in columns
    )
    # Merge in two stages so that no single task receives the sketches from every partition of a large table.
    batches = df.withColumn(
        "_batch", floor(spark_partition_id() / _SKETCHES_PER_MERGE)
    ).groupBy("_batch")
    partial_df = batches.agg(expr(f"array({sketch_exprs}) AS sketches"))
    sketches_df = partial_df.select(
        posexplode("sketches").alias("position", "own")
    ).select("position", "own.*")
    merged_df = sketches_df.groupBy("position").agg(
        F.sum("n").alias("n"),
        F.min("min_value").alias("min_value"),
        F.max("max_value").alias("max_value"),
        expr("hll_sketch_estimate(hll_union_agg(variety)) AS n_distinct"),
        expr(f"kll_merge_agg_double(ranks, {_QUANTILE_SKETCH_SIZE}) AS ranks"),
    )
    quartile_exprs = [
        f"IF(min_value IS NULL, NULL, kll_sketch_get_quantile_double(ranks, {quartile / 4}D)) AS q{quartile}"
        for quartile in (1, 2, 3)
    ]
    summary_df = merged_df.withColumn(
        "column_name", literal_at(columns, "position")
    ).selectExpr(
        "column_name", "n", "n_distinct", "min_value", *quartile_exprs, "max_value"
    )
    return add_missing_column_rows(summary_df, columns).fillna(0, ["n", "n_distinct"])


def box_statistics(values: Frequencies, slack: float = 0.0) -> DataFrame:
    """Compute box plot statistics: quartiles, whiskers, outlier counts and the distinct count.

    A value is an outlier when it lies more than ``slack`` outside the IQR bounds.
    """
    keys = values.keys
    quartiles_df = broadcast_if_small(
        values.statistics().select(*keys, "q1", "q2", "q3")
    )
    value, n = col("value"), col("n")
    lower_bound, upper_bound = iqr_bounds(col("q1"), col("q3"))
    grouped = values.ordered.join(quartiles_df, keys).groupBy(*keys, "q1", "q2", "q3")
    return grouped.agg(
        F.sum(n).alias("n"),
        least(F.min(when(value >= lower_bound, value)), "q1").alias("whisker_low"),
        greatest(F.max(when(value <= upper_bound, value)), "q3").alias("whisker_high"),
        F.sum(when(value < lower_bound - slack, n).otherwise(0)).alias("n_low"),
        F.sum(when(value > upper_bound + slack, n).otherwise(0)).alias("n_high"),
        count("*").alias("n_distinct"),
    ).select(
        *keys,
        "n",
        "q1",
        "q2",
        "q3",
        "whisker_low",
        "whisker_high",
        "n_low",
        "n_high",
        "n_distinct",
    )


def crosstab(values: Frequencies) -> DataFrame:
    """Return the count ``n`` for every combination of a column's classes and values, including zero counts.

    ``values`` must be grouped by a single label.
    """
    (label,), counts_df = values.by, values.stored().present
    classes_df = broadcast_if_small(counts_df.select("column_name", label).distinct())
    per_value_df = counts_df.groupBy("column_name", "value").agg(
        map_from_entries(collect_list(struct(label, "n"))).alias("per_class")
    )
    n = coalesce(try_element_at("per_class", label), lit(0))
    return per_value_df.join(classes_df, "column_name").select(
        "column_name", label, col("value").alias("num_value"), n.alias("n")
    )
