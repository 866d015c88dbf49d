"""Spearman correlation over pairwise-complete rows, using average ranks for ties."""

from __future__ import annotations

import itertools
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, lit, posexplode, when

from tracegrade.functions.columns import number_sql, as_double_array, literal_at
from tracegrade.operators.correlation import as_matrix, coefficient
from tracegrade.operators.frequencies import Frequencies
from tracegrade.operators.ordering import with_running_totals
from tracegrade.operators.profile import add_missing_column_rows
from tracegrade.operators.salting import join_salted
from tracegrade.runtime.arrays import to_matrix
from tracegrade.runtime.bounds import broadcast_checked, broadcast_if_small

# Maximum number of ranks to broadcast, summed over all column pairs.
MAX_BROADCAST_RANKS = 8_000_000

RankTables = dict[str, tuple[np.ndarray, np.ndarray]]


def _centred_rank(n: str) -> Column:
    """Return the average rank of a group of ``n`` tied rows minus the mean of all ranks."""
    return expr(f"{n}_before + ({n} - {n}_total) / 2")


def spearman_with_label(values: Frequencies) -> DataFrame:
    """Return each column's correlation with the label as ``(column_name, n, spearman)``.

    ``values`` must be stored frequencies grouped by a single ordinal label.
    """
    (label,) = values.by
    counts_df = values.present.dropna(subset=[label])
    class_counts_df = counts_df.groupBy("column_name", label).agg(F.sum("n").alias("n"))
    class_totals_df = with_running_totals(
        class_counts_df, ["column_name"], [label], ["n"]
    )
    class_ranks_df = broadcast_if_small(
        class_totals_df.select("column_name", label, _centred_rank("n").alias("rank"))
    )
    per_value_df = (
        counts_df.join(class_ranks_df, ["column_name", label])
        .groupBy("column_name", "value")
        .agg(
            F.sum("n").alias("n"),
            expr("sum(n * rank) AS label_ranks"),
            expr("sum(n * rank * rank) AS label_squares"),
        )
    )
    ranked_df = with_running_totals(
        per_value_df, ["column_name"], ["value"], ["n"]
    ).withColumn("rank", _centred_rank("n"))
    sums_df = ranked_df.groupBy("column_name").agg(
        F.sum("n").alias("n"),
        expr("sum(rank * label_ranks) AS product"),
        expr("sum(n * rank * rank) AS square_a"),
        F.sum("label_squares").alias("square_b"),
    )
    correlations_df = sums_df.select(
        "column_name", "n", coefficient().alias("spearman")
    )
    return add_missing_column_rows(correlations_df, values.columns).fillna(0, ["n"])


def spearman_matrix(
    df: DataFrame,
    columns: Sequence[str],
    key: str,
    max_broadcast: int = MAX_BROADCAST_RANKS,
) -> DataFrame:
    """Return ``(column_a, column_b, n, spearman)`` for every ordered column pair. ``key`` must be unique.

    A value has one rank per paired column, because rows where that column is missing are excluded. Ranks are
    broadcast for low-cardinality columns and joined to the rows for the rest. A second scan sums their products.
    """
    width = len(columns)
    # Count every row under the sentinel index ``width``, and again under the index of each column it is missing.
    null_indices_sql = ", ".join(
        f"IF({number_sql(name)} IS NULL, {i}, NULL)" for i, name in enumerate(columns)
    )
    exploded_df = df.withColumn(
        "_gap", expr(f"explode(array_compact(array({width}, {null_indices_sql})))")
    )
    values = Frequencies.of(exploded_df, columns, ["_gap"]).stored()
    sizes = sorted(
        values.counts.groupBy("column_name").count().collect(),
        key=lambda row: row["count"],
    )
    cumulative_sizes = itertools.accumulate(size * width for _, size in sizes)
    high_card_cols = sorted(
        name
        for (name, _), total in zip(sizes, cumulative_sizes)
        if total > max_broadcast
    )
    low_card_values = values.only(
        [name for name in columns if name not in high_card_cols]
    )

    rank_tables = broadcast_checked(
        df.sparkSession, _build_rank_tables(low_card_values, width), "the rank tables"
    )
    vectors_df = df.select(key, as_double_array(columns).alias("values"))
    if high_card_cols:
        vectors_df = vectors_df.join(
            _ranks_per_row(df, values.only(high_card_cols), key, width), key
        )
    partial_df = vectors_df.drop(key).mapInArrow(
        lambda batches: _sum_rank_products(
            batches, columns, high_card_cols, rank_tables.value
        ),
        "pair long, n long, product double, square_a double, square_b double",
    )
    sums_df = partial_df.groupBy("pair").agg(
        *[F.sum(name).alias(name) for name in partial_df.columns[1:]]
    )
    return as_matrix(sums_df, columns, "spearman")


def _build_rank_tables(values: Frequencies, width: int) -> RankTables:
    """Map each column to its sorted distinct values and their centred ranks for each paired column.

    Each rank table ends with a row of zeros for missing values.
    """
    counts_pdf = values.present.toArrow().to_pandas()
    rank_tables = {}
    for name in values.columns:
        column_pdf = counts_pdf[counts_pdf["column_name"] == name]
        unique_values, value_indices = np.unique(
            column_pdf["value"], return_inverse=True
        )
        counts = np.zeros((len(unique_values), width + 1))
        counts[value_indices, column_pdf["_gap"]] = column_pdf["n"]
        pair_counts = counts[:, [width]] - counts[:, :width]
        ranks = pair_counts.cumsum(axis=0) - (pair_counts + pair_counts.sum(axis=0)) / 2
        rank_tables[name] = unique_values, np.vstack([ranks, np.zeros(width)])
    return rank_tables


def _ranks_per_row(
    df: DataFrame, values: Frequencies, key: str, width: int
) -> DataFrame:
    """Return ``(key, ranks)``: each row's centred ranks per column pair, flattened in column name order."""
    pair_count_cols = [f"shared_{i}" for i in range(width)]
    pair_count_exprs = [
        expr(
            f"sum(IF(value IS NULL, 0, CASE _gap WHEN {width} THEN n WHEN {i} THEN -n ELSE 0 END)) AS {name}"
        )
        for i, name in enumerate(pair_count_cols)
    ]
    per_value_df = values.counts.groupBy("column_name", "value").agg(
        F.max("n").alias("n"), *pair_count_exprs
    )
    ranks = when(col("value").isNull(), lit([0.0] * width)).otherwise(
        array(*map(_centred_rank, pair_count_cols))
    )
    totals_df = with_running_totals(
        per_value_df, ["column_name"], ["value"], pair_count_cols
    )
    lookup_df = totals_df.select("column_name", "value", "n", ranks.alias("ranks"))
    cells_df = df.select(
        key, posexplode(as_double_array(values.columns)).alias("position", "value")
    )
    named_cells_df = cells_df.withColumn(
        "column_name", literal_at(values.columns, "position")
    )
    joined_df = join_salted(
        named_cells_df, lookup_df, ["column_name", "value"], "n", key
    )
    return joined_df.groupBy(key).agg(
        expr(
            "flatten(sort_array(collect_list(struct(position, ranks))).ranks) AS ranks"
        )
    )


def _sum_rank_products(
    batches: Iterator[pa.RecordBatch],
    columns: Sequence[str],
    high_card_cols: Sequence[str],
    rank_tables: RankTables,
) -> Iterator[pa.RecordBatch]:
    width = len(columns)
    n, sum_products, sum_squares = np.zeros((3, width, width))
    for batch in batches:
        cells = to_matrix(batch["values"], width).T
        ranks = np.empty((width, batch.num_rows, width))
        for i, name in enumerate(columns):
            if name in rank_tables:
                # NaN sorts last, so missing values map to the trailing row of zeros.
                unique_values, rank_table = rank_tables[name]
                ranks[i] = rank_table[np.searchsorted(unique_values, cells[i])]
            else:
                ranks[i] = np.hsplit(
                    to_matrix(batch["ranks"], len(high_card_cols) * width),
                    len(high_card_cols),
                )[high_card_cols.index(name)]
        valid_mask = (~np.isnan(cells)).astype(float)
        n += valid_mask @ valid_mask.T
        sum_products += np.einsum("arb,bra->ab", ranks, ranks)
        sum_squares += np.einsum("arb,arb,br->ab", ranks, ranks, valid_mask)
    a, b = np.triu_indices(width)
    sums = {
        "product": sum_products[a, b],
        "square_a": sum_squares[a, b],
        "square_b": sum_squares[b, a],
    }
    yield pa.record_batch(
        {"pair": np.arange(len(a)), "n": n[a, b].astype(np.int64), **sums}
    )
