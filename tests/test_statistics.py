"""Test ranks, quantiles, histograms, correlations and mutual information against reference calculations."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import lit

from tests.support import make_df, load, rows, to_pandas
from tracegrade.exams import DATA_COLUMNS, NUMERIC_COLUMNS
from tracegrade.functions.numeric import digamma_sql
from tracegrade.functions.randomness import gaussian
from tracegrade.operators import profile
from tracegrade.operators.frequencies import Frequencies
from tracegrade.operators.histograms import histogram
from tracegrade.operators.information import mutual_information
from tracegrade.operators.rank_correlation import spearman_matrix
from tracegrade.plans import profiling

SKEWED_VALUES = [1.0, 2.0, 4.0, 10.0, 11.0, 50.0]


def test_describe_shape_handles_skewed_constant_sparse_and_empty_columns(spark):
    missing_values = [None, math.nan] * 2
    df = make_df(
        spark,
        {
            "skewed": SKEWED_VALUES,
            "constant": [0.1] * 6,
            "short": [1.0, 3.0, *missing_values],
            "empty": [math.nan] * 6,
        },
    )
    stats = {
        row.column_name: row
        for row in profile.describe_shape(Frequencies.of(df, df.columns)).collect()
    }
    assert stats["skewed"][1:] == pytest.approx(
        (13, 18.590320, 1, 2.5, 7, 10.75, 50, 2.186678, 4.980278)
    )
    assert stats["constant"][1:] == (0.1, 0, 0.1, 0.1, 0.1, 0.1, 0.1, 0, 0)
    assert (stats["short"].q1, stats["short"].skew, stats["short"].excess_kurtosis) == (
        1.5,
        None,
        None,
    )
    assert set(stats["empty"][1:]) == {None}


@pytest.mark.parametrize(
    "values, counts, span",
    [
        (SKEWED_VALUES, [3, 2, 0, 0, 0, 1], (1, 50)),
        ([0.0] * 9 + [5.0], [10], (0, 5)),
        ([3.0] * 4, [4], (2.5, 3.5)),
    ],
)
def test_histogram_selects_bins_automatically(spark, values, counts, span):
    bins = to_pandas(
        histogram(Frequencies.of(make_df(spark, {"x": values}), ["x"])), "bin_no"
    )
    assert list(bins["n"]) == counts
    assert (bins["bin_left"].iloc[0], bins["bin_right"].iloc[-1]) == span


def test_approximate_profile_is_within_error_bounds(spark, larger_data_dir):
    exams = load(larger_data_dir, "exams")
    approx_profile = to_pandas(
        profiling.describe_approx(spark, larger_data_dir)
    ).set_index("column_name")
    for name in DATA_COLUMNS:
        values = np.sort(exams[name].dropna())
        stats = approx_profile.loc[name]
        assert stats["n"] == len(values)
        assert abs(stats["n_distinct"] - len(set(values))) <= max(
            2, 0.05 * len(set(values))
        )
        if name not in NUMERIC_COLUMNS:
            assert stats[["min_value", "q1", "q2", "q3", "max_value"]].isna().all()
            continue
        assert (stats["min_value"], stats["max_value"]) == (values[0], values[-1])
        for quartile, probability in {"q1": 0.25, "q2": 0.5, "q3": 0.75}.items():
            positions = np.flatnonzero(values == stats[quartile])
            assert (
                np.abs(positions - probability * len(values)).min()
                <= 0.001 * len(values) + 1
            )


@pytest.fixture
def gappy() -> pd.DataFrame:
    """Return columns with ties and missing values; ``flat`` is constant exactly where ``rare`` is non-null."""
    rng = np.random.default_rng(2)
    pdf = pd.DataFrame(
        {"a": rng.integers(0, 9, 300) / 3, "constant": 0.1, "empty": np.nan}
    )
    pdf["b"] = (pdf["a"] + rng.normal(size=300)).mask(rng.random(300) < 0.3)
    pdf["rare"] = pd.Series(rng.normal(size=300)).where(pdf.index % 10 == 0)
    pdf["flat"] = np.where(pdf["rare"].notna(), 0.7, rng.normal(size=300))
    return pdf


def assert_correlation_matrix(result_df, input_pdf, method):
    not_null = input_pdf.notna().astype(int)
    for name, expected in {
        method: input_pdf.corr(method),
        "n": not_null.T @ not_null,
    }.items():
        matrix = to_pandas(result_df).pivot(
            index="column_a", columns="column_b", values=name
        )
        np.testing.assert_allclose(
            matrix.loc[input_pdf.columns, input_pdf.columns], expected, atol=1e-10
        )


@pytest.mark.parametrize("limit", [10**6, 1000, 0])
def test_spearman_reranks_each_pair_with_and_without_broadcast(spark, gappy, limit):
    assert_correlation_matrix(
        spearman_matrix(
            make_df(spark, gappy.reset_index()), list(gappy), "index", limit
        ),
        gappy,
        "spearman",
    )


def harmonic_digamma(n: int) -> float:
    return sum(1 / k for k in range(1, n)) - np.euler_gamma


def test_digamma(spark):
    values = spark.range(1, 40).selectExpr(digamma_sql("id")).collect()
    assert [value for (value,) in values] == pytest.approx(
        [harmonic_digamma(n) for n in range(1, 40)], abs=1e-9
    )


def brute_force_mutual_information(values, labels) -> float:
    class_sizes = pd.Series(labels).map(pd.Series(labels).value_counts()).to_numpy()
    values = values[class_sizes > 1]
    labels = labels[class_sizes > 1]
    class_sizes = class_sizes[class_sizes > 1]
    terms = []
    for value, label, class_size in zip(values, labels, class_sizes):
        distances = np.abs(values - value)
        k = min(3, class_size - 1)
        n_within_radius = int(
            (distances < np.sort(distances[labels == label])[k]).sum()
        )
        terms.append(
            harmonic_digamma(k)
            - harmonic_digamma(class_size)
            - harmonic_digamma(n_within_radius)
        )
    return max(0.0, harmonic_digamma(len(values)) + np.mean(terms))


@pytest.mark.parametrize("run_points", [11, 10**6])
def test_mutual_information_matches_brute_force_regardless_of_chunk_size(
    spark, run_points
):
    rng = np.random.default_rng(3)
    labels = np.repeat([1, 2, 3, 4, 5], [300, 120, 30, 2, 1])
    continuous = np.where(
        rng.random(len(labels)) < 0.1, np.nan, labels + rng.normal(size=len(labels))
    )
    columns = {
        "smooth": continuous,
        "tied": rng.poisson(labels**2).astype(float),
        "empty": continuous * np.nan,
    }
    df = make_df(spark, columns | {"label": labels, "id": np.arange(len(labels))})
    result_df = mutual_information(
        df, list(columns), "label", "id", seed=5, run_points=run_points
    )
    actual = {name: rest for name, *rest in result_df.collect()}
    assert actual["empty"] == [0, None]
    for position, name in enumerate(["smooth", "tied"]):
        noise = to_pandas(
            df.select("id", gaussian("ties", 5, "id", lit(position)).alias("z")), "id"
        )["z"]
        not_null = ~np.isnan(columns[name])
        expected = brute_force_mutual_information(
            (columns[name] + 1e-8 * noise.to_numpy())[not_null], labels[not_null]
        )
        assert expected > 0.05
        assert actual[name][1] == pytest.approx(expected, abs=1e-8)


def test_mutual_information_ranking_is_sorted_and_deterministic(spark, hostile_dir):
    first, second = (
        rows(profiling.mutual_information(spark, hostile_dir), "place")
        for _ in range(2)
    )
    assert first == second
    assert [row[2] for row in first] == sorted((row[2] for row in first), reverse=True)
    assert [row[3] for row in first] == list(range(1, 18))
