"""Tests for holdout splits, cross-validation folds, shuffling and class rebalancing."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import GroupedData
from hypothesis import given
from hypothesis import strategies as st

from tests.support import make_blobs, make_df, load, rows, to_pandas
from tracegrade.exams import FEATURES
from tracegrade.operators import neighbours, resampling, splitting
from tracegrade.operators.neighbours import with_neighbours
from tracegrade.plans import sampling


def test_holdout_sizes_use_largest_remainder_and_break_ties_by_lowest_label():
    assert splitting.holdout_sizes({1: 7, 2: 7, 3: 7, 4: 1}) == {1: 2, 2: 2, 3: 1, 4: 0}
    assert splitting.holdout_sizes({"a": 15}) == {"a": 3}
    assert splitting.holdout_sizes({}) == {}


def test_holdout_has_exact_class_sizes_and_ignores_row_order(spark, larger_data_dir):
    split = to_pandas(sampling.stratified_split(spark, larger_data_dir), "row_id")
    labels = load(larger_data_dir, "exams")["nsp"].dropna()
    test_counts = split.groupby("nsp")["is_test"].sum()
    assert len(split) == len(labels) and test_counts.sum() == math.ceil(len(labels) / 5)
    assert test_counts.to_dict() == splitting.holdout_sizes(
        labels.value_counts().to_dict()
    )
    assert (split["class_test_rows"] == split["nsp"].map(test_counts)).all()
    assert abs(split["row_id"].corr(split["is_test"])) < 4 / math.sqrt(len(split))


SPLITTERS = {
    "holdout": lambda df, seed: splitting.stratified_split(df, "label", "row_id", seed),
    "folds": lambda df, seed: splitting.stratified_folds(df, "label", "row_id", seed),
    "groups": lambda df, seed: splitting.grouped_folds(df, "x0", "row_id", seed=seed),
    "shuffle": lambda df, seed: splitting.shuffle_rows(df, "row_id", seed),
    "bootstrap": lambda df, seed: resampling.bootstrap_balance(
        df, "label", "row_id", seed
    ),
    "synthetic": lambda df, seed: resampling.generate_smote_samples(
        df, ["x0", "x1"], "label", "row_id", seed
    ),
}


@pytest.mark.parametrize("name", SPLITTERS)
def test_empty_input_returns_no_rows(spark, name):
    assert (
        SPLITTERS[name](make_df(spark, make_blobs()).where("label > 9"), 1).count() == 0
    )


def reference_greedy_allocation(fold_sizes, group_sizes):
    fold_sizes = list(fold_sizes)
    for group_size in group_sizes:
        fold_sizes[fold_sizes.index(min(fold_sizes))] += group_size
    return fold_sizes


@given(
    st.lists(st.integers(0, 60), min_size=1, max_size=6),
    st.integers(1, 12),
    st.integers(1, 40),
)
def test_bulk_allocation_of_equal_sized_groups_matches_greedy_reference(
    fold_sizes, group_size, n_groups
):
    allocation = splitting.allocate_groups_to_folds(fold_sizes, group_size, n_groups)
    assert [
        size + group_size * n for size, n in zip(fold_sizes, allocation)
    ] == reference_greedy_allocation(fold_sizes, [group_size] * n_groups)


def test_shuffle_is_a_permutation_uncorrelated_with_input_order(spark, data_dir):
    shuffled = to_pandas(sampling.shuffle_rows(spark, data_dir), "new_index")
    assert list(shuffled["new_index"]) == list(range(len(load(data_dir, "exams"))))
    assert abs(shuffled["row_id"].rank().corr(shuffled["new_index"])) < 5 / math.sqrt(
        len(shuffled)
    )


def test_bootstrap_samples_input_rows_uniformly_with_replacement(
    spark, larger_data_dir
):
    exams = load(larger_data_dir, "exams").query("nsp in (1, 2, 3)").set_index("row_id")
    samples = to_pandas(sampling.bootstrap_balance(spark, larger_data_dir))
    sizes = exams["nsp"].value_counts()
    np.testing.assert_array_equal(
        samples[[*FEATURES, "nsp"]], exams.loc[samples["row_id"], [*FEATURES, "nsp"]]
    )
    for label, size in sizes.items():
        class_samples = samples[samples["nsp"] == label]
        assert sorted(class_samples["draw_no"]) == list(range(1, sizes.max() + 1))
        assert abs(
            class_samples["row_id"].nunique() / size
            - (1 - math.exp(-sizes.max() / size))
        ) < 2 / math.sqrt(size)


def test_bootstrap_oversamples_singleton_class_to_match_large_majority(spark):
    df = spark.range(250_001).selectExpr("id", "IF(id = 0, 'lone', 'common') AS label")
    minority_df = resampling.bootstrap_balance(df, "label", "id", 1).where(
        "label = 'lone'"
    )
    assert rows(
        minority_df.selectExpr("count(*)", "count(DISTINCT draw_no)", "max(id)")
    ) == [(250_000, 250_000, 0)]


def test_smote_interpolates_between_nearest_neighbours(spark, larger_data_dir):
    exams = load(larger_data_dir, "exams").query(
        "nsp in (1, 2, 3) and t_end - t_begin > 600"
    )
    exams = exams.dropna(subset=FEATURES).set_index("row_id")
    scaled = (exams[FEATURES] - exams[FEATURES].mean()) / exams[FEATURES].std(ddof=0)
    synthetic = to_pandas(sampling.smote_oversample(spark, larger_data_dir))
    sizes = exams["nsp"].value_counts()
    assert set(synthetic["nsp"]) == {2, 3} and abs(synthetic["gap"].mean() - 0.5) < 0.02
    for label, samples in synthetic.groupby("nsp"):
        members = scaled[exams["nsp"] == label]
        base = members.loc[samples["base_id"]].to_numpy()
        neighbour = members.loc[samples["neighbour_id"]].to_numpy()
        assert sorted(samples["synthetic_no"]) == list(
            range(1, sizes.max() - sizes[label] + 1)
        )
        assert (samples["base_id"] != samples["neighbour_id"]).all()
        np.testing.assert_allclose(
            samples[FEATURES],
            base + samples[["gap"]].to_numpy() * (neighbour - base),
            atol=1e-9,
        )
        points = members.to_numpy()
        knn_radius = pd.Series(
            [np.sort(np.linalg.norm(points - point, axis=1))[5] for point in points],
            members.index,
        )
        assert (
            np.linalg.norm(base - neighbour, axis=1)
            <= knn_radius[samples["base_id"]] + 1e-9
        ).mean() > 0.95


def test_knn_cost_per_point_grows_sublinearly_and_recall_stays_high(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "TOP_PIVOTS", 40)
    monkeypatch.setattr(neighbours, "FAN_OUT", 10)
    search, pair_counts = neighbours._search_cells, []

    def search_spy(df, is_member, is_query, *args):
        cell_sizes = to_pandas(df.where(is_member).selectExpr("cells[0] AS cell"))[
            "cell"
        ].value_counts()
        pair_counts.append(
            to_pandas(df.where(is_query).selectExpr("explode(cells) AS cell"))["cell"]
            .map(cell_sizes)
            .sum()
        )
        return search(df, is_member, is_query, *args)

    def count_comparisons_per_point(size: int) -> float:
        pair_counts.clear()
        vectors = np.random.default_rng(size).random((size, 3))
        points = make_df(
            spark,
            {
                "id": np.arange(size),
                "label": np.ones(size, int),
                "vector": vectors.tolist(),
            },
        )
        hits = []
        for point in (
            with_neighbours(points, 5, seed=1, cell_points=50)
            .where("id < 300")
            .collect()
        ):
            distances = np.linalg.norm(vectors - vectors[point.id], axis=1)
            hits += [
                distances[neighbour.id] <= np.sort(distances)[5]
                for neighbour in point.neighbours
            ]
        assert len(hits) == 1_500 and np.mean(hits) > 0.95
        return neighbours.TOP_PIVOTS + sum(pair_counts) / size

    assert count_comparisons_per_point(20_000) < 1.7 * count_comparisons_per_point(
        2_000
    )


def test_candidates_per_point_stay_bounded_when_class_reaches_top_pivot_limit(
    spark, monkeypatch
):
    monkeypatch.setattr(neighbours, "TOP_PIVOTS", 20)
    apply_in_arrow = GroupedData.applyInArrow
    candidate_counts = []

    def apply_in_arrow_spy(*args):
        candidate_counts.append((result_df := apply_in_arrow(*args)).count())
        return result_df

    monkeypatch.setattr(GroupedData, "applyInArrow", apply_in_arrow_spy)
    vectors = np.random.default_rng(2).normal(size=(8_000, 12))
    points = make_df(
        spark,
        {
            "id": np.arange(8_000),
            "label": np.ones(8_000, int),
            "vector": vectors.tolist(),
        },
    )
    hits = []
    for point in with_neighbours(points, 5, seed=1).where("id < 200").collect():
        distances = np.linalg.norm(vectors - vectors[point.id], axis=1)
        hits += [
            distances[neighbour.id] <= np.sort(distances)[5]
            for neighbour in point.neighbours
        ]
    assert len(hits) == 1_000 and np.mean(hits) > 0.95
    assert sum(candidate_counts) < 25 * len(vectors)


@pytest.mark.parametrize("scale", [1e-25, 1, 1e25])
def test_knn_pruning_keeps_all_neighbours_within_distance_bound(scale):
    queries, points = (
        np.random.default_rng(seed).normal(500, size=(300, 17)) * scale
        for seed in (1, 2)
    )
    distances = ((queries[:, None] - points) ** 2).sum(axis=2)
    sorted_distances = np.sort(distances, axis=1)
    bounds = np.where(
        np.arange(300) % 7,
        sorted_distances[np.arange(300), np.arange(300) % 12],
        np.inf,
    )
    query_idx, match_idx, _ = neighbours._knn_matches_within_bounds(
        queries, points, 6, bounds
    )
    expected = np.argwhere(
        distances <= np.minimum(bounds, sorted_distances[:, 5])[:, None]
    )
    assert sorted(zip(query_idx, match_idx)) == list(map(tuple, expected))


def test_smote_uses_singleton_class_row_as_its_own_neighbour(spark):
    df = make_df(
        spark,
        {"id": [1, 2, 3, 4], "x": [0.0, 1.0, 2.0, 9.0], "label": ["a", "a", "a", "b"]},
    )
    synthetic = resampling.generate_smote_samples(df, ["x"], "label", "id", 1)
    assert rows(synthetic.drop("gap"), "synthetic_no") == [
        ("b", 1, 4, 4, 9.0),
        ("b", 2, 4, 4, 9.0),
    ]
