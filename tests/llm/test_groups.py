"""Tests for batched processing of many small groups."""

import random
from itertools import pairwise

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpora import make_documents_df, random_text
from tests.support import count_shuffle_records
from tracegrade.llm import joins, substring_dedup
from tracegrade.llm.groups import rebatch_by_group
from tracegrade.llm.intervals import find_overlaps
from tracegrade.runtime.bounds import create_local_df


@given(
    st.lists(st.integers(-3, 5), max_size=30), st.lists(st.integers(0, 30), max_size=8)
)
def test_rebatch_splits_only_at_group_boundaries(keys, split_points):
    input_batch = pa.record_batch({"key": pa.array(sorted(keys), pa.int64())})
    batches = [
        input_batch[start:stop]
        for start, stop in pairwise([0, *sorted(split_points), 30])
    ]
    rebatched = [batch["key"].to_pylist() for batch in rebatch_by_group(batches, "key")]
    assert all(rebatched) and sum(rebatched, []) == sorted(keys)
    assert all(previous[-1] < current[0] for previous, current in pairwise(rebatched))


def test_find_overlaps_shuffles_each_interval_once(spark):
    intervals_df = spark.range(0, 600, 1, 3).selectExpr(
        "id % 7 AS owner", "int(id) AS start", "int(id + 20) AS stop"
    )
    assert (
        count_shuffle_records(spark, find_overlaps(intervals_df, ["owner"], 2).collect)
        == 600
    )


def test_find_overlaps_aggregates_min_and_max_per_merged_interval(spark):
    rng = random.Random(0)
    rows = [
        (n % 2, n % 3, start := rng.randrange(200), start + rng.randint(1, 9), n)
        for n in range(150)
    ]
    intervals_df = create_local_df(
        spark, rows, "owner long, kind long, start int, stop int, mark int"
    )
    spans = find_overlaps(
        intervals_df,
        ["owner", "kind"],
        1,
        least=(np.minimum, "mark"),
        most=(np.maximum, "mark"),
    ).collect()
    marks_per_span = [
        [
            row[4]
            for row in rows
            if row[:2] == span[:2] and span.start <= row[2] < span.stop
        ]
        for span in spans
    ]
    assert sorted(sum(marks_per_span, [])) == list(range(150))
    assert [(span.least, span.most) for span in spans] == [
        (min(marks), max(marks)) for marks in marks_per_span
    ]


def test_shared_windows_get_first_occurrence_for_salted_and_unsalted_hashes(
    spark, monkeypatch
):
    texts = [
        (
            n - 5,
            f"{random_text(n, n)} {random_text(70, 99)} {random_text(60, n + 30)} {random_text(70, 60 + n // 2)}",
        )
        for n in range(20)
    ]
    config = substring_dedup.PassageConfig()
    columns = dict(zip(["doc_id", "text"], map(list, zip(*texts))))
    windows_by_signature = {}
    for batch in substring_dedup._compute_compact_windows(
        [pa.record_batch(columns)], config
    ):
        for signature, *window in zip(*batch.to_pydict().values()):
            windows_by_signature.setdefault(signature, []).append(window)
    expected = [
        (
            signature,
            *window,
            min(occurrences)[0],
            min(occurrences)[1],
            min(occurrences)[3],
        )
        for signature, occurrences in windows_by_signature.items()
        for window in occurrences
        if min(occurrences)[0] < max(occurrences)[0]
    ]
    monkeypatch.setattr(substring_dedup, "_PROBE_EVERY", 1)
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 3)
    windows_df = substring_dedup._find_shared_windows(
        make_documents_df(spark, texts).select("doc_id", "text"), config
    )
    assert sorted(windows_df.collect()) == sorted(expected)
