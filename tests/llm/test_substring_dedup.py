import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpora import (
    make_documents_df,
    replace_random_words,
    random_text,
    shingles,
    split_words,
    random_words,
)
from tracegrade.llm import queries, substring_dedup
from tracegrade.llm.anchors import select_anchors
from tracegrade.llm.compact_windows import build_compact_windows, find_similar_runs
from tracegrade.llm.run_search import RunSearch, ShingledTexts
from tracegrade.llm.substring_dedup import remove_repeats, find_repeats
from tracegrade.llm.words import TokenizedTexts, mix64, lengths_to_offsets
from tracegrade.runtime.storage import get_file_system, new_scratch_path
from tracegrade.sources.tables import read_table


def find_exact_repeat_positions(texts: dict) -> dict[int, set[int]]:
    """Return each document's word positions covered by a 50-gram that also occurs in an earlier document."""
    seen, repeated = set(), {}
    for doc_id in sorted(texts):
        tokens = split_words(texts[doc_id])
        ngrams = [
            tuple(tokens[start : start + 50]) for start in range(len(tokens) - 49)
        ]
        repeated[doc_id] = {
            start + i
            for start, ngram in enumerate(ngrams)
            if ngram in seen
            for i in range(50)
        }
        seen.update(ngrams)
    return repeated


def word_positions(text: str, spans) -> set[int]:
    data = text.encode()
    return {
        pos
        for start, end in spans
        for pos in range(len(data[:start].split()), len(data[:end].split()))
    }


@given(
    st.lists(st.lists(st.integers(1, 30), max_size=60), max_size=4), st.integers(1, 12)
)
def test_compact_windows_cover_each_run_once_with_its_min_hash(texts, span):
    hashes = mix64(np.array([token for text in texts for token in text], np.uint64))
    offsets = lengths_to_offsets([len(text) for text in texts])
    windows = zip(*build_compact_windows(hashes, offsets, span), strict=True)
    actual = sorted(
        (start, hashes[node])
        for node, first, last in windows
        for start in range(first, last + 1)
    )
    starts = [
        start
        for low, high in zip(offsets, offsets[1:], strict=False)
        for start in range(low, high - span + 1)
    ]
    assert actual == [(start, hashes[start : start + span].min()) for start in starts]


def test_removes_repeats_and_preserves_other_content(spark):
    passage = random_text(50, 1)
    original = random_words(200, 2)
    short = random_text(49, 3)
    long = random_text(120_000, 4)
    reworded = " ".join(
        "changed" if position % 49 == 40 else word
        for position, word in enumerate(original)
    )
    texts = {
        1: f"{random_text(30, 11)} {passage} {random_text(30, 12)} {short}",
        2: f"über\n{passage.replace('b', 'B')}\nalles",
        3: " ".join(original),
        4: f"before {reworded} after",
        5: f"{random_text(20, 13)} {short} {random_text(20, 14)}",
        6: long,
        7: f"{long} tail",
        8: f"{random_text(60, 15)} {random_text(60, 15)}",
        9: "same " * 400,
        10: "same " * 300,
        11: None,
        12: "",
        13: f"one {passage} two {passage} three",
    }
    docs = make_documents_df(spark, [*texts.items(), (1, texts[1]), (None, passage)])
    deduplicated_df = remove_repeats(docs, find_repeats(docs))
    changes = {
        2: "über\n\nalles",
        4: "before  after",
        7: " tail",
        10: " ",
        13: "one  two  three",
        None: passage,
    }
    rows = deduplicated_df.collect()
    assert deduplicated_df.dtypes == docs.dtypes and len(rows) == len(texts) + 1
    assert {row.doc_id: row.text for row in rows} == texts | changes
    assert {row[2:] for row in rows} == {tuple("abcdefgh")}


def test_finds_all_exact_repeats_without_false_positives(spark, without_broadcast):
    passage = random_words(55, 1)
    frequent = random_text(70, 2)
    # The first documents contain only fragments of the passage, so they are the earliest match for each min-hash.
    texts = [
        f"{random_text(60, n + 10)} {' '.join(passage[n : n + 30])} {random_text(60, n + 109)}"
        for n in range(30)
    ]
    texts += [
        f"{random_text(9, seed)} {' '.join(passage)} {random_text(9, seed + 50)}"
        for seed in range(200, 204)
    ]
    texts += [
        f"{random_text(seed % 40, seed)} {frequent} {random_text(25, seed + 500)}"
        for seed in range(300, 500)
    ]
    texts = dict(enumerate(texts))
    repeats = find_repeats(make_documents_df(spark, texts.items())).collect()
    for doc_id, expected in find_exact_repeat_positions(texts).items():
        spans = [(row.start, row.end) for row in repeats if row.doc_id == doc_id]
        assert word_positions(texts[doc_id], spans) == expected
    for row in repeats:
        span_shingles = shingles(
            texts[row.doc_id].encode()[row.start : row.end].decode(), 5
        )
        assert row.source_id < row.doc_id and row.similarity >= 0.8
        assert len(span_shingles & shingles(texts[row.source_id], 5)) >= 0.8 * len(
            span_shingles
        )


@given(
    *[st.lists(st.integers(1, 12), min_size=1, max_size=30)] * 2,
    st.integers(1, 8),
    st.integers(0, 9),
)
def test_every_similar_run_has_an_anchor_in_its_source(target, source, span, start):
    target = np.array(target)
    source = np.array(source)
    anchors = select_anchors(
        target,
        (np.isin(target, source) | (target % 2 == 0)) * target**2,
        start,
        start,
        span,
        0.8,
    )
    for first, last, _ in find_similar_runs(target, source, span, 0.8):
        assert (
            np.isin(target[anchors], source).any()
            or not first <= start <= last - span + 1
        )


def test_finds_near_repeats_despite_earlier_fragments_and_variants(spark):
    texts, expected = [], {}
    for seed in range(6):
        # The passages and their near-duplicates are synthetic test data.
        passage = random_words(140, seed)
        if seed % 2:
            for n in range(30):
                texts.append(
                    " ".join(
                        f"old{n}" if pos % 15 == n % 15 else word
                        for pos, word in enumerate(passage)
                    )
                )
        else:
            for n in range(0, 112, 2):
                filler_seed = 1_000 * (seed + 1) + n
                texts.append(
                    f"{random_text(60, filler_seed)} {' '.join(passage[n : n + 30])} {random_text(60, filler_seed + 1)}"
                )
        near_duplicate = " ".join(
            "changed" if pos % 49 == 45 else word for pos, word in enumerate(passage)
        )
        texts += [" ".join(passage), near_duplicate]
    shingle_sets = [shingles(text, 5) for text in texts]
    for doc_id, current in enumerate(shingle_sets):
        if any(
            len(current & earlier) >= 0.8 * len(current | earlier)
            for earlier in shingle_sets[:doc_id]
        ):
            expected[doc_id] = set(range(140))
    repeats = find_repeats(make_documents_df(spark, enumerate(texts))).collect()
    actual = {row.doc_id: set() for row in repeats}
    for row in repeats:
        actual[row.doc_id] |= word_positions(texts[row.doc_id], [(row.start, row.end)])
    assert len(expected) == 6 and actual == expected


TOKEN_LISTS = st.lists(
    st.lists(st.integers(1, 14), min_size=1, max_size=40), min_size=1, max_size=3
)


@given(TOKEN_LISTS, TOKEN_LISTS, st.integers(1, 8), st.sampled_from([0.5, 0.8, 1]))
def test_batched_run_search_matches_per_pair_search(targets, sources, span, threshold):
    targets, sources = (
        TokenizedTexts.of(pa.array([" ".join(map(str, text)) for text in side]))
        for side in (targets, sources)
    )
    expected = [
        (
            source_idx,
            targets.offsets[target_idx] + first,
            targets.offsets[target_idx] + last,
            similarity,
        )
        for source_idx, source in enumerate(sources.shingles_by_text(1))
        for target_idx, target in enumerate(targets.shingles_by_text(1))
        for first, last, similarity in find_similar_runs(
            target, source, span, threshold
        )
    ]
    search = RunSearch(
        ShingledTexts.of(targets, 1), ShingledTexts.of(sources, 1), span, threshold
    )
    pairs = np.indices([len(sources.offsets) - 1, len(targets.offsets) - 1]).reshape(
        2, -1
    )
    runs = [
        run
        for batch in search.runs(search.twins(slice(None)), *pairs)
        for run in batch.tolist()
    ]
    assert sorted(
        (sources.rows[pos], first, last, similarity)
        for first, last, pos, similarity in runs
    ) == sorted(expected)


@given(TOKEN_LISTS, TOKEN_LISTS, st.integers(1, 8), st.sampled_from([0.5, 0.8, 1]))
def test_paired_runs_match_per_pair_search(targets, sources, span, threshold):
    sides = targets[: len(sources)], sources[: len(targets)]
    targets, sources = (
        TokenizedTexts.of(pa.array([" ".join(map(str, text)) for text in side]))
        for side in sides
    )
    expected = [
        (offset + first, offset + last, similarity)
        for offset, target, source in zip(
            targets.offsets, targets.shingles_by_text(1), sources.shingles_by_text(1)
        )
        for first, last, similarity in find_similar_runs(
            target, source, span, threshold
        )
    ]
    runs = RunSearch(
        ShingledTexts.of(targets, 1), ShingledTexts.of(sources, 1), span, threshold
    ).paired_runs()
    assert sorted(runs[["first", "last", "similarity"]].tolist()) == sorted(expected)


def test_near_duplicate_cluster_is_compared_without_materializing_all_pairs(
    spark, monkeypatch
):
    # The passage and its near-duplicates are synthetic test data.
    original = random_words(150, 1)
    pair_counts = []
    verify = substring_dedup._verified
    docs = make_documents_df(
        spark, [(n, " ".join(replace_random_words(original, 4, n))) for n in range(100)]
    )

    def verify_spy(candidates, *args):
        pair_counts.append(candidates.count())
        return verify(candidates, *args)

    expected = sorted(remove_repeats(docs, find_repeats(docs)).collect())
    monkeypatch.setattr(substring_dedup, "_verified", verify_spy)
    monkeypatch.setattr(substring_dedup, "TILE_ASKING_BYTES", 20_000, raising=False)
    monkeypatch.setattr(substring_dedup, "TILE_HOLDING_BYTES", 20_000, raising=False)
    assert sorted(remove_repeats(docs, find_repeats(docs)).collect()) == expected
    assert sum(pair_counts) < 10 * len(expected)


def test_excerpt_of_near_repeat_is_detected_as_exact_repeat(spark, monkeypatch):
    # Stub out the final step so the exact-match pass must find these on its own.
    monkeypatch.setattr(
        substring_dedup,
        "_with_other_holders",
        lambda windows, matches, *_: matches,
        raising=False,
    )
    texts = []
    for seed in range(10):
        # The passages and their near-duplicates are synthetic test data.
        original = random_words(200, seed)
        altered = [
            "changed" if pos in (90, 110) else word for pos, word in enumerate(original)
        ]
        with_excerpt = [
            *random_words(20, seed + 100),
            *altered[73:128],
            *random_words(20, seed + 200),
        ]
        texts += map(" ".join, (original, altered, with_excerpt))
    texts = dict(enumerate(texts))
    repeats = find_repeats(make_documents_df(spark, texts.items())).collect()
    expected = find_exact_repeat_positions(texts)
    for doc_id in range(2, 30, 3):
        doc_repeats = [row for row in repeats if row.doc_id == doc_id]
        assert (
            word_positions(texts[doc_id], [(row.start, row.end) for row in doc_repeats])
            == expected[doc_id]
        )
        assert {(row.source_id, row.similarity) for row in doc_repeats} == {
            (doc_id - 1, 1.0)
        }


def test_only_result_tables_remain_on_disk_before_final_step(spark, monkeypatch):
    fs, scratch_dir = get_file_system(
        spark, new_scratch_path(spark, "any").rpartition("/")[0]
    )
    tables_on_disk = []
    final_step = substring_dedup._with_other_holders

    def list_tables():
        return {
            entry.getPath().getName()
            for entry in fs.listStatus(scratch_dir)
            if entry.isDirectory()
        }

    def final_step_spy(*args):
        tables_on_disk.extend(
            name.partition("-")[2] for name in list_tables() - initial_tables
        )
        return final_step(*args)

    monkeypatch.setattr(substring_dedup, "_with_other_holders", final_step_spy)
    initial_tables = list_tables()
    repeats = find_repeats(
        make_documents_df(spark, [(1, random_text(90, 1)), (2, random_text(90, 1))])
    )
    assert sorted(tables_on_disk) == [
        "near-repeats",
        "shared-windows",
        "verbatim-repeats",
    ]
    assert {(row.doc_id, row.source_id) for row in repeats.collect()} == {(2, 1)}


def test_empty_table_has_no_repeats(spark):
    docs = make_documents_df(spark, [])
    assert remove_repeats(docs, find_repeats(docs)).collect() == []


def test_query_removes_all_exact_repeats_and_only_previously_seen_passages(
    spark, larger_data_dir
):
    texts = dict(
        read_table(spark, larger_data_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    expected = find_exact_repeat_positions(texts)
    seen = set()
    rows = sorted(queries.repeated_passages(spark, larger_data_dir).collect())
    assert [row.doc_id for row in rows] == sorted(texts)
    for row in rows:
        text = texts[row.doc_id]
        assert word_positions(text, row.removed_spans) >= expected[row.doc_id]
        assert len(row.text.encode()) + row.removed_bytes == len(text.encode())
        for start, end in row.removed_spans:
            removed = text.encode()[start:end].decode()
            assert len(split_words(removed)) >= 50 and len(
                shingles(removed, 5) & seen
            ) >= 0.8 * len(shingles(removed, 5))
        seen |= shingles(text, 5)
