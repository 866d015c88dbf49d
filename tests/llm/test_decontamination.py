import pytest

from tests.llm.corpora import make_documents_df, random_text
from tracegrade.llm import decontamination, joins, queries
from tracegrade.llm.decontamination import (
    TemplateConfig,
    drop_contaminated,
    find_contamination,
    find_unsearchable_items,
)
from tracegrade.runtime.bounds import create_local_df
from tracegrade.sources.tables import read_table

# All questions and names here are synthetic test data.
QUESTION_TEMPLATE = "{} walks {} {} to the market and meets {} there. If {} walks back with {}, how far is the trip of {} {} in all?"
ITEM = QUESTION_TEMPLATE.format("Alice", 3, "miles", "Bob", "Alice", "Bob", 3, "miles")
SHORT_ITEM = "which of these planets has the longest year"
ITEMS_SCHEMA = "item_id long, text string, key string"


@pytest.fixture
def benchmark(spark):
    items = [
        (1, ITEM),
        (1, ITEM),
        (2, SHORT_ITEM),
        (3, None),
        (4, ""),
        (5, "too short"),
        (None, random_text(20, 1)),
    ]
    return create_local_df(
        spark,
        [(*item, "x") for item in [*items, (6, "1 2 3 4 5 6 7 8 9 10 11 12 13")]],
        ITEMS_SCHEMA,
    )


def assert_expected_matches(spark, benchmark):
    numeric_variant = QUESTION_TEMPLATE.format(
        "Mary Ann", "1,250.5", "km", "José", "Mary Ann", "José", "1,250.5", "km"
    )
    spelled_out_variant = QUESTION_TEMPLATE.format(
        "Kim", "twelve", "feet", "Lee", "Kim", "Lee", "twelve", "feet"
    )
    texts = {
        1: f"{random_text(30, 2)} {ITEM} {random_text(30, 3)}",
        2: f"Exercise 4.\n{numeric_variant}",
        3: ITEM.upper().replace(" ", "\n "),
        4: ITEM.lower().replace(",", ""),
        5: QUESTION_TEMPLATE.format("Ann", 3, "km", "Bea", "Cid", "Dan", 8, "feet"),
        6: QUESTION_TEMPLATE.format("Ann", 3, "km", "Ann", "Ann", "Ann", 3, "km"),
        7: f"{random_text(200_000, 4)} {spelled_out_variant}",
        8: f"{random_text(9, 5)} {' '.join(ITEM.split()[:10])} {random_text(9, 6)}",
        9: f"{SHORT_ITEM}?",
        10: f"{numeric_variant} {spelled_out_variant}",
        11: f"too short {random_text(20, 1)}",
        12: " ".join(map(str, range(50, 90))),
        13: None,
        14: "",
    }
    docs = make_documents_df(spark, [*texts.items(), (1, texts[1]), (None, ITEM)])
    actual = (
        find_contamination(docs, benchmark)
        .select("doc_id", "item_id", "reparameterised")
        .collect()
    )
    verbatim = [(1, 1), (3, 1), (4, 1), (9, 2)]
    reparameterised = [(2, 1), (7, 1), (10, 1)]
    assert sorted(actual) == sorted(
        [(*pair, False) for pair in verbatim]
        + [(*pair, True) for pair in reparameterised]
    )


def test_matches_verbatim_and_reparameterised_items_but_not_inconsistent_substitutions(
    spark, benchmark
):
    assert_expected_matches(spark, benchmark)


def test_matches_are_unchanged_without_broadcast(spark, benchmark, without_broadcast):
    assert_expected_matches(spark, benchmark)


def test_match_extends_over_placeholder_heavy_spans_with_different_values(spark):
    # The questions and their variants are synthetic test data.
    sum_prompt = "please add up all of the values in this list and give their sum:"
    items = [
        "What is 15% of 240 dollars plus 30 dollars?",
        "3 km, 4 km, 5 km, 6 km: find the mean",
        f"{sum_prompt} 1 1 1 1 1 1 1",
    ]
    texts = [
        f"{random_text(5, 1)} What is 20% of 310 euros plus 45 euros? {random_text(5, 2)}",
        f"{random_text(4, 3)} 7 m, 8 m, 9 m, 2 m: find the mean",
        f"{sum_prompt} 2 2 2 2 2 8 9",
        "What is 20% of 310 euros plus 45 apples?",
        "What is 20% of 310 euros plus 45",
        "What is 20% of 310 euros plus 45 miles?",
        "8 m, 9 m, 2 m: find the mean",
    ]
    benchmark = create_local_df(
        spark, [(*item, "x") for item in enumerate(items)], ITEMS_SCHEMA
    )
    matches_df = find_contamination(
        make_documents_df(spark, enumerate(texts)), benchmark
    )
    rows = matches_df.select(
        "doc_id", "item_id", "first_token", "matched_tokens", "reparameterised"
    ).collect()
    assert sorted(rows) == [
        (0, 0, 5, 10, True),
        (1, 1, 4, 11, True),
        (2, 2, 0, 19, True),
    ]


def test_numeric_sequences_join_only_on_exact_values(spark, monkeypatch):
    hit_counts = []

    def counting_lookup(*args, **kwargs):
        hits_df = joins.lookup(*args, **kwargs)
        hit_counts.append(hits_df.count())
        return hits_df

    monkeypatch.setattr(decontamination, "lookup", counting_lookup)
    numeric_items = [
        (item_id, " ".join(map(str, range(1_000 * item_id, 1_000 * item_id + 20))), "x")
        for item_id in range(1, 50)
    ]
    docs = make_documents_df(spark, [(1, " ".join(map(str, range(6_500, 7_500))))])
    matches_df = find_contamination(
        docs, create_local_df(spark, numeric_items, ITEMS_SCHEMA)
    )
    assert matches_df.select("doc_id", "item_id", "matched_tokens").collect() == [
        (1, 7, 20)
    ]
    assert hit_counts == [20 - TemplateConfig().window + 1]


def test_drop_contaminated_preserves_schema_and_handles_empty_inputs(spark, benchmark):
    docs = make_documents_df(
        spark, [(1, ITEM), (2, "clean"), (2, "clean"), (3, None), (None, ITEM)]
    )
    clean_df = drop_contaminated(docs, benchmark)
    assert clean_df.dtypes == docs.dtypes and sorted(
        (row.doc_id for row in clean_df.collect()), key=str
    ) == [2, 3, None]
    assert find_contamination(docs, benchmark.limit(0)).collect() == []
    assert drop_contaminated(docs.limit(0), benchmark).collect() == []


def test_reports_unsearchable_items_with_reason(spark, benchmark):
    def collect_reasons(*args):
        return {
            row.item_id: row.reason
            for row in find_unsearchable_items(benchmark, *args).collect()
        }

    expected = {
        3: "no_text",
        4: "too_short",
        5: "too_short",
        6: "verbatim_only",
        None: "no_id",
    }
    assert collect_reasons() == expected and collect_reasons(
        TemplateConfig(window=9)
    ) == expected | {2: "too_short"}
    assert find_unsearchable_items(benchmark.limit(0)).collect() == []


def test_query_matches_substring_search_without_python_udfs(spark, larger_data_dir):
    docs, items = (
        read_table(spark, larger_data_dir, name).collect()
        for name in ("documents", "benchmark")
    )
    doc_texts = {doc.doc_id: " ".join(doc.text.split()) for doc in docs}
    item_texts = {item.item_id: " ".join(item.text.split()) for item in items}
    expected = {
        (doc_id, item_id)
        for doc_id in doc_texts
        for item_id in item_texts
        if item_texts[item_id] in doc_texts[doc_id]
    }
    leaks_df = queries.benchmark_leaks(spark, larger_data_dir)
    assert (
        expected
        and {(row.doc_id, row.item_id) for row in leaks_df.collect()} == expected
    )
    assert not any(
        keyword in leaks_df._jdf.queryExecution().executedPlan().toString()
        for keyword in ("Python", "Arrow")
    )
