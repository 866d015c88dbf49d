from collections import Counter

import corpus_pipeline
from tests.llm.corpora import CONFLICTING_COLUMNS, shingles
from tracegrade.llm.joins import stored
from tracegrade.llm.piece_model import read_ranks
from tracegrade.llm.queries import RANKS_FILE
from tracegrade.runtime.bounds import create_local_df
from tracegrade.sources.tables import read_table

DOCUMENTS_SCHEMA = f"doc_id long, text string, lang string, source string, n_chars long, {CONFLICTING_COLUMNS}"
JUNK, COPY, NEAR_COPY, QUOTING, LEAKING, LONG = range(10_000, 10_006)


def test_each_stage_handles_its_injected_documents(
    spark, larger_data_dir, tokenizer_dir
):
    texts = dict(
        read_table(spark, larger_data_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    items = [
        item.text for item in read_table(spark, larger_data_dir, "benchmark").collect()
    ]
    high_quality_ids = {
        row.doc_id
        for row in read_table(spark, larger_data_dir, "labels")
        .filter("quality = 1")
        .collect()
    }
    shingles_by_id = {n: shingles(text, 25) for n, text in texts.items()}
    doc_frequency = Counter(
        shingle for doc_shingles in shingles_by_id.values() for shingle in doc_shingles
    )
    clean_ids = [
        n
        for n in sorted(high_quality_ids)
        if len(texts[n]) > 2_000 and not any(item in texts[n] for item in items)
    ]
    clean_ids = [
        n
        for n in clean_ids
        if all(doc_frequency[shingle] == 1 for shingle in shingles_by_id[n])
    ]
    original = texts[clean_ids[0]]
    passage = " ".join(original.split()[20:90])
    texts |= {
        JUNK: "BUY!! NOW!! " * 200,
        COPY: original,
        NEAR_COPY: f"{original} and the rest",
    }
    texts |= {
        QUOTING: f"{texts.pop(clean_ids[1])} {passage}",
        LEAKING: f"{texts.pop(clean_ids[2])}\n{min(items, key=len)}",
    }
    texts[LONG] = "\n".join(texts.pop(n) for n in clean_ids[3:40])
    rows = [
        *texts.items(),
        (clean_ids[0], original),
        (None, original),
        (-1, None),
        (-2, ""),
    ]
    docs = create_local_df(
        spark, [(*row, None, None, None, *"abcdefgh") for row in rows], DOCUMENTS_SCHEMA
    )

    stage_outputs = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        result_df = stored(stage(spark, docs, larger_data_dir), name)
        assert result_df.dtypes == docs.dtypes
        docs = result_df
        stage_outputs.append({row.doc_id: row for row in docs.collect()})
    assert [
        set(rows_by_id) & {JUNK, COPY, NEAR_COPY, QUOTING, LEAKING}
        for rows_by_id in stage_outputs
    ] == [
        {COPY, NEAR_COPY, QUOTING, LEAKING},
        {QUOTING, LEAKING},
        {QUOTING, LEAKING},
        {QUOTING},
    ]
    final_rows = stage_outputs[-1]
    assert final_rows[QUOTING].text == texts[QUOTING].removesuffix(passage)
    assert all(
        row.n_chars == len(row.text)
        for row in final_rows.values()
        if row.text is not None
    )
    assert (
        all(
            final_rows[n].text == texts[n]
            for n in [clean_ids[0], LONG, *clean_ids[40:]]
        )
        and final_rows[None].text == original
    )

    vocabulary = read_ranks(tokenizer_dir / RANKS_FILE)
    encoded = corpus_pipeline.encode(spark, docs, larger_data_dir).collect()
    decoded = {
        row.doc_id: b"".join(
            vocabulary[token_id] for token_id in row.token_ids
        ).decode()
        for row in encoded
    }
    assert len(encoded) == len(final_rows) and decoded == {
        n: row.text or "" for n, row in final_rows.items()
    }


def test_pipeline_handles_empty_tables(spark, data_dir, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        read_table(spark, data_dir, name).limit(0).write.parquet(
            str(tmp_path / f"{name}.parquet")
        )
    result_df = corpus_pipeline.run(spark, str(tmp_path))
    assert (
        result_df.columns == ["doc_id", "token_ids", "n_tokens"]
        and result_df.collect() == []
    )
