import base64
import hashlib
import random

import pytest
import tiktoken
from pyspark.sql.functions import col

from tests.llm.corpora import make_documents_df, random_text
from tracegrade.llm import queries
from tracegrade.llm.byte_bpe import SPLIT_PATTERN, ByteBpe
from tracegrade.llm.piece_model import read_ranks, serialise_model
from tracegrade.runtime.bounds import create_local_df
from tracegrade.sources.tables import read_table

SINGLE_BYTES = [bytes([byte]) for byte in range(256)]


def build_reference_encoder(path):
    ranks = {token: rank for rank, token in enumerate(read_ranks(path))}
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


@pytest.mark.parametrize(
    "ranks", ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
)
def test_encoding_matches_tiktoken_and_round_trips(spark, tokenizer_dir, ranks):
    rng = random.Random(1)
    fragments = [
        *"aAeé1٣'st \n\t\r\x00\x1c\x85\u00a0\u2028\u3000▁Ā中😀\u0301!.",
        "'ll",
        "<unk>",
        "<|endoftext|>",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(60))) for _ in range(500)]
    texts += [
        None,
        "",
        " ",
        "a" * 20_001,
        " " * 5_000 + "x",
        random_text(100_000, 1),
        "".join(map(chr, range(0x800))),
    ]
    rows = [*enumerate(texts), (0, texts[0]), (None, "no id")]
    tokenizer = ByteBpe(spark, tokenizer_dir / ranks)
    reference_encode = build_reference_encoder(tokenizer_dir / ranks)
    encoded_df = make_documents_df(spark, rows).withColumn(
        "ids", tokenizer.encode(col("text"))
    )
    actual = encoded_df.select("text", "ids", tokenizer.decode(col("ids"))).collect()
    assert len(actual) == len(rows)
    for text, ids, decoded in actual:
        assert ids == reference_encode(text or "") and decoded == (text or "").encode()
    round_trip_rows = tokenizer.round_trip(make_documents_df(spark, rows)).collect()
    assert sorted(row[1:] for row in round_trip_rows) == sorted(
        row[1:] for row in actual
    )
    assert tokenizer.round_trip(make_documents_df(spark, [])).collect() == []
    assert (
        make_documents_df(spark, [])
        .select(tokenizer.decode(tokenizer.encode(col("text"))))
        .collect()
        == []
    )


def test_handles_tokens_unreachable_by_merges_and_invalid_ids(spark, tmp_path):
    path = tmp_path / "ranks.tiktoken"
    tokens = [*SINGLE_BYTES, b"aa", b"xyz"]
    path.write_text(
        "".join(
            f"{base64.b64encode(token).decode()} {rank}\n"
            for rank, token in enumerate(tokens)
        )
    )
    tokenizer = ByteBpe(spark, path)
    texts_df = create_local_df(spark, [("xyz",), ("xyzx",), ("aaa",)], "text string")
    assert [
        ids for (ids,) in texts_df.select(tokenizer.encode(col("text"))).collect()
    ] == [[257], [*b"xyzx"], [256, 97]]
    ids_df = create_local_df(
        spark,
        [([257, 255],), (None,), ([258],), ([-1],), ([97, None],), ([],)],
        "ids array<int>",
    )
    decoded = [
        data for (data,) in ids_df.select(tokenizer.decode(col("ids"))).collect()
    ]
    assert decoded == [b"xyz\xff", None, None, None, None, b""]


def test_rejects_vocabulary_with_missing_byte_tokens():
    with pytest.raises(ValueError, match="256 single bytes"):
        serialise_model(SINGLE_BYTES[1:])


def test_query_digests_match_tiktoken(spark, data_dir, tokenizer_dir):
    reference_encode = build_reference_encoder(tokenizer_dir / queries.RANKS_FILE)
    expected = []
    for doc in read_table(spark, data_dir, "documents").collect():
        ids = reference_encode(doc.text)
        digests = [
            hashlib.sha256(text.encode()).hexdigest()
            for text in (" ".join(map(str, ids)), doc.text)
        ]
        expected.append((doc.doc_id, len(ids), *digests))
    assert sorted(queries.token_round_trip(spark, data_dir).collect()) == sorted(
        expected
    )
