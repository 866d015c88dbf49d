"""Synthetic documents for testing the corpus operators."""

import random
import re

from tracegrade.runtime.bounds import create_local_df

# Extra columns whose names collide with the operators' intermediate or output columns.
CONFLICTING_COLUMNS = "score string, label string, key string, row string, spans string, shard string, count string, `a.b` string"


def random_words(count: int, seed: int) -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices("bcdfghjklé", k=rng.randint(4, 11))) for _ in range(count)
    ]


def random_text(count: int, seed: int) -> str:
    return " ".join(random_words(count, seed))


def replace_random_words(words: list[str], num_edits: int, seed: int) -> list[str]:
    positions = random.Random(seed).sample(range(len(words)), num_edits)
    replacements = dict(
        zip(positions, random_words(num_edits, -seed - 10**6), strict=True)
    )
    return [replacements.get(position, word) for position, word in enumerate(words)]


def split_words(text: str | None) -> list[bytes]:
    return re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())


def shingles(text: str | None, width: int) -> set[tuple[bytes, ...]]:
    tokens = split_words(text)
    return {
        tuple(tokens[start : start + width])
        for start in range(max(len(tokens) - width + 1, bool(tokens)))
    }


def make_documents_df(spark, rows):
    """Create a DataFrame from ``(doc_id, text)`` rows, with ``CONFLICTING_COLUMNS`` appended."""
    return create_local_df(
        spark,
        [(*row, *"abcdefgh") for row in rows],
        f"doc_id long, text string, {CONFLICTING_COLUMNS}",
    )
