"""Column name normalization and target detection, for lists of names from a schema or a header row."""

from __future__ import annotations

import itertools
import re
from collections.abc import Iterable, Sequence
from typing import NamedTuple

# Common label column names, most specific first.
TARGET_CANDIDATES = ("nsp", "fetal_health", "class", "label", "target")

# When no name matches, the last column is used as the label if it has at most this many distinct values.
MAX_GUESSED_CLASSES = 5

# Python counts four ASCII separators as whitespace; Unicode does not.
_WHITESPACE = r"[^\S\x1c-\x1f]"
_PADDING = re.compile(rf"\A{_WHITESPACE}+|{_WHITESPACE}+\Z")
_SEPARATORS = re.compile(rf"(?:{_WHITESPACE}|[-/])+")
_NON_WORD_CHARS = re.compile(r"\W", re.ASCII)


class TargetColumn(NamedTuple):
    """The detected label column: the rule that matched, its 1-based position and its name."""

    found_by: str
    col_no: int
    name: str


def normalize_headers(headers: Iterable[str]) -> list[str]:
    """Convert raw headers to unique, lowercase ASCII names: ``Heart-Rate (bpm)`` becomes ``heart_rate_bpm``."""
    filled = (
        header or f"Unnamed: {position}" for position, header in enumerate(headers)
    )
    underscored = (_SEPARATORS.sub("_", _PADDING.sub("", header)) for header in filled)
    return deduplicate_names(
        _NON_WORD_CHARS.sub("", name).lower() for name in underscored
    )


def deduplicate_names(names: Iterable[str]) -> list[str]:
    """Resolve case-insensitive duplicates by appending the first unused suffix: ``_2``, ``_3`` and so on."""
    seen: dict[str, str] = {}
    for name in names:
        candidates = itertools.chain(
            [name], (f"{name}_{suffix}" for suffix in itertools.count(2))
        )
        unique_name = next(
            candidate for candidate in candidates if candidate.lower() not in seen
        )
        seen[unique_name.lower()] = unique_name
    return list(seen.values())


def find_target_by_name(
    names: Sequence[str], candidates: Sequence[str] = TARGET_CANDIDATES
) -> TargetColumn | None:
    """Find the first candidate with an exact match (leftmost column), else a case-insensitive one (rightmost)."""
    indexed_names = list(enumerate(names, 1))
    rules = {
        "exact": {name: col_no for col_no, name in reversed(indexed_names)},
        "any_case": {name.lower(): col_no for col_no, name in indexed_names},
    }
    for (rule, positions), candidate in itertools.product(rules.items(), candidates):
        if candidate in positions:
            return TargetColumn(
                rule, positions[candidate], names[positions[candidate] - 1]
            )
    return None
