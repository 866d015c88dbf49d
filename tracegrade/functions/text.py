"""Helpers for parsing manually entered text: whitespace, missing-value tokens and numbers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import concat, left, lit, regexp_replace, substr, upper, when

# Values treated as missing. They must match the whole cell, case-sensitively and without trimming.
MISSING_TOKENS = ("", " ", "na", "n/a", "null", "none", "?", "-", "--")

# Strict number format, used to infer whether a string column is numeric.
PLAIN_NUMBER = r"\A[-+]?(?:[0-9]*+\.)?[0-9]++(?:[eE][-+]?[0-9]++)?\z"

# Lenient format for parsing: also allows "1." and ASCII padding. A bare cast would accept "1d", "0x1p3" and "NaN".
CONVERTIBLE_NUMBER = (
    r"\A\s*+[-+]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][-+]?[0-9]++)?\s*+\z"
)

_WHITESPACE = r"\p{IsWhite_Space}"


def strip(text: Column) -> Column:
    """Remove leading and trailing Unicode whitespace; ``trim`` would leave tabs and no-break spaces."""
    return regexp_replace(
        text, rf"\A{_WHITESPACE}++|(?<!{_WHITESPACE}){_WHITESPACE}++\z", ""
    )


def is_blank(text: Column) -> Column:
    """Return true where the text is empty or contains only Unicode whitespace."""
    return text.rlike(rf"\A{_WHITESPACE}*+\z")


def capitalize(text: Column) -> Column:
    """Uppercase the first character only; ``initcap`` would change every word."""
    return concat(upper(left(text, lit(1))), substr(text, lit(2)))


def null_if_token(text: Column, tokens: Sequence[str] = MISSING_TOKENS) -> Column:
    """Replace missing-value tokens with null."""
    return when(~text.isin(*tokens), text)


def looks_numeric(text: Column) -> Column:
    """Return true where the text is a number without padding or a trailing decimal point."""
    return text.rlike(PLAIN_NUMBER)


def to_number_sql(text: str) -> str:
    """Return SQL that parses the expression ``text`` as a double, giving null on invalid input or overflow."""
    parsed = (
        f"IF({text} RLIKE r'{CONVERTIBLE_NUMBER}', try_cast({text} AS double), NULL)"
    )
    return f"nullif(nullif({parsed}, double('inf')), double('-inf'))"
