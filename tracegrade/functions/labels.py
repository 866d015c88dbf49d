"""Helpers for mapping class codes and free-text labels to class names."""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    lit,
    lower,
    map_from_arrays,
    try_element_at,
    when,
)

from tracegrade.functions.text import capitalize, null_if_token, strip

UNKNOWN = "Unknown"


def recode(value: Column, mapping: Mapping[Any, Any]) -> Column:
    """Look up values in a small mapping, returning null for unmapped values."""
    result = lit(None)
    for source, target in mapping.items():
        result = when(value == source, target).otherwise(result)
    return result


def name_coded_label(code: Column, names: Mapping[int, str]) -> Column:
    """Map a numeric class code to its name. Missing and unrecognized codes become ``Unknown``."""
    return coalesce(recode(code, names), lit(UNKNOWN))


def name_typed_label(text: Column, names: Mapping[int, str]) -> Column:
    """Map a free-text label (code, initial or word) to its class name, ignoring case and surrounding whitespace.

    Unrecognized text is capitalized and kept, so that it still appears in class counts.
    """
    aliases = {str(code): name for code, name in names.items()}
    aliases |= {name[0].lower(): name for name in names.values()}
    alias_map = map_from_arrays(lit(list(aliases)), lit(list(aliases.values())))
    normalized = lower(strip(null_if_token(text)))
    return coalesce(
        try_element_at(alias_map, normalized), capitalize(normalized), lit(UNKNOWN)
    )
