"""Helpers for referencing columns by exact name and treating NaN as null.

The ``*_sql`` helpers return SQL strings. Each Column operation is a call into the JVM, so expressions repeated
over dozens of columns are planned much faster from SQL strings.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, get, lit

_PLAIN_TEXT = re.compile(r"[\w /?-]*")


class MissingColumnsError(ValueError):
    """Raised when a DataFrame is missing columns required by a job or model."""


def require_columns(df: DataFrame, names: Iterable[str], description: str) -> None:
    """Fail fast with a ``MissingColumnsError`` that lists any missing columns."""
    available = set(df.columns)
    missing = [name for name in names if name not in available]
    if missing:
        raise MissingColumnsError(
            f"The table lacks {description}: {', '.join(missing)}"
        )


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """Return the column called ``name``, even if the name contains dots or spaces."""
    return col(quoted(name))


def double_sql(value: float | None) -> str:
    """Return a SQL literal that round-trips to exactly this double."""
    return "double(NULL)" if value is None else f"double('{float(value)!r}')"


def number_sql(name: str) -> str:
    """Return the SQL for :func:`as_double`."""
    return f"nanvl(double({quoted(name)}), NULL)"


def as_double(name: str) -> Column:
    """Cast a numeric or boolean column to double, replacing NaN with null."""
    return expr(number_sql(name))


def as_double_array(names: Sequence[str]) -> Column:
    """Combine numeric columns into an array of doubles, replacing NaN with null."""
    return expr(f"CAST(array({', '.join(map(number_sql, names))}) AS array<double>)")


def present(*names: str) -> Column:
    """Return true where none of the numeric columns is null or NaN. The null checks are pushed down to the scan."""
    return expr(
        " AND ".join(
            f"{name} IS NOT NULL AND NOT isnan(double({name}))"
            for name in map(quoted, names)
        )
    )


def text_sql(text: str) -> str:
    """Return a SQL string literal. Text with special characters is hex-encoded, since escaping rules vary by session."""
    return (
        f"'{text}'"
        if _PLAIN_TEXT.fullmatch(text)
        else f"string(X'{text.encode().hex()}')"
    )


def array_literal(values: Sequence[Any]) -> Column:
    """Convert a short list to an array literal."""
    if all(isinstance(value, str) for value in values):
        return expr(f"CAST(array({', '.join(map(text_sql, values))}) AS array<string>)")
    return lit(list(values))


def literal_at(values: Sequence[Any], index: Column | str) -> Column:
    """Return the element of a short constant list at the 0-based ``index``."""
    return get(array_literal(values), index)
