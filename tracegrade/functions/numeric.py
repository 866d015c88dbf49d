"""Numeric functions that Spark lacks or defines differently."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, expr, lit, rint, try_divide

from tracegrade.functions.columns import double_sql

_DIGAMMA_SHIFT = 8


def round_to(value: Column, decimals: int) -> Column:
    """Round the binary value half to even, as NumPy does. Spark's ``round`` uses the decimal representation."""
    return rint(value * 10.0**decimals) / 10.0**decimals


def ratio_or_zero(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide two columns, returning 0 where the denominator is 0 or either input is null."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def sum_arrays(name: str, length: int) -> Column:
    """Aggregate a column of short arrays to their element-wise sum, keeping the column name."""
    return expr(
        f"array({', '.join(f'sum({name}[{i}])' for i in range(length))}) AS {name}"
    )


def digamma_sql(x: str) -> str:
    """Return SQL for the digamma of a positive number, using the recurrence relation and asymptotic series."""
    shifted = f"({x} + {_DIGAMMA_SHIFT}D)"
    series = f"ln({shifted}) - 0.5D / {shifted} - pow({shifted}, -2) / 12 + pow({shifted}, -4) / 120 - pow({shifted}, -6) / 252"
    return f"({series}{''.join(f' - 1 / ({x} + {step}D)' for step in range(_DIGAMMA_SHIFT))})"


def clip_sql(value: str, low: float, high: float) -> str:
    """Return SQL that clips ``value`` to ``[low, high]``. Unlike ``greatest``, it preserves nulls."""
    low_sql = double_sql(low)
    high_sql = double_sql(high)
    return f"IF({value} < {low_sql}, {low_sql}, IF({value} > {high_sql}, {high_sql}, {value}))"
