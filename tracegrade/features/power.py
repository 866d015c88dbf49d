"""The Yeo-Johnson power transform (Yeo and Johnson 2000), with its power fitted by maximum likelihood."""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, expr, log1p

from tracegrade.functions.columns import double_sql
from tracegrade.operators.frequencies import Frequencies
from tracegrade.runtime.bounds import create_local_df

# Search over asinh(power), since a column that is almost always 0 needs a power in the negative millions.
# The likelihood is unimodal, so each pass can narrow the grid to the neighbours of its best point.
_INITIAL_HALF_WIDTH = 32.0
_GRID_POINTS_PER_SIDE = 20
_SEARCH_PASSES = 4


class PowerFit(NamedTuple):
    """Fit result for one column: value count, optimal power, its log-likelihood and a numerically stable anchor."""

    n: int
    power: float = 1.0
    log_likelihood: float | None = None
    anchor: float = 0.0


def _exponent(value: float, power: float) -> float:
    return power if value >= 0 else 2 - power


def _log_magnitude(value: float, power: float) -> float:
    return _exponent(value, power) * math.log1p(abs(value))


def _anchor(stats: Row, power: float) -> float:
    """Return the value in the column's range that maximizes the transform's power term."""
    nearest_zero = min(max(stats.low, 0.0), stats.high)
    return max(
        (nearest_zero, stats.low, stats.high),
        key=lambda value: _log_magnitude(value, power),
    )


def transform_sql(value: str, power: float, anchor: float = 0.0) -> str:
    """Return SQL for the Yeo-Johnson transform of the expression ``value``, preserving nulls.

    A non-zero ``anchor`` shifts and rescales the result so that values near it stay small and distinct.
    Without one, an extreme power can overflow, or collapse a column far from zero to a single double.
    """

    def box_cox_sql(log_value: str, exponent: float) -> str:
        return (
            f"expm1({double_sql(exponent)} * ({log_value})) / {double_sql(exponent)}"
            if exponent
            else log_value
        )

    if power == 1:
        return value
    log_value = f"log1p(abs({value}))"
    log_anchor = double_sql(math.log1p(abs(anchor)))
    exponent = _exponent(anchor, power)
    scale = f"exp({double_sql(-_log_magnitude(anchor, power))})"
    same_sign = box_cox_sql(f"{log_value} - {log_anchor}", exponent)
    opposite_sign = f"{box_cox_sql(f'-{log_anchor}', exponent)} - {scale} * {box_cox_sql(log_value, 2 - exponent)}"
    if anchor >= 0:
        return f"IF({value} >= 0, {same_sign}, {opposite_sign})"
    return f"-IF({value} <= 0, {same_sign}, {opposite_sign})"


def fit_powers(frequencies: Frequencies) -> dict[str, PowerFit]:
    """Fit the optimal power for each column of a materialized frequency table. Constant or empty columns get 1.

    Each pass scores a grid of powers for all columns at once and collects only one variance per candidate.
    """
    log_df = frequencies.present.withColumn("magnitude", log1p(F.abs("value")))
    stats_df = log_df.groupBy("column_name").agg(
        F.sum("n").alias("n"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
        expr("sum(n * signum(value) * magnitude) AS jacobian"),
    )
    stats = {row.column_name: row for row in stats_df.collect()}
    fits = {
        name: PowerFit(stats[name].n if name in stats else 0)
        for name in frequencies.columns
    }
    centres = {name: 0.0 for name, row in stats.items() if row.low < row.high}
    step = _INITIAL_HALF_WIDTH
    for _ in range(_SEARCH_PASSES if centres else 0):
        step /= _GRID_POINTS_PER_SIDE
        grid = [
            _build_candidate(stats[name], math.sinh(centre + step * offset))
            for name, centre in centres.items()
            for offset in range(-_GRID_POINTS_PER_SIDE, _GRID_POINTS_PER_SIDE + 1)
        ]
        for name, power, log_variance in sorted(_compute_log_variances(log_df, grid)):
            log_likelihood = (
                -stats[name].n / 2 * log_variance + (power - 1) * stats[name].jacobian
            )
            if (
                fits[name].log_likelihood is None
                or log_likelihood > fits[name].log_likelihood
            ):
                fits[name] = PowerFit(
                    stats[name].n, power, log_likelihood, _anchor(stats[name], power)
                )
        centres = {name: math.asinh(fits[name].power) for name in centres}
    return fits


def _build_candidate(stats: Row, power: float) -> tuple[str, float, float, float]:
    """Build a grid row for ``power``, with the ``origin`` and ``log_scale`` that keep the transform numerically stable."""
    origin = math.log1p(max(stats.low, -stats.high, 0.0))
    return (
        stats.column_name,
        power,
        origin,
        _log_magnitude(_anchor(stats, power), power),
    )


def _compute_log_variances(
    log_df: DataFrame, grid: list[tuple[str, float, float, float]]
) -> list[Row]:
    grid_df = create_local_df(
        log_df.sparkSession,
        grid,
        "column_name string, power double, origin double, log_scale double",
    )
    # Subtract the transform's value at the origin, then divide by exp(log_scale).
    delta = "IF(exponent = 0, magnitude - origin, -expm1(-abs(exponent) * (magnitude - origin)) / abs(exponent))"
    scaled = f"signum(value) * exp(greatest(exponent * magnitude, exponent * origin) - log_scale) * {delta}"
    variance = "sum(n * scaled * scaled) / sum(n) - pow(sum(n * scaled) / sum(n), 2)"
    return (
        log_df.join(broadcast(grid_df), "column_name")
        .withColumn("exponent", expr("IF(value >= 0, power, 2 - power)"))
        .withColumn("scaled", expr(scaled))
        .groupBy("column_name", "power")
        .agg(expr(f"ln({variance}) + 2 * max(log_scale) AS log_variance"))
        .dropna()
        .collect()
    )
