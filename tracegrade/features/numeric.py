"""Imputation, power transformation, clipping and scaling of numeric columns, in any order."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace
from types import SimpleNamespace
from typing import NamedTuple

from pyspark.ml import Estimator, Model
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_position, col, expr, posexplode, var_pop

from tracegrade.features import power
from tracegrade.features.stage import NamedParam, PipelineStageMixin
from tracegrade.functions.columns import (
    array_literal,
    double_sql,
    number_sql,
    as_double_array,
    literal_at,
    quoted,
    require_columns,
)
from tracegrade.functions.numeric import clip_sql
from tracegrade.operators.cleaning import replace_columns
from tracegrade.operators.frequencies import IQR_MULTIPLIER, Frequencies, iqr_bounds

IMPUTE = "impute"
POWER = "power"
CLIP = "clip"
SCALE = "scale"

FittedParams = dict[str, list[float]]


def _fit_medians(values: Frequencies, _: SimpleNamespace) -> FittedParams:
    return values.learn("q2")


def _fit_power_params(values: Frequencies, settings: SimpleNamespace) -> FittedParams:
    # A later scale step cancels any affine change, so the transform can use its numerically stable anchor.
    is_rescaled = [step for step in settings.steps if step in (POWER, SCALE)] == [
        POWER,
        SCALE,
    ]
    return {
        name: [fit.power, fit.anchor if is_rescaled else 0.0]
        for name, fit in power.fit_powers(values).items()
    }


def _fit_clip_bounds(values: Frequencies, settings: SimpleNamespace) -> FittedParams:
    return {
        name: list(iqr_bounds(q1, q3, settings.fenceFactor))
        for name, (q1, q3) in values.learn("q1", "q3").items()
    }


def _fit_moments(values: Frequencies, _: SimpleNamespace) -> FittedParams:
    return values.learn("mean_value", "m2")


def _impute_sql(value: str, median: float) -> str:
    return f"coalesce({value}, {double_sql(median)})"


def _scale_sql(value: str, mean: float, variance: float) -> str:
    return f"({value} - {double_sql(mean)}) / {double_sql(variance**0.5 or 1)}"


class _Step(NamedTuple):
    """A preprocessing step: its fit function, SQL builder and fallback SQL for columns with no training values."""

    learn: Callable[[Frequencies, SimpleNamespace], FittedParams]
    apply: Callable[..., str]
    unlearned: str = "{value}"

    def sql(self, value: str, params: list[float] | None) -> str:
        return (
            self.unlearned.format(value=value)
            if params is None
            else self.apply(value, *params)
        )


_STEPS = {
    IMPUTE: _Step(_fit_medians, _impute_sql),
    POWER: _Step(_fit_power_params, power.transform_sql),
    CLIP: _Step(_fit_clip_bounds, clip_sql),
    SCALE: _Step(_fit_moments, _scale_sql, "double(NULL)"),
}


class _NumericParams(PipelineStageMixin):
    inputCols = NamedParam(
        "the numeric or boolean columns, which are replaced in place"
    )
    steps = NamedParam(
        "any of impute, power, clip and scale, in the order they apply", [SCALE]
    )


class NumericPreprocessor(Estimator, _NumericParams):
    """Estimator that fits a sequence of preprocessing steps, each on the output of the previous one.

    ``impute`` fills missing values with the exact median, ``power`` applies the Yeo-Johnson transform, ``clip``
    caps values at the IQR fences, and ``scale`` standardizes by mean and population standard deviation (1 for a
    constant column). Every step is element-wise, so the input is scanned once to build a frequency table, and
    the steps are then fitted on and applied to that table.
    """

    fenceFactor = NamedParam(
        "interquartile ranges between a quartile and its fence", IQR_MULTIPLIER
    )

    def _fit(self, dataset: DataFrame) -> NumericModel:
        settings = self.settings
        columns = list(settings.inputCols)
        steps = list(settings.steps)
        if not set(steps) <= set(_STEPS):
            raise ValueError(f"Steps must be among {', '.join(_STEPS)}, not {steps}.")
        require_columns(dataset, columns, "the columns to preprocess")
        if steps == [SCALE]:
            return NumericModel(
                inputCols=columns,
                steps=steps,
                learned=[_compute_moments(dataset, columns)],
            )

        frequencies = Frequencies.of(dataset, columns)
        fitted_params = []
        for step in map(_STEPS.get, steps):
            frequencies = frequencies.stored()
            fitted_params.append(step.learn(frequencies, settings))
            frequencies = _transform_frequencies(frequencies, step, fitted_params[-1])
        return NumericModel(inputCols=columns, steps=steps, learned=fitted_params)


def _transform_frequencies(
    values: Frequencies, step: _Step, params: FittedParams
) -> Frequencies:
    """Apply a fitted step to a frequency table. The result may contain duplicate values, which all steps accept."""
    position = array_position(array_literal(values.columns), col("column_name"))
    cases = [
        f"WHEN {i} THEN {step.sql('value', params.get(name))}"
        for i, name in enumerate(values.columns, 1)
    ]
    transformed = expr(
        f"CASE position WHEN 0 THEN value {' '.join(cases)} END AS value"
    )
    return replace(
        values,
        counts=values.counts.withColumn("position", position).select(
            "column_name", transformed, "n"
        ),
    )


def _compute_moments(df: DataFrame, columns: list[str]) -> FittedParams:
    """Compute each column's mean and variance directly from the rows, without building a frequency table."""
    values_df = df.select(
        posexplode(as_double_array(columns)).alias("position", "value")
    ).dropna()
    # The running variance of a constant column is exactly 0, but its mean can be off by a rounding error.
    mean = expr("IF(min(value) = max(value), min(value), avg(value))")
    stats_df = values_df.groupBy("position").agg(
        literal_at(columns, "position"), mean, var_pop("value")
    )
    return {name: moments for _, name, *moments in stats_df.collect()}


class NumericModel(Model, _NumericParams):
    """Fitted preprocessing steps. The transform is a pure projection, so it supports streaming. NaN counts as missing."""

    learned = NamedParam("per step, the numbers learned for each column")

    @property
    def feature_names(self) -> list[str]:
        """The names of the transformed columns, in order."""
        return list(self.settings.inputCols)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        settings = self.settings
        require_columns(dataset, settings.inputCols, "the model's input columns")
        result_df = replace_columns(
            dataset, {name: number_sql(name) for name in settings.inputCols}
        )
        for step, params in zip(settings.steps, settings.learned):
            result_df = replace_columns(
                result_df,
                {
                    name: _STEPS[step].sql(quoted(name), params.get(name))
                    for name in settings.inputCols
                },
            )
        return result_df
