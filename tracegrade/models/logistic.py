"""L2-regularized logistic regression, either multinomial or one-vs-rest."""

from __future__ import annotations

from types import SimpleNamespace

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tracegrade.features.stage import NamedParam
from tracegrade.functions.columns import double_sql, number_sql
from tracegrade.models.base import (
    PREDICTED,
    PROBABILITY,
    Classifier,
    ClassifierModel,
    array_argmax,
)
from tracegrade.solvers.blocks import BlockDataset
from tracegrade.solvers.log_loss import BinaryLoss, SoftmaxLoss
from tracegrade.solvers.newton import Loss, Solution, minimize
from tracegrade.solvers.training_set import TrainingSet

MULTINOMIAL, ONE_VS_REST = "multinomial", "ovr"

# Scores are scaled down by this factor so that finite inputs cannot overflow. Dividing by a power of two is exact.
_SCORE_UNIT = 2.0**64


class LogisticClassifier(Classifier):
    """Minimizes ``cost`` times the weighted log loss plus half the squared coefficients, excluding intercepts."""

    cost = NamedParam(
        "the factor on the loss; smaller means stronger regularization", 1.0
    )
    strategy = NamedParam(
        "multinomial, or ovr for one binary model per class", MULTINOMIAL
    )
    maxIter = NamedParam("the most passes over the data", 2000)
    tol = NamedParam("the relative improvement below which the fit stops", 1e-10)

    @classmethod
    def _train(
        cls, training_set: TrainingSet, configs: list[SimpleNamespace]
    ) -> list[LinearModel]:
        loss_groups = [_build_losses(training_set, config) for config in configs]
        initial_thetas = {
            loss: np.zeros(len(loss.penalty()))
            for losses in loss_groups
            for loss in losses
        }
        with BlockDataset(training_set) as blocks:
            solutions = minimize(
                blocks,
                initial_thetas,
                min(config.tol for config in configs),
                max(config.maxIter for config in configs),
            )
        return [
            _model(training_set, config.strategy, [solutions[loss] for loss in losses])
            for config, losses in zip(configs, loss_groups)
        ]


def _build_losses(training_set: TrainingSet, settings: SimpleNamespace) -> list[Loss]:
    weights = tuple(settings.cost * training_set.class_weights(settings.classWeight))
    n_features = len(training_set.columns)
    if settings.strategy == MULTINOMIAL:
        return [SoftmaxLoss(weights, n_features)]
    if settings.strategy == ONE_VS_REST:
        return [
            BinaryLoss(positive_class, weights, n_features)
            for positive_class in range(len(weights))
        ]
    raise ValueError(f"Unknown strategy {settings.strategy!r}.")


def _model(
    training_set: TrainingSet, strategy: str, solutions: list[Solution]
) -> LinearModel:
    theta = np.concatenate([solution.theta for solution in solutions]).reshape(
        len(training_set.classes), -1
    )
    return LinearModel(
        coefficients=theta[:, :-1].tolist(),
        intercepts=theta[:, -1].tolist(),
        strategy=strategy,
        objective=sum(solution.objective for solution in solutions),
        iterations=[solution.iterations for solution in solutions],
        trainingRows=training_set.n_rows,
    )


class LinearModel(ClassifierModel):
    """Scores with native column expressions, so it needs no Python workers and supports streaming DataFrames."""

    coefficients = NamedParam("per class, the coefficient of each input")
    intercepts = NamedParam("the intercept of each class")
    centres = NamedParam("what is subtracted from each input first; nothing if unset")
    strategy = NamedParam(
        "multinomial for softmax, or ovr for sigmoids scaled to sum to 1", MULTINOMIAL
    )
    objective = NamedParam("the minimized total of loss and penalty")
    iterations = NamedParam("the passes taken; with ovr, by each class's model")
    trainingRows = NamedParam("the number of rows fitted")

    def _scores_sql(self) -> list[str]:
        settings = self.settings
        centres = settings.centres or [0.0] * len(settings.inputCols)
        terms = [
            f"({number_sql(name)} - {double_sql(centre)})"
            for name, centre in zip(settings.inputCols, centres)
        ]
        return [
            " + ".join(
                f"{double_sql(weight / _SCORE_UNIT)} * {term}"
                for weight, term in zip(weights, [*terms, "1"])
            )
            for weights in np.column_stack([settings.coefficients, settings.intercepts])
        ]

    def _score(self, df: DataFrame) -> DataFrame:
        scores = {
            f"_score_{index}": expr(score)
            for index, score in enumerate(self._scores_sql())
        }
        scale_sql = double_sql(_SCORE_UNIT)
        score_array_sql = f"array({', '.join(scores)})"
        scored = df.withColumns(scores)
        if self.settings.strategy == ONE_VS_REST:
            # Normalizing sigmoids to sum to 1 is equivalent to a softmax over the log-sigmoids.
            log_sigmoid = "IF({0} < 0, {0}, 0) - log1p(exp(-abs({0}) * {1})) / {1}"
            scored = scored.withColumns(
                {name: expr(log_sigmoid.format(name, scale_sql)) for name in scores}
            )
        exp_scores = {
            name: expr(f"exp(({name} - array_max({score_array_sql})) * {scale_sql})")
            for name in scores
        }
        probabilities_sql = ", ".join(
            f"{name} / ({' + '.join(scores)})" for name in scores
        )
        return (
            scored.withColumns(
                {PREDICTED: array_argmax(expr(score_array_sql)), **exp_scores}
            )
            .withColumn(
                PROBABILITY,
                expr(f"IF({PREDICTED} IS NULL, NULL, array({probabilities_sql}))"),
            )
            .drop(*scores)
        )
