"""The linear score behind the lapse classifier, the uplift model and the return-time model."""

import math
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count, count_if, exp, lit, log1p

# Fitted numbers are cut to this many decimals. The digits beyond depend on the order in which
# partitions happen to be summed, and would make reruns differ.
DECIMALS = 5
RIDGE = 1e-3


@dataclass(frozen=True)
class Inputs:
    """Turns each feature, a count or a duration, into ``log(1 + x)`` less its training mean."""

    means: dict[str, float]

    @classmethod
    def fit(cls, training: DataFrame, features: Iterable[str]) -> "Inputs":
        """Measure the features and leave out those that never vary."""
        summary = training.selectExpr(
            *(
                f"if(min({x}) < max({x}), avg(log1p({x})), NULL) AS {x}"
                for x in features
            )
        )
        means = summary.first().asDict().items()
        return cls(
            {name: round(mean, DECIMALS) for name, mean in means if mean is not None}
        )

    def centred(self, feature: str) -> Column:
        return log1p(feature) - self.means[feature]

    def vector(self) -> Column:
        return array_to_vector(array(*map(self.centred, self.means)))


@dataclass(frozen=True)
class LinearScore:
    """A fitted score as a plain column expression, so predicting needs no model object."""

    inputs: Inputs
    intercept: float
    weights: Sequence[float] = ()

    def contributions(self) -> dict[str, Column]:
        """How far each feature moves the score away from that of the average training case."""
        return {
            feature: self.inputs.centred(feature) * round(weight, DECIMALS)
            for feature, weight in zip(self.inputs.means, self.weights)
        }

    def value(self) -> Column:
        return sum(self.contributions().values(), lit(round(self.intercept, DECIMALS)))

    def chance(self) -> Column:
        """The chance whose log-odds the score is."""
        return 1 / (1 + exp(-self.value()))


def fit_log_odds(
    training: DataFrame, features: Iterable[str], outcome: str
) -> LinearScore:
    """Logistic regression on a boolean ``outcome``; the smoothed base odds if nothing varies."""
    n_cases, n_true = training.agg(count("*"), count_if(outcome)).first()
    inputs = Inputs.fit(training, features)
    if n_true in (0, n_cases) or not inputs.means:
        return LinearScore(inputs, math.log((n_true + 1) / (n_cases - n_true + 1)))
    label = col(outcome).cast("double").alias("label")
    rows = training.select(inputs.vector().alias("features"), label)
    # With few features, reweighted least squares needs far fewer passes than gradient descent.
    model = GeneralizedLinearRegression(family="binomial", regParam=RIDGE).fit(rows)
    return LinearScore(inputs, model.intercept, model.coefficients.toArray().tolist())
