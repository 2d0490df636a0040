"""BG/NBD model of repeat activity with unobserved dropout (Fader, Hardie and Lee, 2005).

While alive, each subject has an activity rate drawn from Gamma(``r``, ``alpha``). After each repeat
it drops out permanently with its own probability, drawn from Beta(``a``, ``b``). Time is in days.
"""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, array_min, col, datediff, lit, size, when

from lapsewatch.models.cells import FrequencyTable

STATISTICS = ("repeats", "span_days", "age_days")
MAX_ITERATIONS = 200
GRADIENT_TOLERANCE = 1e-6
MIN_STEP = 1e-10


@dataclass(frozen=True)
class DropoutModel:
    """Fitted BG/NBD parameters."""

    r: float
    alpha: float
    a: float
    b: float

    def p_alive(self) -> Column:
        """Return the probability of still being a customer for :func:`repeat_statistics` rows."""
        repeats, span, age = map(col, STATISTICS)
        inactivity_factor = F.pow(
            (age + self.alpha) / (span + self.alpha), repeats + self.r
        )
        dropout_odds = self.a / (repeats - 1 + self.b) * inactivity_factor
        return when(repeats == 0, 1.0).otherwise(1 / (1 + dropout_odds))


def repeat_statistics(calendars: DataFrame, as_of: date) -> DataFrame:
    """Compute each subject's sufficient statistics: frequency (repeats), recency (span) and age."""
    first_day = array_min("days")
    statistics = {
        "repeats": size("days") - 1,
        "span_days": datediff(array_max("days"), first_day),
        "age_days": datediff(lit(as_of), first_day),
    }
    return calendars.withColumns(statistics).drop("days")


def fit_dropout_model(statistics: DataFrame) -> DropoutModel:
    """Fit the model by maximum likelihood, optimizing the parameters in log space."""
    frequency_table = FrequencyTable(statistics, STATISTICS)

    def log_likelihood(log_parameters: np.ndarray) -> tuple[float, np.ndarray]:
        parameters = np.exp(log_parameters)
        means = frequency_table.mean(partial(_likelihood_terms, parameters))
        return means[0], means[1:] * parameters

    x0 = np.zeros(4)
    optimum = _maximise(log_likelihood, x0) if frequency_table.n_subjects else x0
    return DropoutModel(*np.exp(optimum).tolist())


def _likelihood_terms(
    parameters: np.ndarray, repeats: np.ndarray, span: np.ndarray, age: np.ndarray
) -> np.ndarray:
    """Return the log-likelihood and its partial derivatives with respect to r, alpha, a and b."""
    r, alpha, a, b = parameters
    (log_r, d_r), (log_b, d_b), (log_ab, d_ab) = (
        _log_rising_factorial(x, repeats) for x in (r, b, a + b)
    )
    last_factor = b + np.maximum(repeats - 1, 0)
    log_age = np.log(alpha + age)
    log_span = np.log(alpha + span)
    ll_alive = -(r + repeats) * log_age
    ll_dropout = np.where(
        repeats > 0, np.log(a / last_factor) - (r + repeats) * log_span, -np.inf
    )
    ll_marginal = np.logaddexp(ll_alive, ll_dropout)
    p_alive = np.exp(ll_alive - ll_marginal)
    p_dropout = np.exp(ll_dropout - ll_marginal)
    return np.vstack(
        [
            log_r + r * np.log(alpha) + log_b - log_ab + ll_marginal,
            d_r + np.log(alpha) - p_alive * log_age - p_dropout * log_span,
            r / alpha
            - (r + repeats) * (p_alive / (alpha + age) + p_dropout / (alpha + span)),
            p_dropout / a - d_ab,
            d_b - d_ab - p_dropout / last_factor,
        ]
    )


def _log_rising_factorial(base: float, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return ``log(base (base + 1) ... (base + n - 1))`` and its derivative w.r.t. ``base``."""
    factors = base + np.arange(n.max(initial=0))
    return np.cumsum([0.0, *np.log(factors)])[n], np.cumsum([0.0, *(1 / factors)])[n]


def _maximise(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]], x0: np.ndarray
) -> np.ndarray:
    """Maximize ``objective`` using BFGS with step halving. It must return (value, gradient)."""
    x, (value, gradient) = x0, objective(x0)
    identity = inv_hessian = np.eye(len(x0))
    for _ in range(MAX_ITERATIONS):
        if np.abs(gradient).max() < GRADIENT_TOLERANCE:
            break
        step = inv_hessian @ gradient
        step /= max(1.0, np.abs(step).max())
        while not (trial := objective(x + step))[0] > value:
            step /= 2
            if np.abs(step).max() < MIN_STEP:
                return x
        gradient_diff = gradient - trial[1]
        if (curvature := step @ gradient_diff) > 0:
            projection = identity - np.outer(step, gradient_diff) / curvature
            inv_hessian = (
                projection @ inv_hessian @ projection.T
                + np.outer(step, step) / curvature
            )
        x, (value, gradient) = x + step, trial
    return x
