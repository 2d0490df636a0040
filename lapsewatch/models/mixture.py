"""Latent classes of posting frequency: a mixture of daily posting probabilities, fitted by EM."""

from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_max, array_min, datediff, size

from lapsewatch.models.cells import FrequencyTable
from lapsewatch.operators.scoring import filter_calendars_with_gaps

CLASS_SCHEMA = "class_id int, weight double, daily_rate double, n_shippers bigint"


def fit_activity_rate_mixture(
    calendars: DataFrame,
    initial_rates: Sequence[float] = (0.5, 0.1, 0.02),
    iterations: int = 20,
) -> DataFrame:
    """Fit each class's ``weight`` and ``daily_rate`` on subjects with at least two active days.

    After its first day, a subject's daily probability of being active is the rate of its class.
    """
    repeat_days = size("days") - 1
    inactive_days = datediff(array_max("days"), array_min("days")) - repeat_days
    subjects = filter_calendars_with_gaps(calendars).select(
        repeat_days.alias("active"), inactive_days.alias("empty")
    )
    frequencies = FrequencyTable(subjects, subjects.columns)
    if frequencies.n_subjects == 0:
        return calendars.sparkSession.createDataFrame([], CLASS_SCHEMA)

    n_classes = len(initial_rates)
    weights = np.full(n_classes, 1 / n_classes)
    rates = np.array(initial_rates)
    for _ in range(iterations):
        means = frequencies.mean(partial(_membership_terms, weights, rates))
        weights, active, observed = means.reshape(3, n_classes)
        rates = np.divide(active, observed, out=rates.copy(), where=observed > 0)

    classes = {
        "class_id": np.arange(1, n_classes + 1),
        "weight": weights,
        "daily_rate": rates,
        "n_shippers": np.full(n_classes, frequencies.n_subjects),
    }
    return calendars.sparkSession.createDataFrame(pa.table(classes), CLASS_SCHEMA)


def _membership_terms(
    weights: np.ndarray, rates: np.ndarray, active: np.ndarray, empty: np.ndarray
) -> np.ndarray:
    """Return per-class membership probabilities and their products with active and observed days."""
    weights, rates = weights[:, None], rates[:, None]
    # Use log space to avoid underflow on long calendars. A weight of 0 or a rate of 1 gives -inf.
    with np.errstate(divide="ignore", invalid="ignore"):
        inactive_log_prob = np.where(empty > 0, empty * np.log1p(-rates), 0.0)
        log_joint = np.log(weights) + active * np.log(rates) + inactive_log_prob
    memberships = np.exp(log_joint - log_joint.max(axis=0))
    memberships /= memberships.sum(axis=0)
    return np.vstack(
        [memberships, memberships * active, memberships * (active + empty)]
    )
