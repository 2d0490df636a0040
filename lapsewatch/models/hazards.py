"""Cox proportional hazards model of time to a shipper's first lapse, given account covariates.

The covariates are binary, so subjects fall into a few *covariate patterns*. The partial likelihood,
using Breslow's method for ties, needs only daily at-risk and lapse counts per pattern.
"""

from datetime import date
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    bool_or,
    col,
    date_add,
    datediff,
    desc,
    expr,
    get,
    lit,
    nvl,
)

from lapsewatch.functions.days import empty_days_between
from lapsewatch.functions.risk import LOST_AFTER_DAYS
from lapsewatch.models.cells import FrequencyTable
from lapsewatch.operators.accounts import SHIPPER_TYPE
from lapsewatch.sources.scratch import checkpoint

# SQL predicate per covariate. A covariate is true if any version of the account matches.
COVARIATES = {
    "verified": "verified",
    "referral": "signup_channel = 'referral'",
    "app_store": "signup_channel = 'app_store'",
    "promotion": "signup_channel = 'promotion'",
}
COVARIATE_PATTERNS = range(2 ** len(COVARIATES))
RESULT_SCHEMA = "trait string, n_shippers bigint, n_lapsed bigint, hazard_ratio double, std_error double"
MAX_ITERATIONS = 30
STEP_TOLERANCE = 1e-10


def first_lapses(calendars: DataFrame, users: DataFrame, as_of: date) -> DataFrame:
    """Return each shipper's covariate bitmask ``pattern``, ``duration`` and ``lapsed`` event flag.

    Duration runs from the first active day to the first lapse, right-censored at ``as_of``.
    """
    bits = (
        f"if({predicate}, {1 << bit}, 0)"
        for bit, predicate in enumerate(COVARIATES.values())
    )
    accounts = users.groupBy(col("user_id").alias("shipper_id")).agg(
        expr(f"bit_or({' + '.join(bits)}) AS pattern"),
        bool_or(col("user_type") == SHIPPER_TYPE).alias("is_shipper"),
    )
    pre_lapse_days = F.filter(
        "days",
        lambda day, i: empty_days_between(day, nvl(get("days", i + 1), lit(as_of)))
        >= LOST_AFTER_DAYS,
    )
    lapsed_on = date_add(array_min(pre_lapse_days), LOST_AFTER_DAYS + 1)
    duration = datediff(nvl("lapsed_on", lit(as_of)), array_min("days"))
    return (
        calendars.join(accounts.where("is_shipper"), "shipper_id")
        .withColumn("lapsed_on", lapsed_on)
        .withColumns({"duration": duration, "lapsed": col("lapsed_on").isNotNull()})
        .select("shipper_id", "pattern", "duration", "lapsed")
    )


def hazard_ratios(subjects: DataFrame) -> DataFrame:
    """Estimate one hazard ratio per covariate from the output of :func:`first_lapses`.

    ``std_error`` is the standard error of the log hazard ratio. Both estimates are null for
    constant covariates, and for all covariates if the likelihood has no unique finite optimum.
    """
    counts = checkpoint(subjects.groupBy("duration", "pattern", "lapsed").count())
    design = np.array(COVARIATE_PATTERNS)[:, None] >> np.arange(len(COVARIATES)) & 1
    totals = np.zeros((2, len(COVARIATE_PATTERNS)), np.int64)
    # Safe to collect: at most two rows per pattern.
    for lapsed, pattern, n in (
        counts.groupBy("lapsed", "pattern").sum("count").collect()
    ):
        totals[int(lapsed), pattern] = n

    n_shippers = totals.sum(axis=0) @ design
    is_varying = (n_shippers > 0) & (n_shippers < totals.sum())
    estimates = np.full((2, len(COVARIATES)), np.nan)
    if is_varying.any() and totals[1].any():
        estimates[:, is_varying] = _fit_newton_raphson(
            _risk_sets(counts), design[:, is_varying]
        )
    columns = [list(COVARIATES), n_shippers, totals[1] @ design]
    columns += [pa.array(values, from_pandas=True) for values in estimates]
    names = [field.split()[0] for field in RESULT_SCHEMA.split(",")]
    return subjects.sparkSession.createDataFrame(
        pa.table(columns, names), RESULT_SCHEMA
    )


def _risk_sets(counts: DataFrame) -> FrequencyTable:
    """Build the risk table: per-pattern lapse counts, then at-risk counts, for each event time."""
    lapses = [
        f"sum(if(pattern = {p} AND lapsed, count, 0)) AS lapsed_{p}"
        for p in COVARIATE_PATTERNS
    ]
    # An unpartitioned window is safe here: one row per day of the observation period.
    window = Window.orderBy(desc("duration"))
    at_risk = (
        expr(f"sum(sum(if(pattern = {p}, count, 0)))")
        .over(window)
        .alias(f"at_risk_{p}")
        for p in COVARIATE_PATTERNS
    )
    daily_counts = counts.groupBy("duration").agg(*map(expr, lapses), *at_risk)
    daily_counts = daily_counts.where(
        " + ".join(f"lapsed_{p}" for p in COVARIATE_PATTERNS) + " > 0"
    )
    return FrequencyTable(daily_counts, daily_counts.drop("duration").columns)


def _fit_newton_raphson(risk_sets: FrequencyTable, design: np.ndarray) -> np.ndarray:
    """Return hazard ratios and standard errors, or NaN if Newton-Raphson does not converge."""
    n_covariates = design.shape[1]
    coefficients = np.zeros(n_covariates)
    step = np.zeros(n_covariates)
    best_ll = -np.inf
    for _ in range(MAX_ITERATIONS):
        means = risk_sets.mean(partial(_likelihood_terms, design, coefficients + step))
        if means[0] < best_ll - 1e-12 * abs(best_ll):
            step /= 2
            continue
        coefficients = coefficients + step
        best_ll = means[0]
        gradient, *information = (
            means[1:].reshape(-1, n_covariates) * risk_sets.n_subjects
        )
        if np.linalg.matrix_rank(information, tol=1e-6) < n_covariates:
            break
        covariance = np.linalg.inv(information)
        step = covariance @ gradient
        if np.abs(step).max() < STEP_TOLERANCE:
            return np.array([np.exp(coefficients), np.sqrt(covariance.diagonal())])
        step /= max(1.0, np.abs(step).max() / 5)
    return np.full((2, n_covariates), np.nan)


def _likelihood_terms(
    design: np.ndarray, coefficients: np.ndarray, *counts: np.ndarray
) -> np.ndarray:
    """Return each day's log-likelihood, gradient and observed information matrix (row-major)."""
    lapsed, at_risk = np.split(np.array(counts, np.float64), 2)
    n_lapsed = lapsed.sum(axis=0)
    scores = design @ coefficients
    weights = at_risk * np.exp(scores)[:, None]
    norm_weights = weights / weights.sum(axis=0)
    mean = design.T @ norm_weights
    covariance = (
        np.einsum("pi,pj,pd->ijd", design, design, norm_weights) - mean[:, None] * mean
    )
    return np.vstack(
        [
            scores @ lapsed - n_lapsed * np.log(weights.sum(axis=0)),
            design.T @ lapsed - n_lapsed * mean,
            *(n_lapsed * covariance),
        ]
    )
