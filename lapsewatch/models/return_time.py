"""Survival model that predicts the number of days until a shipper posts again."""

import math
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.ml.regression import AFTSurvivalRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, exp, greatest, least, lit, when

from lapsewatch.functions.risk import LOST_AFTER_DAYS
from lapsewatch.models.features import ACTIVITY_FEATURES, activity_cases
from lapsewatch.models.linear import Inputs, LinearScore
from lapsewatch.sources.scratch import checkpoint

# Use whole weeks so that training cutoffs fall on the same weekday as the prediction cutoff.
TRAINING_LAGS = tuple(7 * weeks for weeks in (6, 13, 17, 24))
# Sentinel for any return time beyond the 90-day horizon.
NO_RETURN = LOST_AFTER_DAYS + 1


@dataclass(frozen=True)
class ReturnTimeModel:
    """Weibull survival regression for the median return time, which minimises absolute error."""

    log_median: LinearScore

    @classmethod
    def fit(cls, training_cases: DataFrame) -> "ReturnTimeModel":
        """Fit the model to ``wait_days``. Rows where ``returned`` is 0 are right-censored."""
        inputs = Inputs.fit(training_cases, ACTIVITY_FEATURES)
        uncensored = training_cases.where(col("returned") == 1)
        min_wait, max_wait = uncensored.agg(
            F.min("wait_days"), F.max("wait_days")
        ).first()
        if min_wait == max_wait or not inputs.means:
            return cls(LinearScore(inputs, math.log(max_wait or NO_RETURN)))
        regression = AFTSurvivalRegression(
            labelCol="wait_days", censorCol="returned", tol=1e-4
        )
        model = regression.fit(training_cases.withColumn("features", inputs.vector()))
        intercept = model.intercept + model.scale * math.log(math.log(2))
        return cls(
            LinearScore(inputs, intercept, model.coefficients.toArray().tolist())
        )

    def predicted_days(self) -> Column:
        return least(greatest(exp(self.log_median.value()), lit(1.0)), lit(NO_RETURN))


def return_cases(calendars: DataFrame, as_of: date) -> tuple[DataFrame, DataFrame]:
    """Return training cases censored at ``as_of``, and that day's cases with ``actual_days``."""
    cutoffs = [as_of - timedelta(lag) for lag in (0, *TRAINING_LAGS)]
    cases = checkpoint(activity_cases(calendars, cutoffs))
    wait_days = datediff("next_day", "cutoff")
    observed_days = least(datediff(lit(as_of), "cutoff"), lit(LOST_AFTER_DAYS))
    outcomes = {
        "wait_days": least(wait_days, observed_days).cast("double"),
        "returned": when(wait_days <= observed_days, 1.0).otherwise(0.0),
    }
    training = cases.where(col("cutoff") < as_of).withColumns(outcomes).drop("next_day")
    current = cases.where(col("cutoff") == as_of)
    return training, current.withColumn("actual_days", least(wait_days, lit(NO_RETURN)))
