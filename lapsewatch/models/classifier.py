"""Predict the probability of a 90-day lapse and explain it with feature contributions."""

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, posexplode, sort_array, struct, when

from lapsewatch.functions.risk import LOST_AFTER_DAYS
from lapsewatch.models.features import (
    FEATURE_DESCRIPTIONS,
    activity_cases,
    with_account_features,
)
from lapsewatch.models.linear import LinearScore, fit_log_odds
from lapsewatch.operators.evaluation import has_lapsed
from lapsewatch.sources.scratch import checkpoint

# Training cutoff lags in days. Each is at least 90, the time needed to observe the label.
TRAINING_LAGS = tuple(LOST_AFTER_DAYS + offset for offset in (0, 30, 60, 90))


@dataclass(frozen=True)
class LapseClassifier:
    """Logistic regression. The log-odds are linear, so feature contributions are exact."""

    log_odds: LinearScore

    @classmethod
    def fit(cls, train_df: DataFrame) -> "LapseClassifier":
        return cls(fit_log_odds(train_df, FEATURE_DESCRIPTIONS, "lapsed"))

    def predict(self, cases: DataFrame) -> DataFrame:
        return cases.withColumn("p_lapse", self.log_odds.chance())

    def explain(self, cases: DataFrame, n_reasons: int = 3) -> DataFrame:
        """Return each case's top ``n_reasons`` features by absolute log-odds contribution."""
        contributions = self.log_odds.contributions()

        def build_reason(feature: str) -> Column:
            contribution = contributions.get(feature, lit(0.0))
            return struct(
                (-F.abs(contribution)).alias("weakness"),
                lit(feature).alias("feature"),
                lit(FEATURE_DESCRIPTIONS[feature]).alias("reason"),
                col(feature).alias("feature_value"),
                contribution.alias("contribution"),
            )

        top_reasons = F.slice(
            sort_array(array(*map(build_reason, FEATURE_DESCRIPTIONS))), 1, n_reasons
        )
        impact = col("contribution")
        effect = when(impact > 0, "raises").when(impact < 0, "lowers").otherwise("none")
        case_columns = ["shipper_id", "cutoff", "p_lapse"]
        return (
            self.predict(cases)
            .select(*case_columns, posexplode(top_reasons).alias("index", "why"))
            .select(*case_columns, (col("index") + 1).alias("reason_rank"), "why.*")
            .withColumnRenamed("cutoff", "as_of")
            .withColumn("effect", effect)
            .drop("weakness")
        )


def lapse_cases(
    calendars: DataFrame, users: DataFrame, as_of: date
) -> tuple[DataFrame, DataFrame]:
    """Return training cases with labels known by ``as_of``, and the cases to score at ``as_of``.

    For scoring cases, ``lapsed`` is valid only if the calendars extend 90 days past ``as_of``.
    """
    cutoffs = [as_of - timedelta(lag) for lag in (0, *TRAINING_LAGS)]
    cases = with_account_features(activity_cases(calendars, cutoffs), users)
    cases = checkpoint(
        cases.withColumn("lapsed", has_lapsed(col("next_day"), col("cutoff")))
    )
    return cases.where(col("cutoff") < as_of), cases.where(col("cutoff") == as_of)
