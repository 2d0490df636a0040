"""Uplift model that predicts the probability of returning with and without a contact.

A single logistic regression is fitted on the treatment and holdout groups. Treatment terms are zero
for held-out cases, so the two predictions share all other terms and their difference is stable.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, lower, struct, to_date, trim, when

from lapsewatch.models.features import (
    FEATURE_DESCRIPTIONS,
    with_account_features,
    with_activity_features,
)
from lapsewatch.models.linear import LinearScore, fit_log_odds
from lapsewatch.sources.scratch import checkpoint

CHANNELS = ("call", "sms", "push", "voucher")
SIGNUP_CHANNELS = ("app_store", "field_sales", "promotion", "referral")
# Features that interact with the treatment, in addition to the contact and signup channels.
MODERATORS = ("silence", "active_quarter", "verified")


@dataclass(frozen=True)
class UpliftModel:
    log_odds: LinearScore

    @classmethod
    def fit(cls, cases: DataFrame) -> "UpliftModel":
        """Fit the model on labelled cases from :func:`with_case_features`."""
        terms = _regression_terms(contacted=~col("held_out"))
        training = checkpoint(cases.withColumns(terms))
        return cls(fit_log_odds(training, [*FEATURE_DESCRIPTIONS, *terms], "returned"))

    def predict(self, cases: DataFrame) -> DataFrame:
        """Add the return probabilities ``p_contacted`` (for the case's channel) and ``p_held``."""
        for name, contacted in (("p_contacted", True), ("p_held", False)):
            scenario = cases.withColumns(_regression_terms(lit(contacted)))
            cases = scenario.select(*cases.columns, self.log_odds.chance().alias(name))
        return cases


def with_case_features(
    cases: DataFrame, calendars: DataFrame, users: DataFrame
) -> DataFrame:
    """Add point-in-time shipper features to outreach cases, as of ``outreach_day``."""
    with_cutoff = cases.join(calendars, "shipper_id").withColumn(
        "cutoff", col("outreach_day")
    )
    earliest_signup = F.min(
        struct(to_date("updated_at").alias("day"), "signup_channel")
    )
    signups = (
        users.dropna(subset=["updated_at", "signup_channel"])
        .groupBy(col("user_id").alias("shipper_id"))
        .agg(earliest_signup.alias("signup"))
    )
    known_signup = when(
        col("signup.day") <= col("cutoff"), col("signup.signup_channel")
    )
    features = with_account_features(with_activity_features(with_cutoff), users)
    return features.join(signups, "shipper_id", "left").withColumn(
        "signup", known_signup
    )


def _regression_terms(contacted: Column) -> dict[str, Column]:
    channel = lower(trim("channel"))
    flags = {f"by_{name}": channel == name for name in CHANNELS}
    flags |= {
        f"from_{name}": col("signup").eqNullSafe(name) for name in SIGNUP_CHANNELS
    }
    indicators = {name: flag.cast("double") for name, flag in flags.items()}
    effects = {
        "any": lit(1.0),
        **indicators,
        **{name: col(name) for name in MODERATORS},
    }
    treatment = contacted.cast("double")
    return indicators | {
        f"contact_{name}": value * treatment for name, value in effects.items()
    }
