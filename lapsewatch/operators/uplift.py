"""Outreach uplift, measured against a holdout group of shippers selected but not contacted."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, nvl, sqrt, struct, try_divide

from lapsewatch.functions.days import days_up_to, first_day_after
from lapsewatch.operators.evaluation import has_lapsed
from lapsewatch.operators.scoring import filter_at_risk, score_calendars

# Attribution window: a posting within this many days after a contact counts as a response.
RESPONSE_DAYS = 30
UNKNOWN_CHANNEL = "unknown"


def build_outreach_cases(
    outreach_log: DataFrame, calendars: DataFrame, as_of: date
) -> DataFrame:
    """Return the first at-risk entry of each idle period, and whether the shipper ``returned``.

    Only entries whose outcome is known by ``as_of`` are included. Same-day ties prefer a contact
    over a holdout, then the first channel by name.
    """
    day = col("outreach_day")
    next_day = first_day_after(col("days"), day)
    arm = struct("held_out", nvl("channel", lit(UNKNOWN_CHANNEL)).alias("channel"))
    # Deduplicate by shipper and day first, so bulk pushes to one shipper do not skew the join.
    assignments = (
        outreach_log.where(
            col("held_out").isNotNull() & (day <= as_of - timedelta(RESPONSE_DAYS))
        )
        .groupBy("shipper_id", day)
        .agg(F.min(arm).alias("arm"))
        .join(calendars, "shipper_id")
        .withColumn("returned", ~has_lapsed(next_day, day, RESPONSE_DAYS))
        .withColumn("days", days_up_to(col("days"), day))
    )
    case = struct(day, "arm.held_out", "arm.channel", "risk_code", "returned")
    idle_periods = filter_at_risk(score_calendars(assignments, day)).groupBy(
        "shipper_id", "last_day"
    )
    return idle_periods.agg(F.min(case).alias("case")).select("shipper_id", "case.*")


def compute_uplift_by_segment(cases: DataFrame) -> DataFrame:
    """Compute the contacted minus holdout return rate by channel, by risk code and overall."""
    segments = "stack(3, 'channel', channel, 'code', string(risk_code), 'total', 'all')"
    held_out = col("held_out")
    returned = col("returned")
    conditions = {
        "n_contacted": ~held_out,
        "n_held": held_out,
        "back_contacted": ~held_out & returned,
        "back_held": held_out & returned,
    }

    def rate(arm: str) -> Column:
        return try_divide(f"back_{arm}", f"n_{arm}")

    variance = sum(
        rate(arm) * (1 - rate(arm)) / col(f"n_{arm}") for arm in ("contacted", "held")
    )
    return (
        cases.selectExpr(f"{segments} AS (grain, segment)", "held_out", "returned")
        .groupBy("grain", "segment")
        .agg(
            *(count_if(condition).alias(name) for name, condition in conditions.items())
        )
        .withColumns(
            {"uplift": rate("contacted") - rate("held"), "std_error": sqrt(variance)}
        )
    )
