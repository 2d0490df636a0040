"""Risk exposure and outreach targeting by region, lane, freight value and linked accounts."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from lapsewatch.operators import accounts, activity, linking, outreach, scoring
from lapsewatch.queries.marketplace import AS_OF, read_calendars, read_scores
from lapsewatch.sources.tables import read_table

CALLS_PER_PROVINCE = 20
HOLDOUT_SEED = "outreach-control"


def risk_rollup_by_region(
    spark: SparkSession, sf_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Roll up risk code counts and mean loss by city, by province and overall."""
    return outreach.region_rollup(_read_regional_scores(spark, sf_dir, as_of))


def top_at_risk_by_province(
    spark: SparkSession, sf_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Build a call list of the top 20 at-risk shippers per province by offered freight."""
    freight = activity.offered_freight(read_table(spark, sf_dir, "cargo_msgs"), as_of)
    return outreach.call_list(
        _read_regional_scores(spark, sf_dir, as_of), freight, CALLS_PER_PROVINCE
    )


def lane_risk_exposure(
    spark: SparkSession, sf_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Compute the share of each lane's cargo messages posted by currently at-risk shippers."""
    messages = read_table(spark, sf_dir, "cargo_msgs")
    return outreach.lane_exposure(messages, read_scores(spark, sf_dir, as_of), as_of)


def recency_frequency_segments(
    spark: SparkSession, sf_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Assign recency, frequency and freight value (RFM) grades to identify high-value shippers."""
    freight = activity.offered_freight(read_table(spark, sf_dir, "cargo_msgs"), as_of)
    return outreach.rfm_segments(read_calendars(spark, sf_dir, as_of), freight)


def risk_holdout_sample(
    spark: SparkSession, sf_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return at-risk shippers, flagging a deterministic 10% holdout that is not contacted."""
    holdout = outreach.in_holdout(col("shipper_id"), HOLDOUT_SEED).alias("holdout")
    at_risk = scoring.filter_at_risk(read_scores(spark, sf_dir, as_of))
    return at_risk.select("shipper_id", "risk_code", holdout)


def linked_account_idle_days(
    spark: SparkSession, sf_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Compute idle days per linked account group, so an account switch is not seen as a lapse."""
    users = read_table(spark, sf_dir, "user_info")
    return linking.group_idle_days(users, read_calendars(spark, sf_dir, as_of), as_of)


def _read_regional_scores(spark: SparkSession, folder: str, as_of: date) -> DataFrame:
    users = read_table(spark, folder, "user_info")
    return accounts.with_region(read_scores(spark, folder, as_of), users)
