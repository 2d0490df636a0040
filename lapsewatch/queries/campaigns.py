"""Queries for outreach campaign runs, response tracking and uplift measurement."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, unix_date

from lapsewatch.dates import weekly_dates
from lapsewatch.models.uplift import UpliftModel, with_case_features
from lapsewatch.operators.uplift import (
    RESPONSE_DAYS,
    build_outreach_cases,
    compute_uplift_by_segment,
)
from lapsewatch.plans.campaign import OutreachLedger
from lapsewatch.queries.marketplace import AS_OF, backtest_cutoff, read_calendars
from lapsewatch.sources.scratch import checkpoint, new_workspace
from lapsewatch.sources.tables import read_table
from lapsewatch.streaming import responses
from lapsewatch.streaming.replay import replay_tables

CAMPAIGN_WEEKS = 13


def outreach_campaign_run(
    spark: SparkSession, sf_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Queue at-risk shippers not lost or in cooldown over 13 weekly runs and return the ledger."""
    table_names = ("cargo_msgs", "user_info", "lost_users", "outreach_log")
    ledger = OutreachLedger(new_workspace(spark, "ledger"))
    ledger.run(
        weekly_dates(as_of, CAMPAIGN_WEEKS),
        *(read_table(spark, sf_dir, n) for n in table_names)
    )
    return ledger.read()


def outreach_uplift(spark: SparkSession, sf_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Compute return-rate uplift of contacted over holdout shippers, by channel and risk code."""
    outreach_log = read_table(spark, sf_dir, "outreach_log")
    return compute_uplift_by_segment(
        build_outreach_cases(outreach_log, read_calendars(spark, sf_dir, as_of), as_of)
    )


def outreach_uplift_model(
    spark: SparkSession, sf_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Predict recent cases' return probability with and without contact in a 90-day backtest."""
    calendars = checkpoint(read_calendars(spark, sf_dir, as_of))
    cases = build_outreach_cases(
        read_table(spark, sf_dir, "outreach_log"), calendars, as_of
    )
    cases = checkpoint(
        with_case_features(cases, calendars, read_table(spark, sf_dir, "user_info"))
    )
    outreach_day = col("outreach_day")
    cutoff = backtest_cutoff(as_of)
    model = UpliftModel.fit(
        cases.where(outreach_day <= cutoff - timedelta(RESPONSE_DAYS))
    )
    predictions = model.predict(cases.where(outreach_day > cutoff))
    return predictions.select(
        "shipper_id", outreach_day, "held_out", "returned", "p_contacted", "p_held"
    )


def stream_outreach_responses(
    spark: SparkSession, sf_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Replay both streams and label each contact as answered, superseded, expired or open."""
    job = responses.OutreachResponses(new_workspace(spark, "responses"), last_day=as_of)
    inputs = {name: read_table(spark, sf_dir, name) for name in responses.INPUTS}
    replay_tables(job, inputs, unix_date("dt"))
    job.advance_clock(as_of)
    return job.read()
