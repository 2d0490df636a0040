"""Outreach reports built from risk scores for account, regional and route managers."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    grouping,
    lit,
    pmod,
    row_number,
    size,
    unix_date,
    when,
    xxhash64,
)

from lapsewatch.functions.risk import RISK_CODE_THRESHOLDS
from lapsewatch.operators.grading import with_grades
from lapsewatch.operators.scoring import filter_at_risk


def region_rollup(scores: DataFrame) -> DataFrame:
    """Roll up scores with region columns to code counts and mean loss by city, province and total."""
    code_counts = (
        count_if(col("risk_code") == c).alias(f"n_code{c}")
        for c in RISK_CODE_THRESHOLDS
    )
    grain = when(grouping("province") == 1, "total")
    grain = grain.when(grouping("city_code") == 1, "province").otherwise("city")
    summary = scores.rollup("province", "city_code").agg(
        grain.alias("grain"),
        count("*").alias("n_scored"),
        *code_counts,
        avg("loss_milli").alias("mean_loss_milli"),
    )
    labelled = summary.fillna("all", ["province", "city_code"])
    return labelled.select("grain", *labelled.drop("grain").columns)


def call_list(scores: DataFrame, freight: DataFrame, top_n: int) -> DataFrame:
    """Return the ``top_n`` at-risk shippers by freight value in each province.

    Spark limits each partition to its own top rows before shuffling by province, so a skewed
    province is never sorted in full.
    """
    rank_window = Window.partitionBy("province").orderBy(
        desc("freight_cents"), "shipper_id"
    )
    return (
        filter_at_risk(scores)
        .join(freight, "shipper_id")
        .withColumn("call_order", row_number().over(rank_window))
        .where(col("call_order") <= top_n)
        .select(
            "province",
            "call_order",
            "shipper_id",
            "freight_cents",
            "loss_milli",
            "risk_code",
        )
    )


def lane_exposure(messages: DataFrame, scores: DataFrame, as_of: date) -> DataFrame:
    """Count total and at-risk postings and shippers per route."""
    shipper_routes = (
        messages.where(col("post_day") <= as_of)
        .dropna(subset=["msg_id", "shipper_id", "from_city", "to_city"])
        .groupBy("from_city", "to_city", "shipper_id")
        .agg(count_distinct("msg_id").alias("n_msgs"))
    )
    msgs_at_risk = F.sum(when(col("risk_code").isNotNull(), col("n_msgs")).otherwise(0))
    # Pre-aggregation limits join skew: even a high-volume shipper has only one row per route.
    return (
        shipper_routes.join(
            filter_at_risk(scores).select("shipper_id", "risk_code"),
            "shipper_id",
            "left",
        )
        .groupBy("from_city", "to_city")
        .agg(
            F.sum("n_msgs").alias("n_msgs"),
            count("*").alias("n_shippers"),
            msgs_at_risk.alias("at_risk_msgs"),
            count("risk_code").alias("at_risk_shippers"),
            (msgs_at_risk / F.sum("n_msgs")).alias("at_risk_share"),
        )
    )


def rfm_segments(calendars: DataFrame, freight: DataFrame) -> DataFrame:
    """Grade every poster from 1 to 5 on recency, frequency and offered freight."""
    activity = calendars.select(
        "shipper_id",
        array_max("days").alias("last_day"),
        size("days").cast("bigint").alias("n_days"),
    )
    measures = {
        "recency_grade": unix_date("last_day"),
        "frequency_grade": col("n_days"),
        "value_grade": col("freight_cents"),
    }
    return with_grades(activity.join(freight, "shipper_id"), measures)


def in_holdout(key: Column, seed: str, num_buckets: int = 10) -> Column:
    """Flag about 1 in ``num_buckets`` keys as holdout, by a deterministic hash of seed and key."""
    return pmod(xxhash64(lit(seed), key), num_buckets) == 0
