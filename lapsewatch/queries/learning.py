"""Queries that fit models to the typed activity log."""

from dataclasses import asdict
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from lapsewatch.dates import DayWindow
from lapsewatch.models.classifier import LapseClassifier, lapse_cases
from lapsewatch.models.clusters import cluster_gap_profiles
from lapsewatch.models.dropout import fit_dropout_model, repeat_statistics
from lapsewatch.models.features import RECENT_DAYS
from lapsewatch.models.hazards import first_lapses, hazard_ratios
from lapsewatch.models.mixture import fit_activity_rate_mixture
from lapsewatch.models.return_time import ReturnTimeModel, return_cases
from lapsewatch.operators.activity import freight_excluding_outliers, shipper_calendars
from lapsewatch.operators.profiles import gap_profiles
from lapsewatch.queries.marketplace import (
    AS_OF,
    backtest_cutoff,
    past_year_window,
    read_calendars,
)
from lapsewatch.sources.scratch import checkpoint
from lapsewatch.sources.tables import read_table


def gap_mixture_fit(spark: SparkSession, sf_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Fit a three-class mixture and return each class's weight and daily posting probability."""
    return fit_activity_rate_mixture(_read_calendars_in_log_range(spark, sf_dir, as_of))


def alive_probability(
    spark: SparkSession, sf_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return each poster's probability of still being a customer, with dropout model parameters."""
    statistics = checkpoint(
        repeat_statistics(_read_calendars_in_log_range(spark, sf_dir, as_of), as_of)
    )
    model = fit_dropout_model(statistics)
    parameters = {name: lit(value) for name, value in asdict(model).items()}
    return statistics.withColumns({**parameters, "p_alive": model.p_alive()})


def rhythm_clusters(spark: SparkSession, sf_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Cluster shippers by gap profile into daily, weekly and occasional posters."""
    return cluster_gap_profiles(gap_profiles(read_calendars(spark, sf_dir, as_of)))


def lapse_classifier(
    spark: SparkSession, sf_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return predicted lapse probabilities and actual outcomes from a 90-day backtest."""
    model, cases = _train_classifier(spark, sf_dir, as_of, backtest_cutoff(as_of))
    return model.predict(cases).select("shipper_id", "idle_days", "lapsed", "p_lapse")


def lapse_model_explanations(
    spark: SparkSession, sf_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """List and describe the top three contributors to each shipper's current lapse probability."""
    model, cases = _train_classifier(spark, sf_dir, as_of, cutoff=as_of)
    return model.explain(cases)


def expected_freight_loss(
    spark: SparkSession, sf_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Multiply each shipper's lapse probability by its 90-day freight, excluding price outliers."""
    model, cases = _train_classifier(spark, sf_dir, as_of, cutoff=as_of)
    predictions = model.predict(cases).select("shipper_id", "p_lapse")
    is_recent = DayWindow.ending(as_of, RECENT_DAYS).holds(col("post_day"))
    freight = freight_excluding_outliers(
        read_table(spark, sf_dir, "cargo_msgs").where(is_recent), as_of
    )
    expected_loss = col("p_lapse") * col("plausible_cents")
    return predictions.join(freight, "shipper_id").withColumn(
        "expected_loss_cents", expected_loss
    )


def return_time_model(
    spark: SparkSession, sf_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return predicted and actual days until the next posting from a 90-day backtest."""
    training, cases = return_cases(
        read_calendars(spark, sf_dir, as_of), backtest_cutoff(as_of)
    )
    predicted_days = (
        ReturnTimeModel.fit(training).predicted_days().alias("predicted_days")
    )
    return cases.select("shipper_id", "actual_days", predicted_days)


def lapse_hazard_ratios(
    spark: SparkSession, sf_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Estimate first-lapse hazard ratios for sign-up channel and identity verification."""
    users = read_table(spark, sf_dir, "user_info")
    return hazard_ratios(
        first_lapses(_read_calendars_in_log_range(spark, sf_dir, as_of), users, as_of)
    )


def _read_calendars_in_log_range(
    spark: SparkSession, folder: str, as_of: date
) -> DataFrame:
    """Build calendars, excluding dates that fall outside the log's range due to clock skew."""
    messages = read_table(spark, folder, "cargo_msgs")
    return shipper_calendars(
        messages.where(past_year_window(as_of).holds(col("post_day"))), as_of
    )


def _train_classifier(
    spark: SparkSession, folder: str, as_of: date, cutoff: date
) -> tuple[LapseClassifier, DataFrame]:
    """Train the classifier as of ``cutoff`` and return it with the cases to score on that date."""
    users = read_table(spark, folder, "user_info")
    training, cases = lapse_cases(read_calendars(spark, folder, as_of), users, cutoff)
    return LapseClassifier.fit(training), cases
