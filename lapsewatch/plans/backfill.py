"""Backfill the score history table."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame

from lapsewatch.operators.activity import shipper_calendars
from lapsewatch.operators.history import score_on_dates
from lapsewatch.sources.location import Location
from lapsewatch.sources.sinks import replace_partitions


def backfill_scores(
    messages: DataFrame, dates: Collection[date], table: str | Location
) -> DataFrame:
    """Overwrite the ``as_of`` partitions for ``dates`` with new scores and return the full table."""
    scores = score_on_dates(shipper_calendars(messages, max(dates)), dates)
    output = scores.select(
        "as_of", "shipper_id", "idle_days", "loss_milli", "risk_code"
    )
    # Every task holds every date, so rebalance by date to avoid writing many small files.
    return replace_partitions(
        output.hint("rebalance", "as_of"), table, "as_of", set(map(str, dates))
    )
