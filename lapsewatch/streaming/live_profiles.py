"""Incrementally update gap profiles from the message stream."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_max, col, lit, size, when

from lapsewatch.dates import DayWindow
from lapsewatch.functions.days import days_up_to, first_day_after
from lapsewatch.operators.profiles import (
    BUCKETS_TYPE,
    from_nested,
    gap_profiles,
    to_nested,
)
from lapsewatch.operators.scoring import score_profiles
from lapsewatch.sources.keyed_table import KeyedTable
from lapsewatch.sources.location import Location
from lapsewatch.streaming.clocked import CalendarJob

SCHEMA = f"shipper_id bigint, last_day date, buckets {BUCKETS_TYPE}, due_on date, kept array<date>"


class LiveProfiles(CalendarJob):
    """Maintains a profile table matching a full rebuild as of the clock date, even with late data.

    Only profiles affected by a batch are upserted. An activity calendar with a day after the clock
    date is stored with its profile, which is recomputed when the clock reaches that day.
    """

    def __init__(self, root: Location, last_day: date = date.max) -> None:
        super().__init__(
            root, KeyedTable(root / "profiles", SCHEMA, ["shipper_id"]), last_day
        )

    def apply(self, batch: DataFrame, clock: date) -> None:
        due = self.table.where(DayWindow(self.clock, clock).holds(col("due_on")))
        due_not_in_batch = due.join(batch, "shipper_id", "left_anti").select(
            "shipper_id", "kept"
        )
        days, as_of = col("days"), lit(clock)
        calendars = batch.union(due_not_in_batch).select(
            "shipper_id",
            days_up_to(days, as_of).alias("days"),
            first_day_after(days, as_of).alias("due_on"),
            when(array_max(days) > as_of, days).alias("kept"),
        )
        self.table.upsert(
            to_nested(gap_profiles(calendars)).drop("days"), clock=str(clock)
        )

    def read(self) -> DataFrame:
        return self.table.read().dropna(subset="last_day").drop("due_on", "kept")

    def scores(self, as_of: date) -> DataFrame:
        """Score the stored profiles that have gaps."""
        return score_profiles(
            from_nested(self.read().where(size("buckets") > 0)), as_of
        )
