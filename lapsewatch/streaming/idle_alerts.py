"""Alerts for shippers who have been idle for 90 days."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, date_add, when

from lapsewatch.dates import DayWindow
from lapsewatch.functions.risk import LOST_AFTER_DAYS
from lapsewatch.operators.activity import active_day_rows
from lapsewatch.sources.keyed_table import KeyedTable
from lapsewatch.sources.location import Location
from lapsewatch.streaming.clocked import CalendarJob

KEYS = ["shipper_id", "last_day"]
SCHEMA = (
    "shipper_id bigint, last_day date, alert_day date, returned_on date, raised boolean"
)


class IdleAlerts(CalendarJob):
    """Raises, closes and retracts alerts in a stored table.

    Each shipper's ongoing idle period is stored with its alert day, so advancing the clock raises
    due alerts without any message from that shipper. A new message causes the shipper's idle
    periods to be recomputed from its activity calendar.
    """

    def __init__(self, root: Location, last_day: date = date.max) -> None:
        super().__init__(root, KeyedTable(root / "alerts", SCHEMA, KEYS), last_day)

    def apply(self, batch: DataFrame, clock: date) -> None:
        idle_df = _find_long_or_open_idle_periods(batch)
        retracted_df = self.table.matching(batch, ["shipper_id"]).join(
            idle_df, KEYS, "left_anti"
        )
        due_df = self.table.where(DayWindow(self.clock, clock).holds(col("alert_day")))
        updates_df = idle_df.unionByName(
            due_df.drop("raised").join(batch, "shipper_id", "left_anti")
        )
        alerts_df = updates_df.withColumn("raised", col("alert_day") <= clock)
        self.table.upsert(alerts_df, deletes=retracted_df, clock=str(clock))

    def read(self) -> DataFrame:
        """Return the raised alerts. Alerts with a non-null ``returned_on`` are closed."""
        returned_on = when(col("returned_on") <= self.clock, col("returned_on"))
        alerts_df = self.table.read().where("raised").drop("raised")
        return alerts_df.withColumn("returned_on", returned_on)


def _find_long_or_open_idle_periods(calendars: DataFrame) -> DataFrame:
    """Return the idle periods that reached their alert day or are still ongoing."""
    idle_df = active_day_rows(calendars).select(
        "shipper_id",
        col("day").alias("last_day"),
        date_add("day", LOST_AFTER_DAYS + 1).alias("alert_day"),
        col("next_day").alias("returned_on"),
    )
    return idle_df.where(coalesce("returned_on", "alert_day") >= col("alert_day"))
