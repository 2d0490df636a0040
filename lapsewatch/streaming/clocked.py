"""Date-dependent streaming jobs that derive the current date from their input's delivery days."""

from abc import abstractmethod
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from lapsewatch.dates import to_date
from lapsewatch.functions.days import collect_calendar
from lapsewatch.sources.keyed_table import KeyedTable
from lapsewatch.sources.location import Location
from lapsewatch.streaming.job import StreamJob

INITIAL_CLOCK = date(1970, 1, 1)


class ClockedJob(StreamJob):
    """A job with a logical clock: the latest delivery day seen, capped at ``last_day``.

    Client clocks can be wrong. Dates later than the job's clock are retained, but take effect only
    once the clock reaches them.
    """

    # Schema of a pre-aggregated batch, excluding ``dt`` (each row's latest delivery day). Rows with
    # a null in any of these columns only advance the clock.
    batch_schema: str

    def __init__(
        self, root: Location, table: KeyedTable, last_day: date = date.max
    ) -> None:
        super().__init__(root)
        self.table = table
        self.last_day = last_day

    @property
    def clock(self) -> date:
        return to_date(self.table.progress.get("clock", INITIAL_CLOCK))

    @abstractmethod
    def apply(self, batch: DataFrame, clock: date) -> None:
        """Commit a possibly empty batch and any updates now due, together with ``clock``."""

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        max_dt = batch.agg(F.max("dt")).first()[0] or INITIAL_CLOCK
        self.apply(
            batch.drop("dt").dropna(), max(self.clock, min(max_dt, self.last_day))
        )

    def advance_clock(self, day: date) -> None:
        """Advance the clock to ``day`` without new input. Call between runs."""
        if (clock := min(day, self.last_day)) > self.clock:
            self.apply(
                self.root.spark.createDataFrame([], self.batch_schema).limit(0), clock
            )


class CalendarJob(ClockedJob):
    """A job whose batches contain the full activity calendar of each shipper with new messages.

    Spark's state store holds one calendar per shipper, so late-arriving days are merged in order.
    """

    output_mode = "update"
    batch_schema = "shipper_id bigint, days array<date>"

    def transform(self, source: DataFrame) -> DataFrame:
        day = when(col("post_day") <= self.last_day, col("post_day"))
        return source.groupBy("shipper_id").agg(
            collect_calendar(day).alias("days"), F.max("dt").alias("dt")
        )
