"""Exact streaming counts of rows, distinct messages and distinct shippers per posting day."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, lit, posexplode_outer, struct, when

from lapsewatch.dates import to_date
from lapsewatch.sources.day_table import DayPartitionedTable
from lapsewatch.sources.keyed_table import KeyedTable
from lapsewatch.sources.location import Location
from lapsewatch.sources.scratch import cached
from lapsewatch.sources.sinks import append_batch, read_batches
from lapsewatch.sources.tables import MESSAGE_SCHEMA
from lapsewatch.streaming.job import (
    GRACE_DAYS,
    StreamJob,
    is_batch_committed,
    is_on_time,
)

MEASURES = ("n_rows", "n_msgs", "n_shippers")
COUNTS_SCHEMA = "post_day date, n_rows bigint, n_msgs bigint, n_shippers bigint"
# Values of the ``kind`` column: the two ID types that are counted.
MESSAGE, SHIPPER = 0, 1
ID_KEY = ["post_day", "kind", "id"]
ID_SCHEMA = "post_day date, kind int, id bigint"


class DailyActivity(StreamJob):
    """Counts each day's on-time messages until the day closes and writes the rest to a side output.

    A day closes once a message posted after its grace period has been counted. Rows that are not on
    time never close a day, so incorrect client clocks are harmless. As long as files arrive in
    delivery-day order, no on-time message arrives after its day has closed.

    Deduplication state holds IDs for open days only. Each batch reads the IDs for its own days and
    appends the new ones. They are stored in a table because watermarked state is several times
    slower per message and would silently drop late rows.
    """

    def __init__(self, root: Location) -> None:
        super().__init__(root)
        self._counts = KeyedTable(root / "counts", COUNTS_SCHEMA, ["post_day"])
        self._open_ids = DayPartitionedTable(root / "open_ids", ID_SCHEMA, "post_day")

    def transform(self, source: DataFrame) -> DataFrame:
        message = struct("*").alias("message")
        return source.select("post_day", is_on_time().alias("timely"), message)

    def condense(self, batch: DataFrame) -> DataFrame:
        """Aggregate to one row per day and ID, plus one per distinct ``uncounted`` message."""
        is_countable = col("timely") & ~self._is_closed()
        ids = when(is_countable, array("message.msg_id", "message.shipper_id"))
        exploded_df = batch.select(
            "post_day",
            posexplode_outer(ids).alias("kind", "id"),
            when(~is_countable, col("message")).alias("uncounted"),
        )
        return exploded_df.groupBy(*ID_KEY, "uncounted").agg(count("*").alias("n_rows"))

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        uncounted_df = batch.where(col("kind").isNull()).select("uncounted.*", "n_rows")
        append_batch(uncounted_df, self.root / "set_aside", batch_id)
        incoming_ids = batch.where(col("kind").isNotNull()).drop("uncounted")
        if latest_day := incoming_ids.agg(F.max("post_day")).first()[0]:
            self._count(incoming_ids, latest_day, batch_id)
        self._open_ids.drop_before(self._first_open_day())

    def read(self) -> DataFrame:
        return self._counts.read().withColumn("is_closed", self._is_closed())

    def read_set_aside(self) -> DataFrame:
        """Return the uncounted messages, with their occurrences per batch in ``n_rows``."""
        return read_batches(self.root / "set_aside", f"{MESSAGE_SCHEMA}, n_rows bigint")

    def read_state(self) -> DataFrame:
        """Return the IDs stored for deduplication."""
        return self._open_ids.read()

    def _count(self, incoming_ids: DataFrame, latest_day: date, batch_id: int) -> None:
        """Update the counts from a batch's IDs and store the new IDs for days that remain open."""
        day = col("post_day")
        grace = timedelta(GRACE_DAYS)
        prev_cutoff = self._first_open_day()
        cutoff = max(prev_cutoff, latest_day - grace)
        # Days that open and close within this batch need no state lookup or update.
        is_batch_local = (day > str(prev_cutoff + grace)) & (day < str(cutoff))
        stateless_ids = incoming_ids.where(is_batch_local).withColumn(
            "is_new", lit(True)
        )
        stateful_ids = incoming_ids.where(~is_batch_local)
        stored_ids = self._open_ids.on_days_of(stateful_ids).withColumn(
            "is_new", lit(False)
        )
        with cached(
            stateful_ids.join(stored_ids, ID_KEY, "left").fillna(True, "is_new")
        ) as ids:
            # Commit counts first: once an ID is stored, a replayed batch treats it as a duplicate.
            if not is_batch_committed(self._counts, batch_id):
                totals_df = _increment_counts(
                    self._counts.read(), ids.unionByName(stateless_ids)
                )
                self._counts.replace(
                    totals_df, batch=batch_id, first_open_day=str(cutoff)
                )
            self._open_ids.append(
                ids.where(col("is_new") & ~self._is_closed()).select(ID_KEY)
            )

    def _first_open_day(self) -> date:
        return to_date(self._counts.progress.get("first_open_day", date.min))

    def _is_closed(self) -> Column:
        return col("post_day") < str(self._first_open_day())


def _increment_counts(counts: DataFrame, ids: DataFrame) -> DataFrame:
    is_message = col("kind") == MESSAGE
    is_new = col("is_new").cast("bigint")
    increments_df = ids.select(
        "post_day",
        when(is_message, col("n_rows")).alias("n_rows"),
        when(is_message, is_new).alias("n_msgs"),
        when(col("kind") == SHIPPER, is_new).alias("n_shippers"),
    )
    agg_exprs = (F.sum(measure).alias(measure) for measure in MEASURES)
    return counts.unionByName(increments_df).groupBy("post_day").agg(*agg_exprs)
