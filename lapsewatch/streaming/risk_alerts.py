"""An append-only feed of risk-code changes."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, greatest, lit, when

from lapsewatch.operators import live_codes
from lapsewatch.sources.keyed_table import KeyedTable
from lapsewatch.sources.location import Location, ManagedFolder
from lapsewatch.sources.scratch import cached
from lapsewatch.sources.sinks import read_batches
from lapsewatch.streaming.clocked import ClockedJob
from lapsewatch.streaming.job import GRACE_DAYS, is_on_time

FEED_SCHEMA = "shipper_id bigint, change_no int, changed_on date, old_code int, new_code int, loss_milli int"


class RiskAlerts(ClockedJob):
    """Emits each change to a shipper's risk code exactly once, sequenced by ``change_no``.

    A shipper's code for a day is scored from the on-time messages delivered by the end of that
    day. A change is emitted as soon as it is final. A new posting clears the code, so that change
    is emitted immediately. Any other change waits until the clock has advanced past its day,
    because a posting may still arrive. The codes are therefore independent of how a day is split
    into micro-batches.

    Messages that are not on time only advance the clock, which bounds the state size per shipper.
    """

    batch_schema = "shipper_id bigint, day date, known_on date"

    def __init__(self, root: Location) -> None:
        super().__init__(
            root, KeyedTable(root / "state", live_codes.STATE_SCHEMA, ["shipper_id"])
        )

    def transform(self, source: DataFrame) -> DataFrame:
        return source.select("shipper_id", "post_day", "dt")

    def condense(self, batch: DataFrame) -> DataFrame:
        # Rows with a dt before the clock date count as delivered now and may miss the grace period.
        known_on = greatest("dt", lit(self.clock))
        is_eligible = is_on_time() & (datediff(known_on, "post_day") <= GRACE_DAYS)
        return batch.groupBy(
            "shipper_id", when(is_eligible, col("post_day")).alias("day")
        ).agg(F.min(known_on).alias("known_on"), F.max("dt").alias("dt"))

    def apply(self, batch: DataFrame, clock: date) -> None:
        """Apply a batch idempotently: on replay, its days are either already known or too late."""
        self._send()
        since = self.clock
        due_keys = self.table.keys_where(
            (col("due_on") >= since) & (col("due_on") < clock)
        )
        state = self.table.matching(batch.select("shipper_id").union(due_keys))
        with (
            cached(live_codes.join_state_with_arrivals(state, batch)) as shippers,
            cached(
                live_codes.code_changes(shippers, since, clock, GRACE_DAYS)
            ) as changes,
        ):
            outbox = ManagedFolder(self.root / "outbox", "changes")
            changes.where("is_certain").drop("is_certain").write.parquet(str(outbox))
            new_state = live_codes.updated_state(shippers, changes, GRACE_DAYS)
            self.table.upsert(new_state, clock=str(clock), outbox=outbox.name)
        self._send()

    def advance_clock(self, day: date) -> None:
        """Emit the changes for all days before ``day``, treating their input as complete."""
        self._send()
        super().advance_clock(day)

    def read(self) -> DataFrame:
        return read_batches(self.root / "feed", FEED_SCHEMA)

    def _send(self) -> None:
        """Publish the outbox committed with the state to the feed, unless already published."""
        outbox_name = self.table.progress.get("outbox")
        if outbox_name and (outbox := self.root / "outbox" / outbox_name).exists():
            outbox.move_to(self.root / f"feed/batch={self.table.version}")
