"""Detect accounts that post again after being recorded as lost."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from lapsewatch.operators.accounts import lost_register
from lapsewatch.sources.keyed_table import KeyedTable
from lapsewatch.sources.location import Location
from lapsewatch.sources.scratch import cached
from lapsewatch.streaming.clocked import ClockedJob

KEYS = ["user_id", "post_day"]
SCHEMA = "user_id bigint, post_day date, lost_on date, noticed_on date"


class LostUserReturns(ClockedJob):
    """Maintains a table of the days on which accounts posted after their ``lost_on`` date.

    Rows are deduplicated by account and day, so duplicates and replayed batches have no effect.
    """

    batch_schema = "user_id bigint, post_day date, noticed_on date"

    def __init__(
        self, root: Location, lost_users: DataFrame, last_day: date = date.max
    ) -> None:
        super().__init__(root, KeyedTable(root / "returns", SCHEMA, KEYS), last_day)
        self._register = lost_register(lost_users)

    def transform(self, source: DataFrame) -> DataFrame:
        return source.select(col("shipper_id").alias("user_id"), "post_day", "dt")

    def condense(self, batch: DataFrame) -> DataFrame:
        # Pre-aggregate by account and day so that high-volume accounts do not skew the join.
        return batch.groupBy(KEYS).agg(
            F.min("dt").alias("noticed_on"), F.max("dt").alias("dt")
        )

    def apply(self, batch: DataFrame, clock: date) -> None:
        with cached(
            batch.join(self._register, "user_id").where("post_day > lost_on")
        ) as returns:
            merged = (
                returns.unionByName(self.table.matching(returns))
                .groupBy(KEYS)
                .agg(
                    F.max("lost_on").alias("lost_on"),
                    F.min("noticed_on").alias("noticed_on"),
                )
            )
            self.table.upsert(merged, clock=str(clock))

    def read(self) -> DataFrame:
        """Return one row per reactivated account as of the clock date."""
        return (
            self.table.read()
            .where(col("post_day") <= self.clock)
            .groupBy("user_id")
            .agg(
                F.max("lost_on").alias("lost_on"),
                F.min("post_day").alias("returned_on"),
                count("*").alias("n_days"),
                F.min("noticed_on").alias("noticed_on"),
            )
        )
