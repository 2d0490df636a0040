"""Incrementally maintained tables: accounts, gap profiles and the lost-user register."""

from collections.abc import Iterator
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import add_months, col, lit, size, trunc

from lapsewatch.functions.days import merge_calendars
from lapsewatch.operators.accounts import (
    current_versions,
    lost_register,
    reconcile_lost_register,
)
from lapsewatch.operators.activity import shipper_calendars
from lapsewatch.operators.profiles import BUCKETS_TYPE, gap_profiles, to_nested
from lapsewatch.sources.keyed_table import KeyedTable
from lapsewatch.sources.location import Location
from lapsewatch.sources.scratch import cached, checkpoint


class AccountTable:
    """The current version of every account."""

    SCHEMA = (
        "user_id bigint, updated_at timestamp_ntz, user_type string, province string, "
        "city_code string, types array<string>"
    )

    def __init__(self, root: Location) -> None:
        self._table = KeyedTable(root, self.SCHEMA, ["user_id"])

    def apply(self, versions: DataFrame) -> None:
        """Upsert exported versions. Stale or duplicate versions never overwrite the stored one."""
        self._table.upsert(current_versions(versions, self._table.matching(versions)))

    def read(self) -> DataFrame:
        return self._table.read().withColumn("n_types", size("types").cast("bigint"))


class ProfileTable:
    """Incrementally updated gap profiles that match a full rebuild after every load.

    A late-arriving day splits an existing gap, which cannot be handled from counts alone. Each row
    therefore stores the shipper's calendar, and a load updates only shippers with a new active day.
    """

    SCHEMA = (
        "shipper_id bigint, days array<date>, last_day date, changed_in date, "
        f"buckets {BUCKETS_TYPE}"
    )

    def __init__(self, root: Location) -> None:
        self._table = KeyedTable(root, self.SCHEMA, ["shipper_id"])

    def apply(self, load_day: date, messages: DataFrame, as_of: date) -> None:
        """Upsert the load dated ``load_day``. If already applied, skip it without reading it."""
        applied = self._table.progress.get("loads", [])
        if str(load_day) in applied:
            return
        with cached(shipper_calendars(messages, as_of)) as incoming:
            existing = self._table.matching(incoming).selectExpr(
                "shipper_id", "days AS known_days"
            )
            changed = (
                incoming.join(existing, "shipper_id", "left")
                .withColumn("days", merge_calendars(col("days"), col("known_days")))
                .where(~col("days").eqNullSafe(col("known_days")))
                .select("shipper_id", "days", lit(load_day).alias("changed_in"))
            )
            self._table.upsert(
                to_nested(gap_profiles(changed)), loads=[*applied, str(load_day)]
            )

    def read(self) -> DataFrame:
        return self._table.read().drop("days")


class LostUserTable:
    """Lost (churned) users, with the date each was recorded as lost."""

    def __init__(self, root: Location) -> None:
        self._table = KeyedTable(root, "user_id bigint, lost_on date", ["user_id"])

    def start_from(self, entries: DataFrame) -> None:
        """Bootstrap the register from manual entries. Does nothing if it already exists."""
        if self._table.version == 0:
            self._table.replace(lost_register(entries))

    def update(self, calendars: DataFrame, as_of: date) -> DataFrame:
        """Insert, update and delete users in one commit, and return every user's ``outcome``."""
        outcomes = checkpoint(reconcile_lost_register(self.read(), calendars, as_of))
        upserts = outcomes.where(col("outcome").isin("added", "renewed")).drop(
            "outcome"
        )
        self._table.upsert(upserts, deletes=outcomes.where(col("outcome") == "removed"))
        return outcomes

    def read(self) -> DataFrame:
        return self._table.read()


def split_by_quarter(messages: DataFrame) -> Iterator[tuple[date, DataFrame]]:
    """Yield ``(quarter_start, messages)`` for each calendar quarter of delivery, oldest first."""
    quarters = messages.select(trunc("dt", "quarter")).distinct().collect()
    for (quarter_start,) in sorted(quarters):
        in_quarter = (col("dt") >= quarter_start) & (
            col("dt") < add_months(lit(quarter_start), 3)
        )
        yield quarter_start, messages.where(in_quarter)
