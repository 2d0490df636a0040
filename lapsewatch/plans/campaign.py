"""Incremental outreach runs, with a ledger that enforces a cooldown per shipper."""

from collections.abc import Iterable
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    collect_list,
    datediff,
    exists,
    explode,
    greatest,
    lit,
    nvl,
    sort_array,
    struct,
    when,
)

from lapsewatch.dates import DayWindow
from lapsewatch.operators.accounts import only_shippers
from lapsewatch.operators.scoring import filter_at_risk, score_calendars
from lapsewatch.operators.skew import estimate_num_partitions
from lapsewatch.sources.keyed_table import KeyedTable
from lapsewatch.sources.location import Location
from lapsewatch.sources.scratch import cached, checkpoint

# Days a shipper is excluded from outreach after being queued or picked, including that day.
COOLDOWN_DAYS = 30
SCHEMA = "run_day date, shipper_id bigint, last_day date, loss_milli int, risk_code int, attempt int"


class OutreachLedger:
    """Outreach history with one row per run and queued shipper.

    ``attempt`` counts how often a shipper was queued within the same inactivity period. Each run
    is committed atomically with its date.
    """

    def __init__(self, root: Location) -> None:
        self._table = KeyedTable(root, SCHEMA, ["shipper_id", "run_day"])

    def run(
        self,
        run_days: Iterable[date],
        messages: DataFrame,
        users: DataFrame,
        lost_users: DataFrame,
        outreach_log: DataFrame,
    ) -> None:
        """Execute pending runs in date order, each using only the data delivered by its run day.

        A run dated before the latest completed run is rejected, because the completed run could
        not have taken its cooldowns into account.
        """
        completed = self._table.progress.get("runs", [])
        pending = sorted(day for day in set(run_days) if str(day) not in completed)
        if not pending:
            return
        if completed and str(pending[0]) < completed[-1]:
            raise ValueError(
                f"the run of {pending[0]} lies before that of {completed[-1]}"
            )
        candidates = checkpoint(
            _select_candidates(pending, messages, users, lost_users, outreach_log)
        )
        for day in pending:
            self._append(day, candidates.where(col("run_day") == day))

    def read(self) -> DataFrame:
        return self._table.read()

    def _append(self, day: date, candidates: DataFrame) -> None:
        # Shippers stay at risk for many runs, so filter out those in cooldown before the lookup.
        in_cooldown = self._table.keys_where(
            DayWindow.ending(day, COOLDOWN_DAYS).holds(col("run_day"))
        )
        with cached(
            candidates.join(in_cooldown, "shipper_id", "left_anti")
        ) as eligible:
            prior_attempts = (
                self._table.matching(eligible, ["shipper_id"])
                .groupBy("shipper_id")
                .agg(collect_list("last_day").alias("silences"))
            )
            attempts_since_active = F.filter(
                "silences", lambda last_day: last_day == col("last_day")
            )
            queued = (
                eligible.join(prior_attempts, "shipper_id", "left")
                .withColumn(
                    "attempt", nvl(array_size(attempts_since_active), lit(0)) + 1
                )
                .drop("silences")
            )
            self._table.upsert(
                queued, runs=[*self._table.progress.get("runs", []), str(day)]
            )


def _select_candidates(
    run_days: list[date],
    messages: DataFrame,
    users: DataFrame,
    lost_users: DataFrame,
    outreach_log: DataFrame,
) -> DataFrame:
    """Return the outreach candidates for each run, before applying the ledger's cooldown.

    The log is scanned once for all runs. All inputs are co-partitioned so that join parallelism
    scales with the size of the logs.
    """
    run_day = col("run_day")
    num_partitions = max(
        estimate_num_partitions(messages), estimate_num_partitions(outreach_log)
    )
    postings = _collect_first_deliveries(
        messages, "post_day", "postings", run_days, num_partitions
    )
    recent_outreach = outreach_log.where(
        col("outreach_day") > run_days[0] - timedelta(COOLDOWN_DAYS)
    )
    picks = _collect_first_deliveries(
        recent_outreach, "outreach_day", "picks", run_days, num_partitions
    )
    lost = lost_users.groupBy(col("user_id").alias("shipper_id")).agg(
        F.min(nvl("lost_on", lit(run_days[0]))).alias("lost_on")
    )
    in_cooldown = exists(
        "picks",
        lambda pick: (pick.dt <= run_day)
        & datediff(run_day, pick.day).between(0, COOLDOWN_DAYS - 1),
    )
    visible_postings = F.filter(
        "postings", lambda posting: greatest(posting.day, posting.dt) <= run_day
    )
    calendars = (
        only_shippers(postings, users.repartition(num_partitions, "user_id"))
        .join(picks, "shipper_id", "left")
        .join(lost.repartition(num_partitions, "shipper_id"), "shipper_id", "left")
        .withColumn("run_day", explode(lit(run_days)))
        .where(~((col("lost_on") <= run_day) | in_cooldown).eqNullSafe(True))
        .select("run_day", "shipper_id", visible_postings["day"].alias("days"))
    )
    scores = filter_at_risk(score_calendars(calendars, run_day))
    return scores.select("run_day", "shipper_id", "last_day", "loss_milli", "risk_code")


def _collect_first_deliveries(
    log: DataFrame,
    day_col: str,
    output_col: str,
    run_days: list[date],
    num_partitions: int,
) -> DataFrame:
    """Collect each shipper's sorted distinct days up to the last run, with their first ``dt``."""
    return (
        log.where(col("shipper_id").isNotNull() & (col(day_col) <= run_days[-1]))
        .select(
            "shipper_id",
            col(day_col).alias("day"),
            _coarsen_dt(day_col, run_days).alias("dt"),
        )
        .groupBy("shipper_id", "day")
        .agg(F.min("dt").alias("dt"))
        .repartition(num_partitions, "shipper_id")
        .groupBy("shipper_id")
        .agg(sort_array(collect_list(struct("day", "dt"))).alias(output_col))
    )


def _coarsen_dt(day_col: str, run_days: list[date]) -> Column:
    """Return ``dt`` for late-arriving rows and the first run day for all others.

    A row is late if it missed a run on or after its ``day_col``. Coarsening does not change which
    rows each run sees, and a date shared by most rows compresses well.
    """
    next_run = coalesce(
        *(when(col(day_col) <= run_day, run_day) for run_day in run_days)
    )
    return when(col("dt") <= next_run, run_days[0]).otherwise(col("dt"))
