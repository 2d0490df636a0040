"""Line-level input validation shared by all text jobs."""

import logging
from collections import Counter
from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from lapsewatch.sources.lines import (
    EMPTY,
    VALID,
    count_lines,
    count_rejected_lines,
    select_valid_rows,
)
from lapsewatch.sources.location import Location
from lapsewatch.sources.sinks import replace_table

logger = logging.getLogger(__name__)

# Names that identify the four text inputs in line counts and in the quarantine table.
CARGO_LINES = "cargo_lines"
USER_LINES = "user_lines"
HISTORY_LINES = "hist_profile_lines"
NEW_PROFILE_LINES = "new_profile_lines"
# Name that identifies the merged history in the line counts taken on write.
UPDATED_HISTORY = "updated_history"


class BadLinesError(ValueError):
    """Raised in strict mode when lines are rejected. Lists each affected input and reason."""


@dataclass(frozen=True)
class LineCounts:
    """Line counts for one input by status. ``reasons`` counts bad lines by rejection reason."""

    empty: int
    valid: int
    reasons: dict[str, int]

    @property
    def bad(self) -> int:
        return sum(self.reasons.values())

    def __str__(self) -> str:
        reasons = ", ".join(
            f"{n} {reason}" for reason, n in sorted(self.reasons.items())
        )
        summary = f"{self.valid} valid, {self.empty} empty, {self.bad} bad"
        return f"{summary} ({reasons})" if reasons else summary


@dataclass(frozen=True)
class JobOutput:
    """A job's result, read back from its output path, and its line counts by name."""

    rows: DataFrame
    line_counts: dict[str, LineCounts]


def report(counts: Mapping[str, LineCounts], strict: bool) -> None:
    """Log the line counts by name. If ``strict``, raise ``BadLinesError`` on any bad line."""
    for name, line_counts in counts.items():
        logger.log(
            logging.WARNING if line_counts.bad else logging.INFO,
            "%s: %s",
            name,
            line_counts,
        )
    problems = [
        f"{name}: {line_counts}"
        for name, line_counts in counts.items()
        if line_counts.bad
    ]
    if strict and problems:
        raise BadLinesError("; ".join(problems))


class InputCache:
    """Caches a job's parsed inputs so that the source text is scanned only once.

    Counting, quarantining and the job itself all read the same cached rows, which are unpersisted
    when the ``with`` block exits. Lineage is preserved, so lost partitions are recomputed.
    """

    def __init__(self) -> None:
        self._inputs: dict[str, DataFrame] = {}

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info: object) -> None:
        for df in self._inputs.values():
            df.unpersist()

    def admit(self, name: str, parsed: DataFrame) -> DataFrame:
        """Cache a parsed input and return its valid rows. Aggregate large inputs beforehand."""
        self._inputs[name] = parsed.persist()
        return select_valid_rows(parsed)

    def inspect(self, parsed_inputs: Mapping[str, DataFrame]) -> None:
        """Cache only the line counts and bad lines of each named input."""
        for name, df in parsed_inputs.items():
            self.admit(name, count_lines(df, keys=[]))

    def rejects(self, *keys: str) -> DataFrame:
        """Return one row per distinct bad line, grouped by ``input_table`` and any ``keys``."""
        return count_rejected_lines(self._verdicts(*keys), "input_table", *keys)

    def settle(
        self, strict: bool, quarantine: str | Location | None
    ) -> dict[str, LineCounts]:
        """Count all lines. Raise on bad lines if ``strict``, else write them to any ``quarantine``."""
        if not self._inputs:
            return {}
        counts = self._count()
        report(counts, strict)
        if quarantine is not None:
            replace_table(self.rejects(), quarantine)
        return counts

    def _verdicts(self, *keys: str) -> DataFrame:
        status_dfs = (
            df.select(
                lit(name).alias("input_table"), "status", "bad_line", "n_lines", *keys
            )
            for name, df in self._inputs.items()
        )
        return reduce(DataFrame.union, status_dfs)

    def _count(self) -> dict[str, LineCounts]:
        counters = {name: Counter() for name in self._inputs}
        # Collects only one row per input and status.
        for name, status, n in (
            self._verdicts().groupBy("input_table", "status").sum().collect()
        ):
            counters[name][status] = n
        return {
            name: LineCounts(
                counter.pop(EMPTY, 0), counter.pop(VALID, 0), dict(counter)
            )
            for name, counter in counters.items()
        }
