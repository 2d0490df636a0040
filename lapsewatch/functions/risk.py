"""Lapse scoring: compute a loss score and risk code from a gap profile and an idle time.

The *tail* is the share of a subject's past gaps that were at least as long as the current idle time,
compared by bucket. The *loss* is its complement: how unusual that idle time is for the subject.
"""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, greatest, lit, when

from lapsewatch.functions.arrays import int_array
from lapsewatch.functions.buckets import (
    BUCKET_LOWER_BOUNDS,
    LABEL_ORDER,
    MILLI,
    NUMERIC_ORDER,
    bucket_ord,
    histogram_tail_sum,
)

# The minimum loss, in thousandths, for each risk code. Code 0 is the most severe.
RISK_CODE_THRESHOLDS = {0: 901, 1: 800, 2: 700}
# The legacy scoring job assigns no code to a loss of exactly 0.7.
COMPAT_RISK_CODE_THRESHOLDS = {0: 901, 1: 800, 2: 701}

LOST_CODE = 0
# Sentinel for "scored, but not at risk", used wherever the code is part of a key.
NO_CODE = -1
# A subject whose gaps all fall in the last bucket is considered lost after this many idle days.
LOST_AFTER_DAYS = 90
# The idle times at which the loss can change for a fixed profile.
IDLE_BREAKPOINTS = (*BUCKET_LOWER_BOUNDS[1:], LOST_AFTER_DAYS)


def tail_start(idle_days: Column, compat: bool = False) -> Column:
    """Return the position of the idle time's bucket in the order used to sum the tail.

    With ``compat``, buckets are ordered lexicographically by label, as in the legacy scoring job.
    """
    bucket = greatest(bucket_ord(idle_days), lit(0))
    return (
        int_array(map(LABEL_ORDER.index, NUMERIC_ORDER))[bucket] if compat else bucket
    )


def count_breakpoints_reached(idle_days: Column) -> Column:
    """Count the ``IDLE_BREAKPOINTS`` that an idle time has reached."""
    reached_last_breakpoint = idle_days >= LOST_AFTER_DAYS
    return when(reached_last_breakpoint, len(IDLE_BREAKPOINTS)).otherwise(
        tail_start(idle_days)
    )


def tail_milli(shares: str, start: str, compat: bool = False) -> Column:
    """Sum the shares at or after the position returned by :func:`tail_start`."""
    return histogram_tail_sum(shares, start, LABEL_ORDER if compat else NUMERIC_ORDER)


def loss_milli(tail: Column, idle_days: Column) -> Column:
    """Return one minus the tail. May be slightly negative, as rounded shares can sum to over 1."""
    is_lost_by_timeout = (tail == MILLI) & (idle_days >= LOST_AFTER_DAYS)
    return when(is_lost_by_timeout, MILLI).otherwise(MILLI - tail)


def risk_code(loss: Column, compat: bool = False) -> Column:
    """Return the risk code for a loss, or null if it is below every threshold."""
    thresholds = COMPAT_RISK_CODE_THRESHOLDS if compat else RISK_CODE_THRESHOLDS
    return coalesce(
        *(when(loss >= threshold, code) for code, threshold in thresholds.items())
    )
