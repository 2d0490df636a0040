"""Gap bucket definitions and histogram expressions.

A histogram is a dense array with one entry per bucket, indexed by ``bucket_ord``. Shares are stored
as integer thousandths, so sums and threshold comparisons are exact.

Histogram functions take column names and generate one SQL term per bucket. Spark compiles these
with codegen, whereas lambdas over arrays are interpreted and about five times slower.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    arrays_zip,
    coalesce,
    col,
    expr,
    get,
    lit,
    map_from_arrays,
    size,
    transform,
    when,
)

from lapsewatch.functions.arrays import bind, int_array

# The label and inclusive lower bound of each bucket, in numeric order.
BUCKET_LABELS = (*(str(gap) for gap in range(11)), "[11,15]", "[16,30]", "[31,)")
BUCKET_LOWER_BOUNDS = (*range(11), 11, 16, 31)

N_BUCKETS = len(BUCKET_LABELS)
FIRST_WIDE_BUCKET = BUCKET_LABELS.index("[11,15]")
NUMERIC_ORDER = tuple(range(N_BUCKETS))
# Bucket ordinals sorted lexicographically by label: 0, 1, 10, 2, ...
LABEL_ORDER = tuple(sorted(NUMERIC_ORDER, key=BUCKET_LABELS.__getitem__))

NO_BUCKET = -1
MILLI = 1000


def bucket_ord(gap: Column) -> Column:
    """Return the bucket ordinal for a gap or idle time, or -1 if the value is negative."""
    ordinal = when(gap >= BUCKET_LOWER_BOUNDS[-1], N_BUCKETS - 1)
    for bucket in reversed(range(FIRST_WIDE_BUCKET, N_BUCKETS - 1)):
        ordinal = ordinal.when(gap >= BUCKET_LOWER_BOUNDS[bucket], bucket)
    return ordinal.when(gap < 0, NO_BUCKET).otherwise(gap)


def bucket_label(ordinal: Column) -> Column:
    """Return the label for a bucket ordinal, such as ``7`` or ``[11,15]``."""
    return get(_bucket_label_array(), ordinal)


def build_histogram(bucket_sql: Callable[[int], str]) -> Column:
    """Build an array of the SQL expressions that ``bucket_sql`` returns for each bucket ordinal."""
    return expr(f"array({', '.join(map(bucket_sql, NUMERIC_ORDER))})")


def sum_over_buckets(bucket_sql: Callable[[int], str]) -> Column:
    """Sum the SQL expressions that ``bucket_sql`` returns for each bucket ordinal."""
    return expr(" + ".join(map(bucket_sql, NUMERIC_ORDER)))


def bucket_counts(gaps: Column) -> Column:
    """Compute the histogram of an array of gaps."""

    def count_per_bucket(ordinals: Column) -> Column:
        return transform(
            int_array(NUMERIC_ORDER),
            lambda bucket: size(ordinals) - size(array_remove(ordinals, bucket)),
        )

    return bind(transform(gaps, bucket_ord), count_per_bucket).cast("array<bigint>")


def sum_histograms(counts: str) -> Column:
    """Aggregate histograms by summing each bucket."""
    return build_histogram(lambda bucket: f"sum({counts}[{bucket}])")


def histogram_total(counts: str) -> Column:
    """Sum all buckets of a histogram."""
    return sum_over_buckets(lambda bucket: f"{counts}[{bucket}]")


def histogram_tail_sum(
    counts: str, start: str, order: Sequence[int] = NUMERIC_ORDER
) -> Column:
    """Sum the buckets at or after position ``start`` in ``order``."""
    return sum_over_buckets(
        lambda index: f"if({start} <= {index}, {counts}[{order[index]}], 0)"
    )


def share_milli(count: str, total: str) -> Column:
    """Return ``count / total`` in thousandths, rounded half-up using integer arithmetic."""
    return expr(_exact_share_sql(count, total))


def bucket_shares(counts: str, total: str, compat: bool = False) -> Column:
    """Return each bucket's share of ``total``, which must be positive.

    With ``compat``, shares are rounded from 32-bit floats as in legacy profile files: 7/80 gives 87.
    """
    share_sql = _float_share_sql if compat else _exact_share_sql
    return build_histogram(lambda bucket: share_sql(f"{counts}[{bucket}]", total))


def nested_buckets(counts: str, shares: str) -> Column:
    """Return non-empty buckets as ``(bucket_ord, bucket, cnt, pct_milli)`` structs, ascending."""
    all_buckets = arrays_zip(
        int_array(NUMERIC_ORDER).alias("bucket_ord"),
        _bucket_label_array().alias("bucket"),
        col(counts).alias("cnt"),
        col(shares).alias("pct_milli"),
    )
    return F.filter(all_buckets, lambda bucket: bucket["cnt"] > 0)


def dense_histogram(buckets: Column, field: str) -> Column:
    """Convert nested buckets to a dense histogram of their ``cnt`` or ``pct_milli`` field."""
    return bind(
        map_from_arrays(buckets["bucket_ord"], buckets[field]),
        lambda values: transform(
            int_array(NUMERIC_ORDER), lambda bucket: coalesce(values[bucket], lit(0))
        ),
    )


def _bucket_label_array() -> Column:
    return build_histogram(lambda bucket: f"'{BUCKET_LABELS[bucket]}'")


def _exact_share_sql(count: str, total: str) -> str:
    return f"int(({2 * MILLI} * ({count}) + ({total})) div (2 * ({total})))"


def _float_share_sql(count: str, total: str) -> str:
    return f"int(floor(double(float(({count}) / ({total}))) * {MILLI} + 0.5D))"
