"""Salted joins and group aggregations for data with skewed keys.

Rows join on their key and a salt. The other side is aggregated before its shuffle and replicated
only for the salts present for each key, so small keys add no overhead. Both sides reach the join
through plain shuffles, which lets adaptive query execution (AQE) split any oversized partition.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, expr

# Each key's salts are stored as a bitmask in a single bigint.
SALTS = 64
# Grouping this many narrow rows takes about 300 MB, even with high-cardinality keys.
ROWS_PER_TASK = 500_000


def estimate_num_partitions(rows: DataFrame) -> int:
    """Estimate the partitions needed to group ``rows`` with bounded memory per task.

    AQE sizes partitions by compressed bytes, but narrow rows take many times that in hash tables.
    This runs a count on ``rows``, which reads no columns for a Parquet table.
    """
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    return max(parallelism, math.ceil(rows.count() / ROWS_PER_TASK))


def compute_salt(column: str) -> Column:
    """Hash ``column`` to a deterministic salt in ``[0, SALTS)``."""
    return F.hash(column).bitwiseAND(SALTS - 1)


def with_group_aggregates(
    rows: DataFrame, keys: Sequence[str], spread_by: str, aggs: Mapping[str, Column]
) -> DataFrame:
    """Add group aggregates to each row, as a window would, without shuffling a group to one task.

    The keys must not be null. ``rows`` is evaluated twice.
    """
    salted = _with_salt(rows, spread_by)
    groups = _aggregate_with_salt_mask(
        salted, keys, *(agg.alias(name) for name, agg in aggs.items())
    )
    return _join_on_salted_keys(salted, groups, keys, "inner")


def salted_left_join(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], spread_by: str
) -> DataFrame:
    """Left-join ``rows`` to a ``table`` of any size, which must have one row per join key."""
    salted = _with_salt(rows, spread_by)
    return _join_on_salted_keys(
        salted,
        _aggregate_with_salt_mask(salted, keys).join(table, list(keys)),
        keys,
        "left",
    )


def _with_salt(rows: DataFrame, spread_by: str) -> DataFrame:
    return rows.withColumn("_salt", compute_salt(spread_by))


def _aggregate_with_salt_mask(
    salted: DataFrame, keys: Sequence[str], *aggs: Column
) -> DataFrame:
    return salted.groupBy(*keys).agg(
        expr("bit_or(shiftleft(1L, _salt)) AS _salts"), *aggs
    )


def _join_on_salted_keys(
    salted: DataFrame, groups: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    single_salt = "array(bit_count(_salts - 1))"
    all_salts = f"filter(sequence(0, {SALTS - 1}), salt -> getbit(_salts, salt) = 1)"
    salts = expr(
        f"if(_salts > 0 AND bit_count(_salts) = 1, {single_salt}, {all_salts})"
    )
    replicated = groups.withColumn("_salt", explode(salts)).drop("_salts")
    return salted.join(replicated, [*keys, "_salt"], how).drop("_salt")
