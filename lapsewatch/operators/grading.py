"""Exact quantile grades without a single-partition sort."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    coalesce,
    col,
    count,
    lit,
    spark_partition_id,
    when,
)

from lapsewatch.sources.scratch import checkpoint


def with_grades(
    df: DataFrame, measures: Mapping[str, Column], n_grades: int = 5
) -> DataFrame:
    """Add one grade per named integer measure: ``1 + floor(n_grades * smaller rows / all rows)``.

    Ties get the same grade. The lower bound of each grade is computed first, and rows are then
    compared against those few bounds without a shuffle.
    """
    df = checkpoint(df)
    # Safe to collect: at most one row per measure and grade.
    lower_bounds = _grade_lower_bounds(df, measures, n_grades).collect()

    def assign_grade(name: str) -> Column:
        candidate_grades = (
            when(measures[name] >= bound.value, bound.grade)
            for bound in sorted(lower_bounds, key=lambda bound: -bound.grade)
            if bound.measure == name
        )
        return coalesce(*candidate_grades, lit(None).cast("int"))

    return df.withColumns({name: assign_grade(name) for name in measures})


def _grade_lower_bounds(
    df: DataFrame, measures: Mapping[str, Column], n_grades: int
) -> DataFrame:
    """Return the minimum ``value`` for each ``measure`` and ``grade``.

    Distinct values are range-partitioned. A value's global rank is its rank within its partition
    plus the size of all preceding partitions. Checkpointing ensures that both sides of the join use
    the same sampled partition boundaries.
    """
    values = df.select(
        *(value.cast("bigint").alias(name) for name, value in measures.items())
    )
    value_counts = checkpoint(
        values.unpivot([], list(measures), "measure", "value")
        .dropna()
        .groupBy("measure", "value")
        .agg(count("*").alias("n"))
        .repartitionByRange("measure", "value")
        .withColumn("range_no", spark_partition_id())
    )
    measure_window = Window.partitionBy("measure")
    size = F.sum("n")
    partition_offsets = value_counts.groupBy("measure", "range_no").agg(
        (F.sum(size).over(measure_window.orderBy("range_no")) - size).alias(
            "n_earlier"
        ),
        F.sum(size).over(measure_window).alias("n_all"),
    )
    partition_window = Window.partitionBy("measure", "range_no").orderBy("value")
    n_smaller = col("n_earlier") + F.sum("n").over(partition_window) - col("n")
    return (
        # Small enough to broadcast: one row per measure and partition.
        value_counts.join(broadcast(partition_offsets), ["measure", "range_no"])
        .withColumn(
            "grade", 1 + call_function("div", n_smaller * n_grades, col("n_all"))
        )
        .groupBy("measure", "grade")
        .agg(F.min("value").alias("value"))
    )
