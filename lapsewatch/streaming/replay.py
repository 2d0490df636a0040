"""Replay stored tables through a streaming job to test it on historical data."""

import math
from collections import defaultdict
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, percentile_approx, size, unix_date

from lapsewatch.sources.scratch import temporary_workspace
from lapsewatch.streaming.job import StreamJob

MIN_DELIVERIES = 3
ROWS_PER_DELIVERY = 500_000_000


def replay_tables(
    job: StreamJob, tables: Mapping[str, DataFrame], arrival: Column
) -> None:
    """Feed all rows to the job as file deliveries, ordered by the numeric ``arrival`` column.

    Each table is delivered to a subdirectory named after it. The job stops after each delivery and
    resumes from its checkpoint for the next. A delivery runs as a single micro-batch because its
    files are unordered.
    """
    arrivals = reduce(DataFrame.union, (df.select(arrival) for df in tables.values()))
    boundaries = lit(compute_delivery_boundaries(arrivals)).cast("array<bigint>")
    delivery = size(F.filter(boundaries, lambda boundary: arrival > boundary)).alias(
        "delivery"
    )
    projection = "line" if job.file_format == "text" else "*"

    with temporary_workspace(arrivals.sparkSession, "replay") as workspace:
        staging_dir = workspace / "waiting"
        input_dir = workspace / "inbox"
        tables_by_delivery = defaultdict(list)
        for name, df in tables.items():
            writer = df.select(projection, delivery).write
            writer.save(
                str(staging_dir / name), format=job.file_format, partitionBy="delivery"
            )
            for partition_dir in (staging_dir / name).names("delivery=*"):
                tables_by_delivery[int(partition_dir.removeprefix("delivery="))].append(
                    name
                )
        for index, table_names in sorted(tables_by_delivery.items()):
            for name in table_names:
                (staging_dir / f"{name}/delivery={index}").move_to(
                    input_dir / f"{name}/{index}"
                )
            job.drain(str(input_dir), max_batch_bytes=None)


def replay(job: StreamJob, df: DataFrame, arrival: Column) -> None:
    """Run :func:`replay_tables` for a job with a single input."""
    replay_tables(job, {"rows": df}, arrival)


def replay_messages(job: StreamJob, messages: DataFrame) -> None:
    """Replay cargo messages in delivery date order."""
    replay(job, messages, unix_date("dt"))


def compute_delivery_boundaries(
    arrivals: DataFrame, rows_per_delivery: int = ROWS_PER_DELIVERY
) -> list[int]:
    """Return inclusive upper bounds that split a one-column DataFrame into similar-size ranges."""
    n_deliveries = max(MIN_DELIVERIES, math.ceil(arrivals.count() / rows_per_delivery))
    fractions = [i / n_deliveries for i in range(1, n_deliveries)]
    quantiles = percentile_approx("arrival", fractions, 30 * n_deliveries)
    return sorted(set(arrivals.toDF("arrival").agg(quantiles).first()[0] or []))
