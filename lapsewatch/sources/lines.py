"""Headerless delimited text: the user export, the cargo log, profile files and score files.

Fields are extracted by position, with no quoting, escaping or trimming.

The ``parse_*`` functions keep every line and add a ``status``: ``valid``, ``empty`` or a rejection
reason. Fields are null unless the line is valid, ``bad_line`` holds the raw text of rejected lines
only, and ``n_lines`` is the number of input lines a row represents. A single pass over the text
therefore yields the valid records, the rejected lines and their counts.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    get,
    inline,
    lit,
    size,
    split,
    struct,
    when,
)

from lapsewatch.dates import DayWindow, day_text
from lapsewatch.functions.buckets import MILLI
from lapsewatch.functions.days import format_day, parse_day
from lapsewatch.functions.items import items_are_valid
from lapsewatch.sources.location import Location

VALID = "valid"
EMPTY = "empty"
SEPARATOR = "#"


@dataclass(frozen=True)
class RawLayout:
    """The separator and zero-based field positions of the user export and the cargo log."""

    separator: str = SEPARATOR
    user_id_field: int = 0
    user_type_field: int = 4
    shipper_id_field: int = 3
    post_day_field: int = 13


STANDARD_LAYOUT = RawLayout()


def read_lines(spark: SparkSession, *paths: str) -> DataFrame:
    """Read the given files or directories recursively into a ``line`` column."""
    return spark.read.text(list(paths), recursiveFileLookup=True).toDF("line")


def list_log_partitions(
    spark: SparkSession, root: str, window: DayWindow | None = None
) -> list[str]:
    """List the ``dt`` partition values under ``root``, optionally filtered to ``window``."""
    log_dir = Location(spark, root)
    if not log_dir.exists():
        raise FileNotFoundError(f"the log folder {log_dir} does not exist")
    days = {name.removeprefix("dt=") for name in log_dir.names("dt=*")}
    return sorted(
        days if window is None else days.intersection(map(day_text, window.days()))
    )


def read_log_partitions(
    spark: SparkSession, root: str, days: Sequence[str]
) -> DataFrame:
    """Read ``line`` and ``dt`` from the given partitions without listing or opening any others."""
    if not days:
        return spark.sql("SELECT '' AS line, '' AS dt WHERE false")
    reader = spark.read.schema("line string, dt string").option("basePath", root)
    return reader.text([f"{root}/dt={day}" for day in days])


def parse_user_lines(
    lines: DataFrame, layout: RawLayout = STANDARD_LAYOUT
) -> DataFrame:
    """Parse ``user_id`` and ``user_type`` from the user export."""
    positions = {"user_id": layout.user_id_field, "user_type": layout.user_type_field}
    fields_df = _split(lines, layout.separator, positions)
    return _with_validation_status(
        fields_df, list(positions), {"no_id": col("user_id") == ""}
    )


def parse_cargo_lines(
    lines: DataFrame, layout: RawLayout = STANDARD_LAYOUT
) -> DataFrame:
    """Parse the poster's ``user_id`` and the ``post_day`` from the cargo log."""
    positions = {"user_id": layout.shipper_id_field, "post_day": layout.post_day_field}
    fields_df = _split(lines, layout.separator, positions)
    fields_df = fields_df.withColumn("post_day", parse_day(col("post_day")))
    reject_rules = {"no_id": col("user_id") == "", "bad_day": col("post_day").isNull()}
    return _with_validation_status(fields_df, list(positions), reject_rules)


def parse_profile_lines(lines: DataFrame, separator: str = SEPARATOR) -> DataFrame:
    """Parse ``user_id``, ``items`` and ``last_day`` from profile text."""
    reject_rules = {
        "no_id": col("user_id") == "",
        "bad_day": col("last_day").isNull(),
        "bad_items": ~items_are_valid("items"),
    }
    return _with_validation_status(
        _extract_profile_fields(lines, separator),
        ["user_id", "items", "last_day"],
        reject_rules,
    )


def count_lines(
    parsed_df: DataFrame, keys: Sequence[str], *agg_exprs: Column
) -> DataFrame:
    """Count valid lines by ``keys`` and other lines by their text, also computing ``agg_exprs``."""
    # Spark sorts rows to collect sets. IDs share prefixes, so a leading hash speeds up comparisons.
    grouped = parsed_df.groupBy(
        F.hash("status", *keys).alias("sort_key"), "status", "bad_line", *keys
    )
    return grouped.agg(F.sum("n_lines").alias("n_lines"), *agg_exprs).drop("sort_key")


def select_valid_rows(parsed_df: DataFrame) -> DataFrame:
    """Return the valid rows without the ``status`` and ``bad_line`` columns."""
    return parsed_df.where(col("status") == VALID).drop("status", "bad_line")


def count_rejected_lines(parsed_df: DataFrame, *keys: str) -> DataFrame:
    """Count rejected lines as ``n_lines``, grouped by ``keys``, ``line`` and ``reason``."""
    return (
        parsed_df.where(col("bad_line").isNotNull())
        .groupBy(*keys, col("bad_line").alias("line"), col("status").alias("reason"))
        .agg(F.sum("n_lines").alias("n_lines"))
    )


def format_profiles(profiles: DataFrame, separator: str = SEPARATOR) -> DataFrame:
    """Serialize each text profile into a ``line`` column: ``user_id#items#last_day``."""
    line = concat_ws(separator, "user_id", "items", format_day(col("last_day")))
    return profiles.withColumn("line", line)


def deserialize_profiles(lines: DataFrame, separator: str = SEPARATOR) -> DataFrame:
    """Parse lines produced by :func:`format_profiles`, without validating them."""
    return _extract_profile_fields(lines, separator).select(
        "user_id", "items", "last_day", "line"
    )


def format_scores(scores: DataFrame, separator: str = SEPARATOR) -> DataFrame:
    """Serialize each score into a ``line`` column: ``user_id#last_day#idle_days#loss#risk_code``."""
    last_day = format_day(col("last_day"))
    loss = col("loss_milli") / MILLI
    metrics = (
        value.cast("string") for value in (col("idle_days"), loss, col("risk_code"))
    )
    line = concat_ws(separator, "user_id", last_day, *metrics).alias("line")
    return scores.select(
        "user_id", "last_day", "idle_days", "loss_milli", "risk_code", line
    )


def deserialize_scores(lines: DataFrame, separator: str = SEPARATOR) -> DataFrame:
    """Parse lines produced by :func:`format_scores`."""
    positions = {"user_id": 0, "last_day": 1, "idle_days": 2, "loss": 3, "risk_code": 4}
    return _split(lines, separator, positions).select(
        "user_id",
        parse_day(col("last_day")).alias("last_day"),
        col("idle_days").cast("int"),
        (col("loss").cast("decimal(4,3)") * MILLI).cast("int").alias("loss_milli"),
        col("risk_code").cast("int"),
        "line",
    )


def _extract_profile_fields(lines: DataFrame, separator: str) -> DataFrame:
    fields_df = _split(lines, separator, {"user_id": 0, "items": 1, "last_day": 2})
    return fields_df.withColumn("last_day", parse_day(col("last_day")))


def _split(lines: DataFrame, separator: str, positions: dict[str, int]) -> DataFrame:
    """Add the requested fields and an ``is_short`` flag, splitting only as far as needed."""
    min_fields = max(positions.values()) + 1
    parts = col("parts")
    return (
        lines.withColumn("parts", split("line", re.escape(separator), min_fields + 1))
        .withColumns(
            {name: get(parts, position) for name, position in positions.items()}
        )
        .withColumn("is_short", size(parts) < min_fields)
        .drop("parts")
    )


def _with_validation_status(
    df: DataFrame, field_names: list[str], reject_rules: dict[str, Column]
) -> DataFrame:
    """Validate each line, using the first matching rejection reason as its ``status``."""
    status_expr = when(col("line") == "", EMPTY).when(col("is_short"), "short")
    for reason, condition in reject_rules.items():
        status_expr = status_expr.when(condition, reason)
    # Use a generator so Spark splits each line once rather than for every downstream filter.
    parsed_cols = inline(
        array(struct(*field_names, status_expr.otherwise(VALID).alias("status")))
    )
    status = col("status")
    output_cols = {name: when(status == VALID, col(name)) for name in field_names}
    output_cols["bad_line"] = when(~status.isin(VALID, EMPTY), col("line"))
    output_cols["n_lines"] = lit(1).cast("bigint")
    passthrough_cols = [
        name for name in df.columns if name not in (*field_names, "is_short")
    ]
    return (
        df.select(*passthrough_cols, parsed_cols).withColumns(output_cols).drop("line")
    )
