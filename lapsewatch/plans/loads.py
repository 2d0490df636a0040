"""Load text inputs into typed Parquet tables and export profile tables back to text."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from lapsewatch.dates import DayWindow
from lapsewatch.operators.profiles import (
    BUCKETS_TYPE,
    from_nested,
    from_text,
    to_nested,
    to_text,
)
from lapsewatch.plans.intake import (
    CARGO_LINES,
    HISTORY_LINES,
    USER_LINES,
    InputCache,
    JobOutput,
)
from lapsewatch.plans.settings import SettingsError
from lapsewatch.sources import lines
from lapsewatch.sources.lines import STANDARD_LAYOUT, RawLayout
from lapsewatch.sources.location import Location
from lapsewatch.sources.sinks import (
    find_overlapping_targets,
    replace_partitions,
    replace_table,
    replace_text,
    recover_target,
    recover_partitions,
    staged_beside,
)

PROFILE_TABLE_SCHEMA = f"user_id string, last_day date, buckets {BUCKETS_TYPE}"


@dataclass(frozen=True)
class LoadConfig:
    """Paths and options for a load. Bad lines fail it if ``strict`` and are otherwise quarantined."""

    source: str
    target: str
    quarantine: str
    strict: bool = False
    layout: RawLayout = STANDARD_LAYOUT

    def begin(self, spark: SparkSession) -> None:
        """Reject overlapping paths and recover outputs that an interrupted load was overwriting."""
        validate_no_path_overlap(
            spark, self.source, target=self.target, quarantine=self.quarantine
        )
        for output in (Location(spark, self.target), Location(spark, self.quarantine)):
            recover_target(output)
            recover_partitions(output)


def validate_no_path_overlap(spark: SparkSession, source: str, **targets: str) -> None:
    """Raise if a target path contains, or is nested under, the source or another target."""
    if problems := find_overlapping_targets(spark, {"source": source}, targets):
        raise SettingsError(problems)


def load_users(spark: SparkSession, load: LoadConfig) -> JobOutput:
    """Overwrite the target table with user IDs and types, dropping the export's personal data.

    ``conflicting`` flags IDs that appear with more than one type.
    """
    load.begin(spark)
    parsed = lines.parse_user_lines(lines.read_lines(spark, load.source), load.layout)
    with InputCache() as input_cache:
        user_types = input_cache.admit(
            USER_LINES, lines.count_lines(parsed, ["user_id", "user_type"])
        )
        counts = input_cache.settle(load.strict, load.quarantine)
        conflicts = user_types.groupBy("user_id").agg(
            (count("*") > 1).alias("conflicting")
        )
        return JobOutput(
            replace_table(user_types.join(conflicts, "user_id"), load.target), counts
        )


def load_log(
    spark: SparkSession, load: LoadConfig, window: DayWindow | None = None
) -> JobOutput:
    """Load daily log partitions into an activity table partitioned by ``dt``, without a shuffle.

    Only the partitions that are read are overwritten, in both the table and the quarantine. The
    text is parsed once into a staging directory, and nothing is published until lines are counted.
    """
    load.begin(spark)
    days = lines.list_log_partitions(spark, load.source, window)
    parsed = lines.parse_cargo_lines(
        lines.read_log_partitions(spark, load.source, days), load.layout
    )
    with staged_beside(
        Location(spark, load.target)
    ) as staging, InputCache() as input_cache:
        parsed.write.parquet(str(staging / "parsed"))
        staged = spark.read.schema(parsed.schema).parquet(str(staging / "parsed"))
        input_cache.admit(CARGO_LINES, lines.count_lines(staged, ["dt"]))
        counts = input_cache.settle(load.strict, quarantine=None)
        replace_partitions(input_cache.rejects("dt"), load.quarantine, "dt", days)
        activity = lines.select_valid_rows(staged).selectExpr(
            "dt", "user_id AS shipper_id", "post_day"
        )
        return JobOutput(replace_partitions(activity, load.target, "dt", days), counts)


def load_profiles(spark: SparkSession, load: LoadConfig) -> JobOutput:
    """Overwrite the target with one row per profile line, nesting ``buckets`` in numeric order."""
    load.begin(spark)
    parsed = lines.parse_profile_lines(
        lines.read_lines(spark, load.source), load.layout.separator
    )
    with InputCache() as input_cache:
        profiles = input_cache.admit(HISTORY_LINES, parsed).drop("n_lines")
        counts = input_cache.settle(load.strict, load.quarantine)
        return JobOutput(
            replace_table(to_nested(from_text(profiles)), load.target), counts
        )


def export_profiles(
    spark: SparkSession, table_path: str, target: str, separator: str = lines.SEPARATOR
) -> DataFrame:
    """Export a table written by :func:`load_profiles` as text, overwriting ``target``."""
    validate_no_path_overlap(spark, table_path, target=target)
    profiles = to_text(
        from_nested(spark.read.schema(PROFILE_TABLE_SCHEMA).parquet(table_path))
    )
    written = replace_text(lines.format_profiles(profiles, separator), target)
    return lines.deserialize_profiles(written, separator)


def validate_inputs(
    parsed_inputs: Mapping[str, DataFrame],
    quarantine: str | Location,
    strict: bool = False,
) -> JobOutput:
    """Count the lines of each named input and overwrite the quarantine table with the bad lines."""
    with InputCache() as input_cache:
        input_cache.inspect(parsed_inputs)
        counts = input_cache.settle(strict, quarantine=None)
        return JobOutput(replace_table(input_cache.rejects(), quarantine), counts)
