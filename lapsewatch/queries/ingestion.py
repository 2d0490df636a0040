"""Queries that load raw inputs into typed tables and check data quality."""

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from lapsewatch.dates import DayWindow
from lapsewatch.operators import profiles, quality
from lapsewatch.plans import loads
from lapsewatch.plans.intake import (
    CARGO_LINES,
    HISTORY_LINES,
    NEW_PROFILE_LINES,
    USER_LINES,
)
from lapsewatch.plans.upserts import AccountTable
from lapsewatch.queries.marketplace import (
    AS_OF,
    RAW_LOG_DAYS,
    read_exported_users,
    read_text_profiles,
)
from lapsewatch.sources import lines
from lapsewatch.sources.exports import export_lines, export_log
from lapsewatch.sources.scratch import new_workspace, temporary_workspace
from lapsewatch.sources.tables import read_table

LINE_PARSERS = {
    CARGO_LINES: lines.parse_cargo_lines,
    USER_LINES: lines.parse_user_lines,
    HISTORY_LINES: lines.parse_profile_lines,
    NEW_PROFILE_LINES: lines.parse_profile_lines,
}
# Account versions from this day on are loaded first, and the older ones as a later backfill.
RECENT_VERSIONS_FROM = date(2016, 6, 1)


def load_user_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the raw user export into a table of IDs and types, flagging conflicting types."""
    with _stage_text_load(spark, sf_dir, "user_lines") as config:
        return loads.load_users(spark, config).rows


def load_cargo_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load valid raw log lines into a typed activity table, partitioned by delivery day."""
    with _stage_text_load(spark, sf_dir, "cargo_lines") as config:
        return loads.load_log(spark, config).rows


def decode_profiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load historical profiles into a nested table and explode it to one row per bucket."""
    with _stage_text_load(spark, sf_dir, "hist_profile_lines") as config:
        profile_table = loads.load_profiles(spark, config).rows
    columns = ["user_id", "last_day", "bucket", "bucket_ord", "cnt", "pct_milli"]
    return profiles.bucket_rows(profile_table).select(columns)


def encode_profiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load historical profiles and serialize them back to text, with items sorted by label."""
    with _stage_text_load(spark, sf_dir, "hist_profile_lines") as config:
        loads.load_profiles(spark, config)
    encoded = loads.export_profiles(spark, config.target, f"{config.target}-as-text")
    return encoded.select("user_id", "last_day", "line")


def quarantine_bad_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each distinct rejected line of the four text inputs, with its reason and count."""
    parsed = {
        name: parse(read_table(spark, sf_dir, name))
        for name, parse in LINE_PARSERS.items()
    }
    return loads.validate_inputs(
        parsed, new_workspace(spark, "validation") / "quarantine"
    ).rows


def profile_share_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find profiles whose stored shares, which scoring uses as is, do not match their counts."""
    history, new_profiles = (
        read_text_profiles(spark, sf_dir, table).select(
            lit(table).alias("input_table"), "*"
        )
        for table in ("hist_profile_lines", "new_profile_lines")
    )
    return profiles.stale_profiles(profiles.from_text(history.union(new_profiles)))


def partition_calendar(
    spark: SparkSession, sf_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Count lines by status for each expected log partition and flag missing partitions."""
    log = lines.parse_cargo_lines(read_table(spark, sf_dir, "cargo_lines"))
    window = DayWindow.ending(as_of, RAW_LOG_DAYS)
    return quality.daily_folder_report(log, read_exported_users(spark, sf_dir), window)


def late_arrival_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count late, early, undated and duplicate rows per delivery day; they skew windowed counts."""
    return quality.delivery_report(read_table(spark, sf_dir, "cargo_msgs"))


def unmatched_posters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the unknown and non-shipper IDs whose postings the build job drops."""
    postings = lines.select_valid_rows(
        lines.parse_cargo_lines(read_table(spark, sf_dir, "cargo_lines"))
    )
    return quality.dropped_posters(postings, read_exported_users(spark, sf_dir))


def current_users(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert recent account versions, backfill older ones and return each account's latest."""
    versions = read_table(spark, sf_dir, "user_info")
    is_recent = coalesce(
        col("updated_at").cast("date") >= RECENT_VERSIONS_FROM, lit(False)
    )
    accounts = AccountTable(new_workspace(spark, "accounts"))
    for batch in (versions.where(is_recent), versions.where(~is_recent)):
        accounts.apply(batch)
    return accounts.read().select(
        "user_id", "user_type", "province", "city_code", "n_types"
    )


@contextmanager
def _stage_text_load(
    spark: SparkSession, folder: str, table: str
) -> Iterator[loads.LoadConfig]:
    """Stage a table's lines as text and yield a load config. The text is deleted on exit."""
    output_dir = new_workspace(spark, "load")
    with temporary_workspace(spark, "text-input") as staging_dir:
        export = export_log if table == "cargo_lines" else export_lines
        export(read_table(spark, folder, table), staging_dir / "text")
        yield loads.LoadConfig(
            f"{staging_dir}/text", f"{output_dir}/table", f"{output_dir}/quarantine"
        )
