"""The three jobs of a lapse run: build profiles, update the history and score.

Each job reads and writes text directories. Within a run, a job can also consume the upstream job's
output directly, which allows the pipeline to run with ``save`` disabled.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if

from lapsewatch.functions.days import collect_calendar
from lapsewatch.functions.items import has_overlong_count
from lapsewatch.operators.accounts import users_of_type
from lapsewatch.operators.merging import merge_text_profiles
from lapsewatch.operators.profiles import gap_profiles, to_text
from lapsewatch.operators.scoring import filter_at_risk, score_text_profiles
from lapsewatch.plans.intake import (
    CARGO_LINES,
    HISTORY_LINES,
    NEW_PROFILE_LINES,
    UPDATED_HISTORY,
    USER_LINES,
    InputCache,
    JobOutput,
    LineCounts,
    report,
)
from lapsewatch.plans.settings import Settings, SettingsError
from lapsewatch.sources import lines
from lapsewatch.sources.location import Location
from lapsewatch.sources.sinks import (
    OutputValidator,
    find_overlapping_targets,
    replace_text,
    recover_target,
)

TARGET_SETTINGS = {
    "build": "new_profiles_path",
    "update": "updated_history_path",
    "score": "scores_path",
}
WINDOW_SETTINGS = {
    "rolling": ["as_of"],
    "fixed": ["window_start", "window_end"],
    "full": [],
}


def build(spark: SparkSession, settings: Settings) -> JobOutput:
    """Build profiles for ``user_type`` from the log window and write to ``new_profiles_path``."""
    begin(spark, settings, "build")
    with InputCache() as input_cache:
        profiles = build_profiles_from_log(spark, settings, input_cache)
        counts = settle(input_cache, settings, "build")
        return JobOutput(
            save_profiles(profiles, settings.new_profiles_path, settings), counts
        )


def update(
    spark: SparkSession, settings: Settings, new: DataFrame | None = None
) -> JobOutput:
    """Merge new profiles with the history (none on a first load) and write the updated history."""
    begin(spark, settings, "update", handed_over=new is not None)
    with InputCache() as input_cache:
        if new is None:
            parsed = parse_profiles(spark, settings, settings.new_profiles_path)
            new = input_cache.admit(NEW_PROFILE_LINES, parsed)
        history = None
        if not settings.first_load:
            parsed = parse_profiles(spark, settings, *settings.history_paths)
            history = input_cache.admit(HISTORY_LINES, parsed)
        counts = settle(input_cache, settings, "update")
        saved = save_history(
            merge_text_profiles(new, history, settings.compat), settings
        )
        return JobOutput(saved.rows, counts | saved.line_counts)


def score(
    spark: SparkSession, settings: Settings, profiles: DataFrame | None = None
) -> JobOutput:
    """Score the profiles selected by ``scored_profiles`` and save those assigned a risk code."""
    begin(spark, settings, "score", handed_over=profiles is not None)
    separator = settings.profile_separator
    with InputCache() as input_cache:
        if profiles is None:
            name = (
                NEW_PROFILE_LINES
                if get_upstream_job("score", settings) == "build"
                else HISTORY_LINES
            )
            path = getattr(settings, f"{settings.scored_profiles}_path")
            profiles = input_cache.admit(name, parse_profiles(spark, settings, path))
        counts = settle(input_cache, settings, "score")
        scores = filter_at_risk(
            score_text_profiles(profiles, settings.as_of, settings.compat)
        )
        rows = lines.format_scores(scores, separator)
        if settings.save:
            rows = lines.deserialize_scores(
                replace_text(rows, settings.scores_path), separator
            )
        return JobOutput(rows, counts)


def validate(spark: SparkSession, settings: Settings) -> dict[str, LineCounts]:
    """Count lines and quarantine bad ones for a run's inputs and any existing new profiles."""
    validate_settings(spark, settings, ["build"])
    parsed = {
        CARGO_LINES: parse_log(spark, settings),
        USER_LINES: parse_users(spark, settings),
    }
    if settings.history_paths and not settings.first_load:
        parsed[HISTORY_LINES] = parse_profiles(spark, settings, *settings.history_paths)
    if (
        settings.new_profiles_path
        and Location(spark, settings.new_profiles_path).exists()
    ):
        parsed[NEW_PROFILE_LINES] = parse_profiles(
            spark, settings, settings.new_profiles_path
        )
    with InputCache() as input_cache:
        input_cache.inspect(parsed)
        return settle(input_cache, settings, "validate")


def get_upstream_job(job: str, settings: Settings) -> str | None:
    """Return the job whose output ``job`` reads, if any."""
    uses_new_profiles = settings.scored_profiles == "new_profiles"
    return {"update": "build", "score": "build" if uses_new_profiles else "update"}.get(
        job
    )


def begin(
    spark: SparkSession, settings: Settings, job: str, handed_over: bool = False
) -> None:
    """Validate a job's settings and recover outputs that an interrupted run was overwriting."""
    validate_settings(spark, settings, [job], handed_over)
    if settings.save:
        for path in settings.output_paths.values():
            recover_target(Location(spark, path))


def validate_settings(
    spark: SparkSession,
    settings: Settings,
    jobs: Iterable[str],
    handed_over: bool = False,
) -> None:
    """Raise a single error listing all missing required settings and overlapping target paths.

    ``handed_over`` means the upstream output is passed in directly, so its path is not required.
    """
    jobs = list(jobs)
    required_by_job = {
        "build": ["users_path", "log_path", *WINDOW_SETTINGS[settings.window_kind]],
        "update": [] if settings.first_load else ["history_paths"],
        "score": ["as_of"],
    }
    required = []
    for job in jobs:
        required += required_by_job[job]
        upstream_job = get_upstream_job(job, settings)
        if upstream_job and upstream_job not in jobs and not handed_over:
            required.append(TARGET_SETTINGS[upstream_job])
        if settings.save:
            required += [TARGET_SETTINGS[job], "quarantine_path"]
    problems = settings.missing(*required)
    problems += find_overlapping_targets(
        spark, settings.input_paths, settings.output_paths
    )
    if problems:
        raise SettingsError(problems)


def build_profiles_from_log(
    spark: SparkSession, settings: Settings, intake: InputCache
) -> DataFrame:
    """Build text profiles from the raw log.

    The log is aggregated to one calendar per poster before joining to users, so both sides of the
    join scale with the number of users, however skewed the log is.
    """
    active_days = collect_calendar(col("post_day")).alias("days")
    posters = lines.count_lines(parse_log(spark, settings), ["user_id"], active_days)
    calendars = intake.admit(CARGO_LINES, posters)
    users = intake.admit(USER_LINES, parse_users(spark, settings))
    selected_users = users_of_type(users, settings.user_type)
    profiles = gap_profiles(
        calendars.join(selected_users, "user_id", "left_semi"), settings.compat
    )
    return to_text(profiles).select("user_id", "items", "last_day")


def parse_log(spark: SparkSession, settings: Settings) -> DataFrame:
    """Read and parse the log lines in the configured window."""
    if settings.log_window is None:
        log = lines.read_lines(spark, settings.log_path)
    else:
        days = lines.list_log_partitions(spark, settings.log_path, settings.log_window)
        log = lines.read_log_partitions(spark, settings.log_path, days)
    return lines.parse_cargo_lines(log, settings.layout)


def parse_users(spark: SparkSession, settings: Settings) -> DataFrame:
    """Read and parse the user export."""
    return lines.parse_user_lines(
        lines.read_lines(spark, settings.users_path), settings.layout
    )


def parse_profiles(spark: SparkSession, settings: Settings, *paths: str) -> DataFrame:
    """Read and parse the profile lines in the given directories."""
    return lines.parse_profile_lines(
        lines.read_lines(spark, *paths), settings.profile_separator
    )


def save_profiles(
    profiles: DataFrame,
    path: str,
    settings: Settings,
    validator: OutputValidator | None = None,
) -> DataFrame:
    """Overwrite a profile directory and read it back. If ``save`` is off, only format the lines."""
    rows = lines.format_profiles(profiles, settings.profile_separator)
    if settings.save:
        return lines.deserialize_profiles(
            replace_text(rows, path, validator), settings.profile_separator
        )
    if validator:
        validator(rows)
    return rows


def save_history(merged: DataFrame, settings: Settings) -> JobOutput:
    """Save merged profiles as the updated history, and count the lines that cannot be read back.

    A summed count that reaches ten digits is written untruncated and reported as a bad line. In
    strict mode this fails the job before anything is published.
    """
    counts = {}

    def validate_output(written: DataFrame) -> None:
        overlong = count_if(has_overlong_count("line"))
        n_lines, n_overlong = written.agg(count("*"), overlong).first()
        reasons = {"overlong_count": n_overlong} if n_overlong else {}
        counts[UPDATED_HISTORY] = LineCounts(
            empty=0, valid=n_lines - n_overlong, reasons=reasons
        )
        report(counts, settings.strict)

    return JobOutput(
        save_profiles(merged, settings.updated_history_path, settings, validate_output),
        counts,
    )


def settle(intake: InputCache, settings: Settings, step: str) -> dict[str, LineCounts]:
    """Count a step's input lines and write the bad lines to that step's quarantine partition."""
    quarantine = f"{settings.quarantine_path}/step={step}" if settings.save else None
    return intake.settle(settings.strict, quarantine)
