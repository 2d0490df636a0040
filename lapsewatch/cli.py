"""Command-line interface: ``python -m lapsewatch`` or ``spark-submit lapsewatch/__main__.py``."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import SparkSession

from lapsewatch.dates import DayWindow, to_date
from lapsewatch.plans import loads, text_jobs
from lapsewatch.plans.catch_up import OverlappingPeriodError, catch_up
from lapsewatch.plans.intake import BadLinesError
from lapsewatch.plans.lapse_run import JOBS, read_settings, run_jobs
from lapsewatch.plans.settings import SettingsError
from lapsewatch.queries.catalog import all_queries
from lapsewatch.session import create_session
from lapsewatch.sources.lines import SEPARATOR, RawLayout
from lapsewatch.sources.location import Location
from lapsewatch.sources.sinks import replace_table
from lapsewatch.streaming.catalog import STREAMS
from lapsewatch.streaming.job import MAX_BATCH_BYTES

EXIT_OK = 0
EXIT_JOB_FAILED = 1
EXIT_REFUSED = 2

LOADS = {
    "users": loads.load_users,
    "log": loads.load_log,
    "profiles": loads.load_profiles,
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("lapsewatch").setLevel(logging.INFO)
    try:
        return options.command(create_session(), options)
    except (SettingsError, OverlappingPeriodError, BadLinesError) as error:
        print(f"refused: {error}", file=sys.stderr)
        return EXIT_REFUSED


def _run_command(spark: SparkSession, options: argparse.Namespace) -> int:
    """Build profiles from the raw log, merge them into the history and publish the risk list."""
    settings = read_settings(spark, options.settings, **_given(as_of=options.as_of))
    report = run_jobs(spark, settings, options.job or JOBS)
    for job in report.jobs:
        print(f"{job}: {report.status(job)}")
    return EXIT_JOB_FAILED if report.error else EXIT_OK


def _catch_up_command(spark: SparkSession, options: argparse.Namespace) -> int:
    """Backfill missed periods into the history, each exactly once. Safe to rerun."""
    catch_up(
        spark, read_settings(spark, options.settings), options.store, options.run_dates
    )
    print("catch-up: succeeded")
    return EXIT_OK


def _validate_command(spark: SparkSession, options: argparse.Namespace) -> int:
    """Validate a run's text inputs and quarantine each invalid line with its rejection reason."""
    for name, counts in text_jobs.validate(
        spark, read_settings(spark, options.settings)
    ).items():
        print(f"{name}: {counts}")
    return EXIT_OK


def _load_command(spark: SparkSession, options: argparse.Namespace) -> int:
    """Load a text input into a typed Parquet table."""
    layout = RawLayout(separator=options.separator)
    config = loads.LoadConfig(
        options.source, options.target, options.quarantine, options.strict, layout
    )
    if options.window and options.kind != "log":
        raise SettingsError(["--window: only the log has daily folders"])
    window_kwargs = _given(window=options.window and DayWindow(*options.window))
    for name, counts in LOADS[options.kind](
        spark, config, **window_kwargs
    ).line_counts.items():
        print(f"{name}: {counts}")
    return EXIT_OK


def _unload_command(spark: SparkSession, options: argparse.Namespace) -> int:
    """Export a loaded profile table in the profile text format."""
    exported = loads.export_profiles(
        spark, options.table, options.target, options.separator
    )
    print(f"unload: {exported.count()} lines")
    return EXIT_OK


def _stream_command(spark: SparkSession, options: argparse.Namespace) -> int:
    """Update a table incrementally as files arrive in a folder. Resumes from its checkpoint."""
    loads.validate_no_path_overlap(
        spark, options.inbox, root=options.root, **_given(copy=options.copy_to)
    )
    job = STREAMS[options.name](Location(spark, options.root), options.using)
    job.start(options.inbox, options.every, options.max_batch_bytes).awaitTermination()
    if options.copy_to:
        replace_table(job.read(), options.copy_to)
    print(f"{options.name}: caught up")
    return EXIT_OK


def _report_command(spark: SparkSession, options: argparse.Namespace) -> int:
    """Run a predefined query over a folder of Parquet tables and save its result."""
    query = all_queries()[options.name]
    if options.as_of and "as_of" not in inspect.signature(query).parameters:
        raise SettingsError([f"--as-of: {options.name} does not depend on a date"])
    loads.validate_no_path_overlap(spark, options.tables, target=options.target)
    result = query(spark, options.tables, **_given(as_of=options.as_of))
    print(f"{options.name}: {replace_table(result, options.target).count()} rows")
    return EXIT_OK


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="lapsewatch", description="Customer-lapse jobs on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, registry: dict | None = None
    ) -> argparse.ArgumentParser:
        """Add a subcommand. Any ``registry`` keys become ``name`` choices, listed in its help."""
        help_entries = (
            f"  {key}\n      {_docstring_summary(value)}"
            for key, value in (registry or {}).items()
        )
        subparser = subparsers.add_parser(
            name,
            help=_docstring_summary(handler),
            description=_docstring_summary(handler),
            epilog="\n".join(["names:", *help_entries]) if registry else None,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(command=handler)
        if registry:
            subparser.add_argument(
                "name", choices=registry, metavar="name", help="one of those below"
            )
        return subparser

    run_parser = add_command("run", _run_command)
    run_parser.add_argument("settings", help="path of the settings file")
    run_parser.add_argument(
        "--job", action="append", choices=JOBS, help="run only this job; repeatable"
    )
    run_parser.add_argument(
        "--as-of",
        type=_parse_date_arg,
        help="the run date or 'today', instead of the file's",
    )

    catch_up_parser = add_command("catch-up", _catch_up_command)
    catch_up_parser.add_argument("settings", help="path of the settings file")
    catch_up_parser.add_argument(
        "store", help="folder that keeps the history and the merged periods"
    )
    catch_up_parser.add_argument(
        "run_dates", nargs="+", type=_parse_date_arg, help="the last day of each period"
    )

    validate_parser = add_command("validate", _validate_command)
    validate_parser.add_argument("settings", help="path of the settings file")

    load_parser = add_command("load", _load_command)
    load_parser.add_argument("kind", choices=LOADS)
    load_parser.add_argument("source", help="text file or folder")
    load_parser.add_argument("target", help="folder of the table")
    load_parser.add_argument("quarantine", help="folder for the bad lines")
    load_parser.add_argument(
        "--separator", default=SEPARATOR, help="between fields (default: #)"
    )
    load_parser.add_argument(
        "--strict", action="store_true", help="fail on any bad line"
    )
    load_parser.add_argument(
        "--window",
        nargs=2,
        type=_parse_date_arg,
        metavar=("AFTER", "LAST"),
        help="reload only these days",
    )

    unload_parser = add_command("unload", _unload_command)
    unload_parser.add_argument("table", help="folder of the profile table")
    unload_parser.add_argument("target", help="text folder to replace")
    unload_parser.add_argument(
        "--separator", default=SEPARATOR, help="between fields (default: #)"
    )

    stream_parser = add_command("stream", _stream_command, STREAMS)
    stream_parser.add_argument("inbox", help="folder in which the files arrive")
    stream_parser.add_argument(
        "root", help="folder for the job's tables and checkpoint"
    )
    stream_parser.add_argument(
        "--using", help="path of the job's static input, if it has one"
    )
    stream_parser.add_argument(
        "--max-batch-bytes",
        type=int,
        default=MAX_BATCH_BYTES,
        help="work off a backlog in batches of this many bytes of files (default: 32 GiB)",
    )
    mode_group = stream_parser.add_mutually_exclusive_group()
    mode_group.add_argument(
        "--every", help="keep running, with an interval such as '1 minute'"
    )
    mode_group.add_argument(
        "--copy-to", help="once caught up, save the job's table as plain Parquet"
    )

    report_parser = add_command("report", _report_command, all_queries())
    report_parser.add_argument("tables", help="folder that holds <table>.parquet")
    report_parser.add_argument(
        "target", help="Parquet folder to replace with the result"
    )
    report_parser.add_argument(
        "--as-of", type=_parse_date_arg, help="the reporting date or 'today'"
    )
    return parser


def _parse_date_arg(text: str) -> date:
    return date.today() if text == "today" else to_date(text)


def _given(**kwargs: object) -> dict[str, object]:
    return {name: value for name, value in kwargs.items() if value is not None}


def _docstring_summary(obj: object) -> str:
    return inspect.getdoc(obj).partition("\n")[0]
