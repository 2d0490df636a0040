"""Sinks that publish results without exposing partially written directories to readers.

Output is staged next to its target and then renamed into place. Replaced output is never deleted:
it is archived for rollback in a sibling ``_previous`` directory, which Spark ignores. If a job is
killed between the two renames, the next run restores the previous output.
"""

from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import UTC, datetime
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession

from lapsewatch.sources.location import Location, ManagedFolder

BACKUP_DIR = "_previous"
# Marks the previous output in BACKUP_DIR until its replacement is in place.
REPLACING_SUFFIX = ".replacing"

OutputValidator = Callable[[DataFrame], None]


def find_overlapping_targets(
    spark: SparkSession, inputs: Mapping[str, str], outputs: Mapping[str, str]
) -> list[str]:
    """Return a message for each overlap between an output path and an input or another output."""
    locations = {
        name: Location(spark, path) for name, path in {**outputs, **inputs}.items()
    }
    return [
        f"{name} ({locations[name]}) overlaps {other} ({locations[other]})"
        for name, other in combinations(locations, 2)
        if name in outputs and locations[name].overlaps(locations[other])
    ]


def replace_table(df: DataFrame, path: str | Location) -> DataFrame:
    """Replace a Parquet directory with ``df`` and read it back."""
    _publish(df, Location(df.sparkSession, path), "parquet")
    return df.sparkSession.read.schema(df.schema).parquet(str(path))


def replace_text(
    df: DataFrame, path: str | Location, validator: OutputValidator | None = None
) -> DataFrame:
    """Replace a text directory with the ``line`` column of ``df`` and read it back.

    ``validator`` runs on the staged lines first. If it raises, the target is left unchanged.
    """
    _publish(df.select("line"), Location(df.sparkSession, path), "text", validator)
    return df.sparkSession.read.text(str(path)).toDF("line")


def replace_partitions(
    df: DataFrame, path: str | Location, column: str, partition_values: Iterable[str]
) -> DataFrame:
    """Overwrite only the partitions in ``partition_values`` with ``df`` and read the table back.

    Unlike Spark's dynamic partition overwrite, this also archives partitions that are now empty.
    """
    table = Location(df.sparkSession, path)
    recover_partitions(table)
    with staged_beside(table) as staging_dir:
        df.write.parquet(str(staging_dir), partitionBy=column)
        if table.exists():
            for value in partition_values:
                _swap_in_staged(
                    staging_dir / f"{column}={value}", table / f"{column}={value}"
                )
        else:
            staging_dir.move_to(table)
    return df.sparkSession.read.schema(df.schema).parquet(str(table)).select(df.columns)


def append_batch(df: DataFrame, table: Location, batch_id: int) -> None:
    """Append a micro-batch to a Parquet table idempotently, skipping replayed batches."""
    target = table / f"batch={batch_id}"
    if not target.exists():
        _publish(df, target, "parquet")


def read_batches(table: Location, schema: str) -> DataFrame:
    """Read all rows written by :func:`append_batch`. The result is empty before the first batch."""
    return (
        table.spark.read.schema(schema).parquet(str(table.make_folder())).drop("batch")
    )


def recover_target(target: Location) -> None:
    """Recover from an interrupted replacement of ``target``. Only its sole writer may call this."""
    backup = _rollback_path(target)
    if backup.exists():
        backup.move_to(_archive_path(target) if target.exists() else target)


def recover_partitions(table: Location) -> None:
    """Run :func:`recover_target` on every partition whose replacement was interrupted."""
    for name in (table / BACKUP_DIR).names(f"*{REPLACING_SUFFIX}"):
        recover_target(table / name.removesuffix(REPLACING_SUFFIX))


def archive_folder(folder: Location) -> None:
    """Move ``folder`` into the sibling ``_previous`` directory."""
    folder.move_to(_archive_path(folder))


@contextmanager
def staged_beside(target: Location) -> Iterator[ManagedFolder]:
    """Yield a staging directory that can be renamed to ``target``, deleting leftovers on exit."""
    staging_dir = ManagedFolder(target.parent, ".staged")
    try:
        yield staging_dir
    finally:
        staging_dir.discard()


def _publish(
    df: DataFrame,
    target: Location,
    file_format: str,
    validator: OutputValidator | None = None,
) -> None:
    recover_target(target)
    with staged_beside(target) as staging_dir:
        staged_output = staging_dir / "rows"
        df.write.save(str(staged_output), format=file_format)
        if validator:
            validator(
                df.sparkSession.read.load(str(staged_output), file_format, df.schema)
            )
        _swap_in_staged(staged_output, target)


def _swap_in_staged(staged_output: Location, target: Location) -> None:
    """Archive ``target`` and move any staged output into its place, rolling back on failure."""
    if staged_output.exists():
        try:
            if target.exists():
                target.move_to(_rollback_path(target))
            staged_output.move_to(target)
        finally:
            recover_target(target)
    elif target.exists():
        archive_folder(target)


def _rollback_path(target: Location) -> Location:
    return target.parent / f"{BACKUP_DIR}/{target.name}{REPLACING_SUFFIX}"


def _archive_path(target: Location) -> Location:
    return (
        target.parent
        / f"{BACKUP_DIR}/{target.name}-{datetime.now(UTC):%Y%m%dT%H%M%S%f}"
    )
