"""Scratch space in the shared folder that the cluster names in ``spark.checkpoint.dir``."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from lapsewatch.sources.location import Location, ManagedFolder


def new_workspace(spark: SparkSession, purpose: str) -> ManagedFolder:
    """Create an empty directory accessible to all executors and deleted on application exit."""
    workspace = ManagedFolder(Location(spark, _get_shared_folder(spark)), purpose)
    workspace.discard_on_exit()
    return workspace


@contextmanager
def temporary_workspace(spark: SparkSession, purpose: str) -> Iterator[Location]:
    """Yield a :func:`new_workspace` and delete it when the context exits."""
    workspace = new_workspace(spark, purpose)
    try:
        yield workspace
    finally:
        workspace.discard()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` until the context exits. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to truncate lineage. The result survives executor loss."""
    _get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Materialize a large result as Parquet, a columnar alternative to :func:`checkpoint`.

    Spark retains shuffle files until the JVM garbage-collects their handles, so this requests a GC.
    A job's peak disk usage is then that of its largest step rather than the sum of all steps.
    """
    spark = rows.sparkSession
    table_path = str(new_workspace(spark, purpose) / "rows")
    rows.write.parquet(table_path, compression="zstd")
    spark._jvm.System.gc()
    return spark.read.schema(rows.schema).parquet(table_path)


def _get_shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_dir
    if not shared_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        local_dir = ManagedFolder(
            Location(spark, f"file:{tempfile.gettempdir()}"), "lapsewatch"
        )
        local_dir.discard_on_exit()
        shared_dir = str(local_dir)
    if not checkpoint_dir:
        sc.setCheckpointDir(shared_dir)
    return shared_dir
