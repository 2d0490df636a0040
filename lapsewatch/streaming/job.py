"""Base class for streaming jobs: file sources, query startup and checkpoint recovery."""

from abc import ABC, abstractmethod

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, datediff, lit
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from lapsewatch.sources.keyed_table import KeyedTable
from lapsewatch.sources.location import Location
from lapsewatch.sources.scratch import cached
from lapsewatch.sources.tables import MESSAGE_SCHEMA

# A message is on time if it is delivered at most this many days after it was posted.
GRACE_DAYS = 7
# A file backlog is processed in micro-batches of this size, oldest files first.
MAX_BATCH_BYTES = 32 << 30


def is_on_time() -> Column:
    """True for messages with a shipper that were delivered within the grace period; never null."""
    within_grace_period = datediff("dt", "post_day").between(0, GRACE_DAYS)
    return coalesce(col("shipper_id").isNotNull() & within_grace_period, lit(False))


def is_batch_committed(table: KeyedTable, batch_id: int) -> bool:
    """Return whether a batch was already applied to a table that commits with ``batch=<id>``."""
    return batch_id <= table.progress.get("batch", -1)


class StreamJob(ABC):
    """A streaming job over a file source. Its tables and checkpoint are stored under ``root``.

    Restarting a job on the same root resumes from the checkpoint. Spark may then replay the last
    micro-batch with the same batch ID, so :meth:`write_batch` must be idempotent.
    """

    file_format = "parquet"
    file_schema = MESSAGE_SCHEMA
    output_mode = "append"

    def __init__(self, root: Location) -> None:
        self.root = root

    def source(self, reader: DataStreamReader, input_dir: str) -> DataFrame:
        """Load the input files as a streaming DataFrame."""
        return reader.load(input_dir, self.file_format, self.file_schema)

    @abstractmethod
    def transform(self, source: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations, including any stateful operators."""

    def condense(self, batch: DataFrame) -> DataFrame:
        """Aggregate one micro-batch of :meth:`transform` output before it is cached for reuse."""
        return batch

    @abstractmethod
    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Write one aggregated, non-empty micro-batch to the job's tables."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the job's main table as of the last completed micro-batch."""

    def start(
        self,
        input_dir: str,
        every: str | None = None,
        max_batch_bytes: int | None = MAX_BATCH_BYTES,
    ) -> StreamingQuery:
        """Start or resume the query, reading files recursively from ``input_dir``.

        ``every`` is the trigger interval, such as ``"1 minute"``. If omitted, the query processes
        all available files and stops. Each micro-batch reads up to ``max_batch_bytes``, but always
        at least one file.
        """
        rate_limit_options = (
            {"maxBytesPerTrigger": max_batch_bytes} if max_batch_bytes else {}
        )
        reader = self.root.spark.readStream.options(
            recursiveFileLookup=True, **rate_limit_options
        )
        trigger = {"processingTime": every} if every else {"availableNow": True}
        return (
            self.transform(self.source(reader, input_dir))
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", str(self.root / "checkpoint"))
            .foreachBatch(self._process)
            .trigger(**trigger)
            .start()
        )

    def drain(
        self, input_dir: str, max_batch_bytes: int | None = MAX_BATCH_BYTES
    ) -> None:
        """Process all files that have arrived since the last run, blocking until done."""
        self.start(input_dir, max_batch_bytes=max_batch_bytes).awaitTermination()

    def _process(self, batch: DataFrame, batch_id: int) -> None:
        # count() evaluates each partition exactly once, which Spark needs to commit operator state.
        with cached(self.condense(batch)) as aggregated:
            if aggregated.count():
                self.write_batch(aggregated, batch_id)
