"""Streaming ingestion of text files: raw cargo logs and profile updates."""

from pyspark.sql import DataFrame

from lapsewatch.operators.merging import MERGED_PROFILE_SCHEMA, merge_text_profiles
from lapsewatch.sources import lines
from lapsewatch.sources.day_table import DayPartitionedTable
from lapsewatch.sources.keyed_table import KeyedTable
from lapsewatch.sources.lines import SEPARATOR, STANDARD_LAYOUT, RawLayout
from lapsewatch.sources.location import Location
from lapsewatch.sources.sinks import append_batch, read_batches
from lapsewatch.streaming.job import StreamJob, is_batch_committed


class TextStreamJob(StreamJob):
    """A streaming job over text files that quarantines invalid lines."""

    file_format = "text"
    file_schema = "line string"

    def read_quarantine(self) -> DataFrame:
        """Return all quarantined lines with their rejection reason and per-batch count."""
        return read_batches(
            self.root / "quarantine", "line string, reason string, n_lines bigint"
        )

    def _set_aside(self, batch: DataFrame, batch_id: int) -> None:
        append_batch(
            lines.count_rejected_lines(batch), self.root / "quarantine", batch_id
        )


class ActiveDayIngest(TextStreamJob):
    """Appends each (shipper, active day) pair to a table the first time it is seen.

    Lines may arrive arbitrarily late, so a watermark cannot bound deduplication state. Batches are
    deduplicated against the target table instead. It is partitioned by day, and each batch reads
    only the partitions for the days it contains.
    """

    def __init__(
        self, root: Location, shippers: DataFrame, layout: RawLayout = STANDARD_LAYOUT
    ) -> None:
        super().__init__(root)
        self._shippers = shippers
        self._layout = layout
        self._days = DayPartitionedTable(
            root / "active_days", "user_id string, post_day date", "post_day"
        )

    def transform(self, source: DataFrame) -> DataFrame:
        return lines.parse_cargo_lines(source, self._layout)

    def condense(self, batch: DataFrame) -> DataFrame:
        return lines.count_lines(batch, ["user_id", "post_day"])

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        self._set_aside(batch, batch_id)
        postings = lines.select_valid_rows(batch).select("user_id", "post_day")
        shipper_postings = postings.join(self._shippers, "user_id", "left_semi")
        existing_days = self._days.on_days_of(postings)
        self._days.append(
            shipper_postings.join(existing_days, ["user_id", "post_day"], "left_anti")
        )

    def read(self) -> DataFrame:
        return self._days.read()


class ProfileUpdates(TextStreamJob):
    """Merges each incoming profile line into the history table exactly once.

    Merging sums counts and is not idempotent, so the batch ID is committed together with its rows.
    """

    def __init__(self, root: Location, separator: str = SEPARATOR) -> None:
        super().__init__(root)
        self._separator = separator
        self._history = KeyedTable(root / "history", MERGED_PROFILE_SCHEMA, ["user_id"])

    def start_from(self, profiles: DataFrame) -> None:
        """Initialize the history table from text profiles, unless it already exists."""
        if self._history.version == 0:
            self._history.replace(merge_text_profiles(profiles))

    def transform(self, source: DataFrame) -> DataFrame:
        return lines.parse_profile_lines(source, self._separator)

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        self._set_aside(batch, batch_id)
        if not is_batch_committed(self._history, batch_id):
            new_profiles = lines.select_valid_rows(batch)
            merged = merge_text_profiles(
                new_profiles, self._history.matching(new_profiles)
            )
            self._history.upsert(merged, batch=batch_id)

    def read(self) -> DataFrame:
        return self._history.read()
