"""An append-only Parquet table partitioned by day, so jobs read only the partitions they need."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import collect_set, greatest, least, lit

from lapsewatch.sources.location import Location, ManagedFolder
from lapsewatch.sources.sinks import archive_folder, staged_beside

# Out-of-range dates, e.g. from incorrect clocks, are clamped to the first or last partition. This
# bounds the number of partitions and therefore the size of every partition listing.
FIRST_DAY = date(2000, 1, 1)
LAST_DAY = date(2099, 12, 31)
MAX_PARTS = 16


class DayPartitionedTable:
    """A table partitioned by the date in ``day_column``. Supports one writer at a time.

    An append adds one part to each affected partition and is atomic per partition. A partition
    that reaches ``max_parts`` parts is compacted into one ``whole`` part, which supersedes all
    earlier parts.
    """

    def __init__(
        self, root: Location, schema: str, day_column: str, max_parts: int = MAX_PARTS
    ) -> None:
        self._root = root
        self._schema = schema
        self._day_column = day_column
        self._max_parts = max_parts
        self._written: dict[str, ManagedFolder] = {}

    def read(self) -> DataFrame:
        return self._read(self._days())

    def on_days_of(self, df: DataFrame) -> DataFrame:
        """Read the partitions for the days in ``df`` without listing or opening any others."""
        return self._read(df.agg(collect_set(self._folder_name())).first()[0])

    def append(self, df: DataFrame) -> None:
        with staged_beside(self._root) as staging_dir:
            by_day_df = df.withColumn("folder", self._folder_name()).hint(
                "rebalance", "folder"
            )
            by_day_df.write.parquet(str(staging_dir), partitionBy="folder")
            for name in staging_dir.names("folder=*"):
                day = name.removeprefix("folder=")
                if (
                    len(self._add_part(staging_dir / name, day, "rows")) + 1
                    >= self._max_parts
                ):
                    self._compact(day)

    def drop_before(self, cutoff_day: date) -> None:
        """Drop all partitions earlier than ``cutoff_day``."""
        for day in self._days():
            if day < str(min(cutoff_day, LAST_DAY)):
                self._drop_parts(day, self._parts(day))
                archive_folder(self._root / day)

    def _folder_name(self) -> Column:
        day = least(greatest(self._day_column, lit(FIRST_DAY)), lit(LAST_DAY))
        return day.cast("string")

    def _days(self) -> list[str]:
        return self._root.names("????-??-??")

    def _parts(self, day: str) -> list[str]:
        names = (self._root / day).names("[0-9]*")
        return names[
            max((i for i, name in enumerate(names) if "-whole-" in name), default=0) :
        ]

    def _read(self, days: Iterable[str]) -> DataFrame:
        paths = [
            f"{self._root}/{day}/{part}" for day in days for part in self._parts(day)
        ]
        return self._root.spark.read.schema(self._schema).parquet(*paths)

    def _add_part(self, staging_dir: Location, day: str, part_type: str) -> list[str]:
        """Move a staged directory into its partition and return the preceding parts."""
        previous_parts = self._parts(day)
        part_number = (
            int(previous_parts[-1].partition("-")[0]) + 1 if previous_parts else 0
        )
        part = ManagedFolder(self._root / day, f"{part_number:012d}-{part_type}")
        staging_dir.move_to(part)
        self._written[part.name] = part
        return previous_parts

    def _compact(self, day: str) -> None:
        with staged_beside(self._root) as staging_dir:
            self._read([day]).hint("rebalance").write.parquet(str(staging_dir))
            self._drop_parts(day, self._add_part(staging_dir, day, "whole"))

    def _drop_parts(self, day: str, parts: Iterable[str]) -> None:
        """Delete each part if this run wrote it; otherwise archive it."""
        for part in parts:
            if part in self._written:
                self._written.pop(part).discard()
            else:
                archive_folder(self._root / day / part)
