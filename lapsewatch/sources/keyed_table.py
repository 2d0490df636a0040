"""A Parquet table with a primary key, for jobs that read and upsert the same rows across runs."""

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass, field
from typing import Any

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import broadcast, desc, lit, row_number

from lapsewatch.sources.location import Location, ManagedFolder

MAX_SEGMENTS = 16
# Lookups of up to this many keys use a broadcast join. Larger lookups shuffle both sides.
MAX_BROADCAST_KEYS = 2_000_000


@dataclass(frozen=True)
class _Commit:
    version: int = 0
    segments: list[str] = field(default_factory=list)
    progress: dict[str, Any] = field(default_factory=dict)


class KeyedTable:
    """A merge-on-read table with one row per key and atomic commits.

    An upsert writes only the changed rows as a new segment, and reads return the latest row per
    key. At ``max_segments`` segments, the newer ones are compacted; a much larger older segment is
    left as is. A change becomes visible once its commit file is in place. That file also stores
    the job's ``progress``, such as the loads applied so far, so data and metadata stay consistent
    after an interruption. Supports one writer at a time.
    """

    def __init__(
        self,
        root: Location,
        schema: str,
        keys: Sequence[str],
        max_segments: int = MAX_SEGMENTS,
    ) -> None:
        self._root = root
        self._keys = list(keys)
        self._max_segments = max_segments
        self._stored_schema = f"{schema}, _version bigint, _deleted boolean"
        self._commits = root / "commits"
        self._written: list[ManagedFolder] = []

    @property
    def version(self) -> int:
        """The number of changes committed so far."""
        return self._head().version

    @property
    def progress(self) -> dict[str, Any]:
        """The latest committed value of each progress entry."""
        return self._head().progress

    def read(self) -> DataFrame:
        """Return all current rows."""
        return self._current(self._head().segments)

    def matching(self, rows: DataFrame, on: Sequence[str] | None = None) -> DataFrame:
        """Return the current rows that match ``rows`` on the full key or the key columns ``on``.

        Other rows are filtered out on read, so only matching rows are shuffled and deduplicated.
        """
        segments = self._head().segments
        keys = rows.select(*(on or self._keys)).distinct()
        if segments and keys.count() <= MAX_BROADCAST_KEYS:
            keys = broadcast(keys)
        return self._current(segments, keys if segments else None)

    def keys_where(self, condition: Column) -> DataFrame:
        """Return the keys of all row versions that satisfy ``condition``, using only a scan."""
        return self._stored(self._head().segments).where(condition).select(self._keys)

    def where(self, condition: Column) -> DataFrame:
        """Filter the current rows by a selective condition, deduplicating only candidate keys."""
        return self.matching(self.keys_where(condition)).where(condition)

    def replace(self, rows: DataFrame, **progress: Any) -> None:
        """Overwrite the table with ``rows``."""
        self._commit(
            self._head(), rows.withColumn("_deleted", lit(False)), [], progress
        )

    def upsert(
        self, rows: DataFrame, deletes: DataFrame | None = None, **progress: Any
    ) -> None:
        """Upsert ``rows`` and delete the keys in ``deletes``. Keys must be unique across both."""
        head = self._head()
        changes_df = rows.withColumn("_deleted", lit(False))
        if deletes is not None:
            tombstones_df = deletes.select(*self._keys, lit(True).alias("_deleted"))
            changes_df = changes_df.unionByName(tombstones_df, allowMissingColumns=True)
        self._commit(head, changes_df, head.segments, progress)
        if len(head.segments) + 1 >= self._max_segments:
            self._compact()

    def _head(self) -> _Commit:
        name = self._commits.last_name("*.json")
        return (
            _Commit(**json.loads((self._commits / name).read_text()))
            if name
            else _Commit()
        )

    def _stored(self, segments: list[str]) -> DataFrame:
        paths = [f"{self._root}/{segment}" for segment in segments]
        return self._root.spark.read.schema(self._stored_schema).parquet(*paths)

    def _newest(self, segments: list[str], keys: DataFrame | None = None) -> DataFrame:
        stored_df = self._stored(segments)
        if keys is not None:
            stored_df = stored_df.join(keys, keys.columns, "left_semi").select(
                stored_df.columns
            )
        if len(segments) <= 1:
            return stored_df
        row_num = row_number().over(
            Window.partitionBy(self._keys).orderBy(desc("_version"))
        )
        return stored_df.withColumn("_age", row_num).where("_age = 1").drop("_age")

    def _current(self, segments: list[str], keys: DataFrame | None = None) -> DataFrame:
        return (
            self._newest(segments, keys)
            .where("NOT _deleted")
            .drop("_version", "_deleted")
        )

    def _compact(self) -> None:
        """Merge segments, starting at the oldest that is no larger than all newer ones combined."""
        head = self._head()
        sizes = [(self._root / segment).size() for segment in head.segments]
        candidate_indices = (
            i for i, size in enumerate(sizes) if size <= sum(sizes[i + 1 :])
        )
        if start := next(candidate_indices, max(len(sizes) - 2, 0)):
            self._commit(
                head, self._newest(head.segments[start:]), head.segments[:start], {}
            )
        else:
            self.replace(self.read())

    def _commit(
        self, head: _Commit, rows: DataFrame, kept: list[str], progress: dict
    ) -> None:
        version = head.version + 1
        segment = ManagedFolder(self._root, f"rows-{version}")
        rows.withColumn("_version", lit(version).cast("bigint")).write.parquet(
            str(segment)
        )
        commit = _Commit(version, [*kept, segment.name], {**head.progress, **progress})
        commit_file = segment / "_commit"
        commit_file.write_text(json.dumps(asdict(commit)))
        commit_file.move_to(self._commits / f"{version:012d}.json")
        self._written.append(segment)
        self._discard_superseded({*head.segments, *commit.segments})

    def _discard_superseded(self, referenced_segments: set[str]) -> None:
        """Delete this run's segments that neither the current nor the previous version uses."""
        for segment in [s for s in self._written if s.name not in referenced_segments]:
            segment.discard()
            self._written.remove(segment)
