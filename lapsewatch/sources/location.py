"""Paths on any file system that Spark can access, using the session's Hadoop configuration."""

from uuid import uuid4

from pyspark.sql import SparkSession


class Location:
    """A fully qualified file or directory path with basic file system operations."""

    def __init__(self, spark: SparkSession, path: "str | Location") -> None:
        self.spark = spark
        hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
        self._fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._fs.makeQualified(hadoop_path)
        self._text = self._path.toString()

    def __str__(self) -> str:
        return self._text

    def __truediv__(self, child: str) -> "Location":
        return Location(self.spark, f"{self._text.rstrip('/')}/{child}")

    @property
    def name(self) -> str:
        return self._text.rpartition("/")[2]

    @property
    def parent(self) -> "Location":
        return Location(self.spark, self._path.getParent().toString())

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        return self._fs.getContentSummary(self._path).getLength()

    def overlaps(self, other: "Location") -> bool:
        """Return whether the paths are equal or one contains the other."""
        self_prefix, other_prefix = (
            f"{str(location).rstrip('/')}/" for location in (self, other)
        )
        return self_prefix.startswith(other_prefix) or other_prefix.startswith(
            self_prefix
        )

    def names(self, pattern: str = "*") -> list[str]:
        """Return the sorted names in this directory that match a glob pattern."""
        return [status.getPath().getName() for status in self._matches(pattern)]

    def last_name(self, pattern: str) -> str | None:
        """Return the last entry of :meth:`names`, if any, without fetching the others."""
        matches = self._matches(pattern)
        return matches[-1].getPath().getName() if len(matches) else None

    def make_folder(self) -> "Location":
        self._fs.mkdirs(self._path)
        return self

    def move_to(self, target: "Location") -> None:
        """Move this path with a single rename. The target must not already exist."""
        target.parent.make_folder()
        if target.exists() or not self._fs.rename(self._path, target._path):
            raise OSError(f"cannot move {self} to {target}")

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Create a small text file. The file must not already exist."""
        stream = self._fs.create(self._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def _matches(self, pattern: str):
        return self._fs.globStatus((self / pattern)._path) or []


class ManagedFolder(Location):
    """A new, randomly named directory. These are the only directories the library deletes."""

    def __init__(self, parent: Location, prefix: str) -> None:
        super().__init__(
            parent.spark, f"{str(parent).rstrip('/')}/{prefix}-{uuid4().hex}"
        )

    def discard(self) -> None:
        self._fs.delete(self._path, True)

    def discard_on_exit(self) -> None:
        self._fs.deleteOnExit(self.make_folder()._path)
