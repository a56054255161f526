"""Helpers for directory metadata, marker files and appends on any Spark-supported file system."""

import posixpath
import random
import uuid
from collections.abc import Iterator

from pyspark.sql import DataFrameWriter, SparkSession


def with_safe_append(writer: DataFrameWriter) -> DataFrameWriter:
    """Configure the writer to append safely, even if an earlier append was killed.

    Hadoop commits all completed task output in the pending directory for the job's attempt ID,
    which is otherwise always 0. A unique attempt ID ensures a job commits only its own files.
    """
    attempt_id = random.SystemRandom().randrange(1, 2**31)
    return writer.mode("append").option(
        "mapreduce.job.application.attempt.id", attempt_id
    )


class Location:
    """A file or directory, resolved through the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path}/{name}")

    def _hadoop(self):
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    def exists(self) -> bool:
        """Return whether the path exists. Access and network errors propagate to the caller."""
        fs, path = self._hadoop()
        return fs.exists(path)

    def _visible_names(self) -> Iterator[str]:
        fs, path = self._hadoop()
        entries = fs.listStatus(path) if fs.exists(path) else []
        names = (entry.getPath().getName() for entry in entries)
        return (name for name in names if not name.startswith(("_", ".")))

    def names(self) -> list[str]:
        """Return the sorted entry names visible to Spark, or [] if the directory is missing."""
        return sorted(self._visible_names())

    def any_entry(self) -> "Location | None":
        """Return an arbitrary entry visible to Spark, or None if there is none."""
        return next((self / name for name in self._visible_names()), None)

    def uri(self) -> str:
        """Return the fully qualified URI."""
        fs, path = self._hadoop()
        return fs.makeQualified(path).toUri().toString()

    def depth(self) -> int:
        """Return the number of path components below the file system root."""
        fs, path = self._hadoop()
        return fs.makeQualified(path).depth()

    def size(self) -> int:
        """Return the total size of the file or directory in bytes."""
        fs, path = self._hadoop()
        return fs.getContentSummary(path).getLength()

    def make_folder(self) -> None:
        """Create the directory and any missing parents."""
        fs, path = self._hadoop()
        if not fs.mkdirs(path):
            raise OSError(f"cannot create {self.path}")

    def rename(self, target: "Location") -> None:
        """Move this path to ``target``, which must not already exist."""
        if target.exists():
            raise FileExistsError(target.path)
        fs, path = self._hadoop()
        destination = target._hadoop()[1]
        fs.mkdirs(destination.getParent())
        if not fs.rename(path, destination):
            raise OSError(f"cannot rename {self.path} to {target.path}")

    def create(self, content: str | bytes = "") -> None:
        """Create a small file atomically by writing a temporary file and renaming it."""
        temp_file = (
            Location(self.spark, posixpath.dirname(self.path)) / f"_{uuid.uuid4().hex}"
        )
        fs, path = temp_file._hadoop()
        stream = fs.create(path, False)
        try:
            stream.write(content.encode() if isinstance(content, str) else content)
        finally:
            stream.close()
        temp_file.rename(self)

    def read_text(self) -> str:
        """Read a small file into a string."""
        fs, path = self._hadoop()
        stream = fs.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()


class OwnFolder(Location):
    """A directory created by the current run, and the only kind of path the run may delete."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        if self.exists():
            raise FileExistsError(self.path)
        self.make_folder()

    @classmethod
    def inside(cls, parent: Location, prefix: str) -> "OwnFolder":
        """Create a uniquely named directory under ``parent``."""
        return cls(parent.spark, (parent / f"{prefix}-{uuid.uuid4().hex}").path)

    def remove(self) -> None:
        """Delete the directory recursively."""
        fs, path = self._hadoop()
        fs.delete(path, True)

    def remove_at_exit(self) -> None:
        """Mark the directory for deletion when the application exits."""
        fs, path = self._hadoop()
        fs.deleteOnExit(path)
