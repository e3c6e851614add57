"""Directory listing and small text file I/O on any Hadoop-compatible file system."""

from __future__ import annotations

import copy

from pyspark.sql import SparkSession


class Location:
    """A file or directory on local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
        self._file_system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> Location:
        child = copy.copy(self)
        child._path = self._path.suffix(f"/{name}")
        return child

    @property
    def uri(self) -> str:
        """The fully qualified path, including its scheme."""
        return self._file_system.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._file_system.exists(self._path)

    def names(self) -> list[str]:
        """Return the names of this directory's direct children, or an empty list if it doesn't exist."""
        entries = self._file_system.listStatus(self._path) if self.exists() else []
        return [entry.getPath().getName() for entry in entries]

    def sizes(self) -> dict[str, int]:
        """Return the size in bytes of each file directly in this directory, keyed by name."""
        return {
            entry.getPath().getName(): entry.getLen()
            for entry in self._file_system.listStatus(self._path)
        }

    def any_entry(self) -> Location | None:
        """Return an arbitrary entry without listing the whole directory, or ``None`` if it is empty."""
        entries = self._file_system.listStatusIterator(self._path)
        return self / entries.next().getPath().getName() if entries.hasNext() else None

    def move_to(self, target: Location) -> None:
        """Rename this file to ``target``, which must not already exist."""
        if not self._file_system.rename(self._path, target._path):
            raise OSError(f"could not move {self.uri} to {target.uri}")

    def read_text(self) -> str:
        stream = self._file_system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        stream = self._file_system.create(self._path, True)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
