"""File operations that Spark's readers and writers do not provide, for any Hadoop-compatible file system."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class Location:
    """A file or folder URI, resolved with Spark's Hadoop configuration."""

    def __init__(self, spark: SparkSession, uri: str):
        self.uri = str(uri).rstrip("/")
        self._spark = spark
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.uri)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> Location:
        return Location(self._spark, f"{self.uri}/{name}")

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def is_empty_file(self) -> bool:
        status = self._fs.getFileStatus(self._path)
        return status.isFile() and status.getLen() == 0

    def names(self, pattern: str = "*") -> list[str]:
        """Return the sorted names of the folder's entries that match a glob pattern."""
        if not self.exists():
            return []
        glob_filter = getattr(self._spark._jvm, "org.apache.hadoop.fs.GlobFilter")(
            pattern
        )
        return sorted(
            entry.getPath().getName()
            for entry in self._fs.listStatus(self._path, glob_filter)
        )

    def make_folder(self) -> None:
        self._fs.mkdirs(self._path)

    def read_bytes(self) -> bytes:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def write_bytes(self, content: bytes) -> None:
        """Write bytes to a new file. Raises if the file already exists."""
        stream = self._fs.create(self._path, False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def move_to(self, target: Location) -> None:
        """Rename without overwriting."""
        if target.exists():
            raise FileExistsError(target.uri)
        if not self._fs.rename(self._path, target._path):
            raise OSError(f"Could not move {self.uri} to {target.uri}")


class TemporaryFolder(Location):
    """A new, uniquely named folder that is deleted on application exit. The library deletes no other paths."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, f"{parent.rstrip('/')}/farehouse-{uuid.uuid4().hex}")
        self.make_folder()
        self._fs.deleteOnExit(self._path)

    def remove(self) -> None:
        self._fs.cancelDeleteOnExit(self._path)
        self._fs.delete(self._path, True)
