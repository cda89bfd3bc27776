"""Directory and small-file operations on any storage that Spark can access."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A directory on a Hadoop-compatible file system. It does not have to exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self._new_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        hadoop_path = self._new_path(str(path))
        self._files = hadoop_path.getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )
        self.path: str = self._files.makeQualified(hadoop_path).toString()

    def _child(self, name: str):
        return self._new_path(f"{self.path}/{name}")

    def has(self, name: str) -> bool:
        """Return whether a file or subdirectory with this name exists."""
        return self._files.exists(self._child(name))

    def names(self, pattern: str) -> list[str]:
        """Return the sorted paths that match a glob pattern, relative to this directory."""
        matches = self._files.globStatus(self._child(pattern)) or []
        return [
            status.getPath().toString().removeprefix(self.path).lstrip("/")
            for status in matches
        ]

    def count(self, pattern: str) -> int:
        """Count the paths that match a glob pattern."""
        return len(self._files.globStatus(self._child(pattern)) or [])

    def last_name(self, pattern: str) -> str | None:
        """Return the lexicographically last name matching a glob pattern, without fetching the others from the JVM."""
        matches = self._files.globStatus(self._child(pattern))
        return matches[len(matches) - 1].getPath().getName() if matches else None

    def read_text(self, name: str) -> str:
        """Read the contents of a small UTF-8 file."""
        stream = self._files.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a text file atomically. Raises ``FileExistsError`` if it already exists."""
        temp_name = f".{name}.{uuid.uuid4().hex}"
        stream = self._files.create(self._child(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.commit(temp_name, name)

    def commit(self, temp_name: str, name: str) -> None:
        """Rename a file or directory that the caller just wrote to its final name, which must not exist."""
        if self.has(name) or not self._files.rename(
            self._child(temp_name), self._child(name)
        ):
            raise FileExistsError(f"{self.path}/{name} was created by another writer")

    def size(self, name: str) -> int:
        """Return the total size in bytes of all files under a subdirectory."""
        return self._files.getContentSummary(self._child(name)).getLength()

    def remove(self, name: str) -> None:
        """Delete a subdirectory recursively. Use only on directories that the caller created in this run."""
        self._files.delete(self._child(name), True)

    def create_temporary(self, prefix: str) -> str:
        """Create a uniquely named subdirectory that is deleted when the application exits."""
        name = f"{prefix}-{uuid.uuid4().hex}"
        self._files.mkdirs(self._child(name))
        self._files.deleteOnExit(self._child(name))
        return f"{self.path}/{name}"
