"""Folder and small-file operations on any Hadoop-compatible file system (HDFS, S3, ...)."""

import uuid

from pyspark.sql import SparkSession

from terrace.functions.dates import utc_now


class Folder:
    """A folder accessed by URI using the session's Hadoop configuration.

    Each `name` argument is a path relative to the folder and may be nested.
    """

    def __init__(self, spark: SparkSession, uri: str):
        self.spark = spark
        self.uri = uri.rstrip("/")
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._path().getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self, name: str = "") -> bool:
        return self._fs.exists(self._path(name))

    def qualified_uri(self) -> str:
        """Return the fully qualified URI, which resolves to the same folder on every node."""
        return self._fs.makeQualified(self._path()).toString()

    def names(self, name: str = "") -> list[str]:
        """Return sorted non-hidden entry names, or an empty list if the folder is missing."""
        if not self.exists(name):
            return []
        entries = (
            status.getPath().getName()
            for status in self._fs.listStatus(self._path(name))
        )
        return sorted(entry for entry in entries if not entry.startswith(("_", ".")))

    def read_text(self, name: str) -> str | None:
        """Return the file's text, or None if the file does not exist."""
        if not self.exists(name):
            return None
        stream = self._fs.open(self._path(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write(self, name: str, content: bytes) -> None:
        stream = self._fs.create(self._path(name), True)
        try:
            stream.write(content)
        finally:
            stream.close()

    def add(self, name: str, content: bytes) -> None:
        """Create a file atomically. The file must not already exist."""
        temp_name = f"_draft-{uuid.uuid4().hex}"
        self.write(temp_name, content)
        self.move(temp_name, name)

    def move(self, name: str, new_name: str) -> None:
        """Rename a file or folder. The target must not already exist."""
        target = self._path(new_name)
        parent = target.getParent()
        if not self._fs.exists(parent):
            self._fs.mkdirs(parent)
        if self._fs.exists(target) or not self._fs.rename(self._path(name), target):
            raise OSError(f"cannot move {name} to {new_name} in {self.uri}")

    def _path(self, name: str = ""):
        return self._new_path(f"{self.uri}/{name}")


class FreshFolder(Folder):
    """A randomly named folder. Only these support deletion, as no one else knows their paths."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str = ""):
        self.name = f"{prefix}{utc_now():%Y%m%dT%H%M%S}-{uuid.uuid4().hex}"
        super().__init__(spark, f"{parent}/{self.name}")

    def discard(self) -> None:
        self._fs.delete(self._path(), True)

    def discard_at_exit(self) -> None:
        """Mark the folder for deletion on application exit. Call this after writing to it."""
        self._fs.deleteOnExit(self._path())

    def keep(self) -> None:
        """Cancel the deletion scheduled by `discard_at_exit`."""
        self._fs.cancelDeleteOnExit(self._path())
