"""Manage small metadata files on any file system Spark supports: local, HDFS or an object store."""

import json
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import SparkSession


class Folder:
    """A Hadoop FileSystem wrapper for listing a folder and managing its JSON metadata. Spark handles the data files."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = str(path).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._fs = self._hadoop_path(self.path).getFileSystem(hadoop_conf)

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    @property
    def uri(self) -> str:
        """The folder's fully qualified URI, including the scheme."""
        return self._fs.makeQualified(self._hadoop_path(self.path)).toUri().toString()

    def is_at(self, path: str) -> bool:
        """Return whether a path refers to this folder once both are fully qualified."""
        base = self._fs.getUri(), self._fs.getWorkingDirectory()
        return (
            self._hadoop_path(path)
            .makeQualified(*base)
            .equals(self._hadoop_path(self.path).makeQualified(*base))
        )

    def holds(self, name: str) -> bool:
        """Return whether a file or folder exists at the relative path."""
        return self._fs.exists(self._hadoop_path(self / name))

    def holds_file(self, name: str) -> bool:
        """Return whether the relative path exists and is a file."""
        return (
            self.holds(name)
            and self._fs.getFileStatus(self._hadoop_path(self / name)).isFile()
        )

    def size_of(self, name: str) -> int:
        """Return the size in bytes of a file, or of all files under a subfolder."""
        return self._fs.getContentSummary(self._hadoop_path(self / name)).getLength()

    def names_in(self, name: str) -> list[str]:
        """Return the sorted names of a subfolder's entries, excluding hidden ones."""
        entries = (
            self._fs.listStatus(self._hadoop_path(self / name))
            if self.holds(name)
            else []
        )
        return sorted(
            entry_name
            for entry in entries
            if (entry_name := entry.getPath().getName())[0] not in "._"
        )

    def move(self, name: str, new_name: str) -> None:
        """Move a file or subfolder to a new relative path, failing if the target exists."""
        source = self._hadoop_path(self / name)
        target = self._hadoop_path(self / new_name)
        self._fs.mkdirs(target.getParent())
        if self.holds(new_name) or not self._fs.rename(source, target):
            raise FileExistsError(f"cannot move {self / name} to {self / new_name}")

    def read_note(self, name: str) -> dict[str, Any] | None:
        """Read a JSON metadata file, returning None if it is missing or partially written."""
        if not self.holds(name):
            return None
        stream = self._fs.open(self._hadoop_path(self / name))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        except json.JSONDecodeError:
            return None
        finally:
            stream.close()

    def write_bytes(self, name: str, content: bytes) -> None:
        """Write a small file in place, overwriting any existing file."""
        stream = self._fs.create(self._hadoop_path(self / name), True)
        try:
            stream.write(content)
        finally:
            stream.close()

    def write_note(self, name: str, content: dict[str, Any]) -> None:
        """Write a JSON metadata file in place, overwriting any existing file."""
        self.write_bytes(name, json.dumps(content, sort_keys=True).encode())

    @contextmanager
    def temporary_subfolder(self, prefix: str) -> Iterator[str]:
        """Create a uniquely named subfolder and delete it recursively on exit."""
        path = self / f"{prefix}-{uuid.uuid4().hex}"
        self._fs.mkdirs(self._hadoop_path(path))
        try:
            yield path
        finally:
            self._fs.delete(self._hadoop_path(path), True)

    def publish_note(self, name: str, content: dict[str, Any]) -> None:
        """Atomically create a JSON metadata file, failing if another writer created it first."""
        parent, slash, _ = name.rpartition("/")
        temp_name = f"{parent}{slash}.draft-{uuid.uuid4().hex}"
        self.write_note(temp_name, content)
        self.move(temp_name, name)

    def settle_note(
        self, name: str, content_factory: Callable[[], dict[str, Any]]
    ) -> dict[str, Any]:
        """Read a write-once JSON metadata file, creating it from ``content_factory`` if it does not exist."""
        if not self.holds(name):
            self.publish_note(name, content_factory())
        return self.read_note(name)
