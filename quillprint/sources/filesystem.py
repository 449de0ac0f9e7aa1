"""Hadoop FileSystem helpers for marker files and other small metadata files."""

import json
import re
import uuid
from typing import Any

from pyspark.sql import SparkSession


class Folder:
    """A directory on any Hadoop-compatible file system. Names passed to its methods are relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self.location = path.rstrip("/")
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._new_path(self.location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def __truediv__(self, name: str) -> str:
        return f"{self.location}/{name}"

    @property
    def absolute_location(self) -> str:
        """The fully qualified URI of the directory."""
        return self._fs.makeQualified(self._new_path(self.location)).toString()

    def exists(self, name: str) -> bool:
        """Return whether a file or directory with this name exists."""
        return self._fs.exists(self._new_path(self / name))

    def is_file(self) -> bool:
        """Return whether the path points to a file rather than a directory."""
        return self._fs.isFile(self._new_path(self.location))

    def count(self, pattern: str) -> int:
        """Return the number of entries that match a glob pattern."""
        return len(self._glob(pattern))

    def names(self, pattern: str = "*") -> list[str]:
        """Return the sorted base names of the entries that match a glob pattern."""
        return sorted(status.getPath().getName() for status in self._glob(pattern))

    def last_name(self, pattern: str) -> str | None:
        """Return the last matching base name in sort order, or None, without making a JVM call per entry."""
        statuses = self._glob(pattern)
        return statuses[len(statuses) - 1].getPath().getName() if statuses else None

    def size(self, name: str) -> int:
        """Return the size in bytes of a file, or of all files in a directory."""
        return self._fs.getContentSummary(self._new_path(self / name)).getLength()

    def create(self) -> None:
        """Create the directory if it does not exist."""
        self._fs.mkdirs(self._new_path(self.location))

    def rename(self, name: str, new_name: str) -> None:
        """Rename a file or directory. Raises ``FileExistsError`` if the target already exists."""
        if self.exists(new_name):
            raise FileExistsError(self / new_name)
        target = self._new_path(self / new_name)
        if not self._fs.exists(target.getParent()):
            self._fs.mkdirs(target.getParent())
        if not self._fs.rename(self._new_path(self / name), target):
            raise OSError(f"could not rename {self / name} to {self / new_name}")

    def read_json(self, name: str) -> Any:
        """Read and parse a small JSON file."""
        stream = self._fs.open(self._new_path(self / name))
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def write_json(self, name: str, content: Any) -> None:
        """Write a small JSON file, overwriting any existing file."""
        stream = self._fs.create(self._new_path(self / name), True)
        try:
            stream.write(json.dumps(content, indent=1).encode())
        finally:
            stream.close()

    def commit_json(self, name: str, content: Any) -> None:
        """Atomically write a new JSON file. Raises ``FileExistsError`` if it already exists."""
        temp_name = f"_draft-{uuid.uuid4().hex}"
        self.write_json(temp_name, content)
        self.rename(temp_name, name)

    def _glob(self, pattern: str) -> Any:
        """Return matching file statuses, sorted by name. Hadoop's null for a missing literal path becomes ``[]``."""
        escaped_path = re.sub(r"[][{}*?\\]", r"\\\g<0>", self.location)
        return self._fs.globStatus(self._new_path(f"{escaped_path}/{pattern}")) or []
