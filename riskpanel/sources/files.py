"""Small-file and directory utilities for any Hadoop-compatible file system."""

from __future__ import annotations

import json
import uuid
from typing import Any

from pyspark.sql import SparkSession


class Folder:
    """A directory accessed through the Hadoop FileSystem API. It need not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._entry().getFileSystem(spark._jsc.hadoopConfiguration())

    def _entry(self, name: str = ""):
        return self._path_class(f"{self.path}/{name}")

    def has(self, name: str = "") -> bool:
        """Return whether an entry (by default, the directory itself) exists."""
        return self._fs.exists(self._entry(name))

    def is_file(self) -> bool:
        """Return whether the path is a file rather than a directory."""
        return self._fs.isFile(self._entry())

    def names(self) -> list[str]:
        """Return the sorted entry names, excluding those that Spark treats as hidden."""
        if not self._fs.isDirectory(self._entry()):
            return []
        names = (
            status.getPath().getName() for status in self._fs.listStatus(self._entry())
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def matches(self, pattern: str) -> bool:
        """Return whether any entry under the directory matches a glob pattern."""
        return bool(self._fs.globStatus(self._entry(pattern)))

    def size(self, name: str = "") -> int:
        """Return the size in bytes of an entry (by default, the directory itself)."""
        return self._fs.getContentSummary(self._entry(name)).getLength()

    def create(self) -> None:
        """Create the directory and any missing parents."""
        self._fs.mkdirs(self._entry())

    def rename(self, name: str, new_name: str) -> None:
        """Rename an entry. The destination must not exist."""
        if self.has(new_name) or not self._fs.rename(
            self._entry(name), self._entry(new_name)
        ):
            raise OSError(f"cannot rename {name} to {new_name} in {self.path}")

    def move(self, name: str, target: Folder) -> None:
        """Move an entry, or the directory itself, to the same unused relative path in ``target``."""
        destination = target._entry(name)
        self._fs.mkdirs(destination.getParent())
        if target.has(name) or not self._fs.rename(self._entry(name), destination):
            raise OSError(f"cannot move {self.path}/{name} to {target.path}")

    def read_json(self, name: str) -> Any:
        """Read a small JSON file."""
        stream = self._fs.open(self._entry(name))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def write_json(self, name: str, content: Any) -> None:
        """Atomically write a new small JSON file."""
        self.write_bytes(name, json.dumps(content).encode())

    def write_bytes(self, name: str, content: bytes) -> None:
        """Atomically write a new small file."""
        temp_name = f"_pending-{uuid.uuid4().hex}"
        stream = self._fs.create(self._entry(temp_name), False)
        try:
            stream.write(content)
        finally:
            stream.close()
        self.rename(temp_name, name)


class TemporaryFolder(Folder):
    """A new, randomly named directory, deleted on application exit unless removed earlier."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, f"{parent}/riskpanel-{uuid.uuid4().hex}")
        self.create()
        self._fs.deleteOnExit(self._entry())

    def remove(self) -> None:
        """Delete the directory immediately."""
        self._fs.delete(self._entry(), True)
        self._fs.cancelDeleteOnExit(self._entry())
