"""Versioned directories for multi-file outputs: feature blocks and saved models.

Overwriting a directory deletes the old data before the new data exists. Instead, each run writes
its own numbered subdirectory and then adds a commit file. Readers use the latest committed version,
so they never see partial output from an interrupted run, and nothing has to be deleted or moved.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Any

from pyspark.sql import SparkSession

from riskpanel.sources.files import Folder

COMMIT_FILE = "_commit.json"

_VERSION_NAME = re.compile(r"v(\d{8})-[0-9a-f]{8}")


@dataclass(frozen=True)
class Version:
    """One run's output directory and the metadata from its commit file."""

    number: int
    path: str
    notes: dict[str, Any]


class VersionedFolder:
    """A versioned output directory. Supports a single writer and any number of readers."""

    def __init__(self, spark: SparkSession, path: str):
        self._folder = Folder(spark, path)
        self.path = self._folder.path
        self._known: dict[str, Version] = {}

    def _started(self) -> list[tuple[int, str]]:
        matches = filter(None, map(_VERSION_NAME.fullmatch, self._folder.names()))
        return [(int(match[1]), match[0]) for match in matches]

    def committed(self) -> Iterator[Version]:
        """Yield the committed versions, newest first."""
        for number, name in reversed(self._started()):
            commit_file = f"{name}/{COMMIT_FILE}"
            if name not in self._known and self._folder.has(commit_file):
                notes = self._folder.read_json(commit_file)["notes"]
                self._known[name] = Version(number, f"{self.path}/{name}", notes)
            if name in self._known:
                yield self._known[name]

    def latest(self) -> Version | None:
        """Return the latest committed version, or ``None`` if there is none."""
        return next(self.committed(), None)

    def current(self) -> Version:
        """Return the latest committed version, or raise ``FileNotFoundError`` if there is none."""
        version = self.latest()
        if version is None:
            raise FileNotFoundError(f"nothing has been published in {self.path}")
        return version

    def superseded(self) -> list[str]:
        """Return the paths of all versions, committed or not, that precede the latest commit."""
        latest = self.latest()
        older_names = (
            name
            for number, name in self._started()
            if latest and number < latest.number
        )
        return [f"{self.path}/{name}" for name in older_names]

    @contextmanager
    def publish(self, **notes: Any) -> Iterator[Version]:
        """Yield a new version to write to, and commit it if the block exits without an error."""
        number = 1 + max((number for number, _ in self._started()), default=0)
        name = f"v{number:08d}-{uuid.uuid4().hex[:8]}"
        yield Version(number, f"{self.path}/{name}", notes)
        self._folder.write_json(f"{name}/{COMMIT_FILE}", {"notes": notes})
