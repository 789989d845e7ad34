"""Crash-safe updates to a directory at a fixed path, by renaming staged data into place.

Overwriting would delete the old data before the new data exists. Instead, each update (a step) is
staged in its own directory under the backup directory and then swapped with the old data, which
stays in that step directory. Nothing is deleted. A journal records in-progress renames, so that
after an interruption readers can still find the previous data and the next writer restores it.
"""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import SparkSession

from riskpanel.sources.files import Folder

# Name of the backup directory, by default a sibling of the directories it backs up.
BACKUP_FOLDER = "_replaced"

# Sentinel entry name that refers to the directory itself.
WHOLE = ""

_UNDER_WAY = "_swapping.json"
_DONE = "swapped.json"


class SwappableFolder:
    """A directory that can be swapped in full or per entry. Assumes a single writer.

    Any directories under the parent of the backup directory (``attic``) can share it, even if they
    have the same name.
    """

    def __init__(self, spark: SparkSession, path: str, attic: str | None = None):
        self._spark = spark
        self._live = Folder(spark, path)
        self.path = self._live.path
        self.attic = attic or posixpath.join(
            posixpath.dirname(self.path), BACKUP_FOLDER
        )
        relative_path = self.path.removeprefix(posixpath.dirname(self.attic)).strip("/")
        self._steps = Folder(spark, f"{self.attic}/{relative_path.replace('/', '--')}")

    def new_step(self) -> str:
        """Generate a unique step ID for an update, to be written to ``staging(step_id)``."""
        return f"{datetime.now(UTC):%Y%m%d-%H%M%S-%f}-{uuid.uuid4().hex[:8]}"

    def staging(self, step_id: str) -> Folder:
        """Return the directory that holds a step's data until it is swapped in."""
        return Folder(self._spark, f"{self._steps.path}/{step_id}/new")

    def swap(self, step_id: str, names: Sequence[str] = (WHOLE,)) -> None:
        """Swap in staged entries. An entry with no staged replacement is just moved to backup."""
        self.recover()
        staging_dir = self.staging(step_id)
        backup_dir = self._set_aside(step_id)
        existed = {name: self._live.has(name) for name in names}
        self._steps.write_json(_UNDER_WAY, {"step": step_id, "existed": existed})
        for name in names:
            if existed[name]:
                self._live.move(name, backup_dir)
            if staging_dir.has(name):
                staging_dir.move(name, self._live)
        self._steps.rename(_UNDER_WAY, f"{step_id}/{_DONE}")

    def recover(self) -> None:
        """Roll back an interrupted swap. Safe to retry if the rollback is itself interrupted."""
        step_id, existed = self._unfinished()
        for name, entry_existed in existed.items():
            backup_dir = self._set_aside(step_id)
            if self._live.has(name) and (backup_dir.has(name) or not entry_existed):
                self._live.move(name, self.staging(step_id))
            if backup_dir.has(name):
                backup_dir.move(name, self._live)
        if step_id:
            self._steps.rename(_UNDER_WAY, f"{step_id}/undone.json")

    def locate(self, names: Sequence[str] = (WHOLE,)) -> list[str]:
        """Return the paths to the entries' last committed data, without modifying anything."""
        step_id, existed = self._unfinished()
        if step_id and WHOLE in names and WHOLE not in existed:
            names = sorted(
                {*self._live.names(), *(name for name in existed if name[0] != "_")}
            )
        paths = []
        for name in names:
            swap_entry = WHOLE if WHOLE in existed else name
            in_backup = swap_entry in existed and self._set_aside(step_id).has(
                swap_entry
            )
            source_dir = self._set_aside(step_id) if in_backup else self._live
            if existed.get(swap_entry, True) and source_dir.has(name):
                paths.append(f"{source_dir.path}/{name}")
        return paths

    def _unfinished(self) -> tuple[str, dict[str, bool]]:
        if not self._steps.has(_UNDER_WAY):
            return "", {}
        journal = self._steps.read_json(_UNDER_WAY)
        return journal["step"], journal["existed"]

    def _set_aside(self, step_id: str) -> Folder:
        return Folder(self._spark, f"{self._steps.path}/{step_id}/old")


def superseded(spark: SparkSession, attic: str) -> list[str]:
    """Return obsolete step directories: all up to and including each target's last commit."""
    paths = []
    for name in Folder(spark, attic).names():
        steps_dir = Folder(spark, f"{attic}/{name}")
        step_ids = steps_dir.names()
        while step_ids and not steps_dir.has(f"{step_ids[-1]}/{_DONE}"):
            step_ids.pop()
        paths += [f"{steps_dir.path}/{step_id}" for step_id in step_ids]
    return paths
