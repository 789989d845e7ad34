"""Directory layout for batch job outputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskpanel.sources.csv import write_csv
from riskpanel.sources.files import Folder
from riskpanel.sources.inputs import Split
from riskpanel.sources.plain import AppendOnlyTable, OverwriteTable
from riskpanel.sources.swaps import BACKUP_FOLDER, SwappableFolder
from riskpanel.sources.versions import VersionedFolder


class OutputFolder:
    """Job outputs under a single root directory.

    A rerun replaces each output atomically, and an interrupted write leaves it unchanged. Tables
    and predictions have stable paths that external tools can read.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root).rstrip("/")
        self.model_tables = f"{self.root}/final_dfs"
        self.models = f"{self.root}/models"
        self.logs = f"{self.root}/logs"
        self.attic = f"{self.root}/{BACKUP_FOLDER}"
        self._training_sets = f"{self.root}/training_sets"

    def table(self, name: str) -> OverwriteTable:
        """Return an overwrite-mode table under the root."""
        return OverwriteTable(self.spark, f"{self.root}/{name}", self.attic)

    def growing_table(self, name: str) -> AppendOnlyTable:
        """Return an appendable table under the root."""
        return AppendOnlyTable(self.spark, f"{self.root}/{name}", self.attic)

    def model_table(self, split: Split) -> OverwriteTable:
        """Return a split's model table, which has one feature row per customer."""
        return OverwriteTable(
            self.spark, f"{self.model_tables}/{split.name}_df.parquet", self.attic
        )

    def blocks(self, split: Split) -> VersionedFolder:
        """Return a split's block folder, versioned by run."""
        return VersionedFolder(self.spark, f"{self.root}/blocks/{split.name}")

    def training_sets(self, folds: int, seed: int) -> VersionedFolder:
        """Return the encoded training sets for these folds and seed, one per table version."""
        return VersionedFolder(
            self.spark, f"{self._training_sets}/{folds}fold_seed{seed}"
        )

    def superseded_training_sets(self) -> list[str]:
        """List the paths of superseded training sets across all fold counts and seeds."""
        names = Folder(self.spark, self._training_sets).names()
        folders = (
            VersionedFolder(self.spark, f"{self._training_sets}/{name}")
            for name in names
        )
        return [path for folder in folders for path in folder.superseded()]

    def quarantine(self, source: str) -> AppendOnlyTable:
        """Return the table of rejected rows for an input."""
        return self.growing_table(f"quarantine/{source}")

    def report(self, name: str) -> OverwriteTable:
        """Return a report table of metrics or losses."""
        return self.table(f"reports/{name}")

    def write_predictions(self, name: str, predictions: DataFrame) -> str:
        """Publish predictions as CSV with a header, and return the path."""
        folder = self._predictions(name)
        step = folder.new_step()
        write_csv(predictions, folder.staging(step).path)
        folder.swap(step)
        return folder.path

    def predictions_path(self, name: str) -> str:
        """Return the path of the latest predictions published under ``name``."""
        folder = self._predictions(name)
        for path in folder.locate():
            return path.rstrip("/")
        raise FileNotFoundError(f"nothing has been published at {folder.path}")

    def _predictions(self, name: str) -> SwappableFolder:
        return SwappableFolder(
            self.spark, f"{self.root}/predictions/{name}.csv", self.attic
        )
