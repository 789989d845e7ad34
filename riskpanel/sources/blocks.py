"""Storage for feature blocks: tables with one row per customer, discovered by file name."""

from __future__ import annotations

from collections.abc import Mapping
from fnmatch import fnmatchcase

from pyspark.sql import DataFrame, SparkSession

from riskpanel.layout import CUSTOMER, PREDICTION
from riskpanel.sources.csv import SCHEMA_FILE, read_csv, read_external_csv, write_csv
from riskpanel.sources.files import Folder
from riskpanel.sources.inputs import Split

# File names within a block folder.
PARQUET_BLOCK_GLOB = "*.parquet"
CSV_BLOCK_GLOB = "df_*.csv"
MANIFEST_FILE = "cust_ids.csv"


class BlockFolder:
    """A folder of feature blocks with their customer manifest and spine."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def write_csv_block(self, name: str, block: DataFrame) -> None:
        """Write a block to ``df_<name>.csv``, gzipped because numbers are large as plain text."""
        write_csv(block, f"{self.path}/df_{name}.csv", compressed=True)

    def write_parquet_block(self, name: str, block: DataFrame) -> None:
        """Write a block to ``df_<name>.parquet``."""
        block.write.parquet(f"{self.path}/df_{name}.parquet")

    def write_manifest(self, customers: DataFrame) -> None:
        """Write the customer ID manifest from a DataFrame with one row per customer."""
        write_csv(customers.select(CUSTOMER), f"{self.path}/{MANIFEST_FILE}")

    def write_spine(self, split: Split, spine: DataFrame) -> None:
        """Write the labels or submission template, making the folder self-contained."""
        write_csv(spine, f"{self.path}/{split.spine}.csv")

    def has_manifest(self) -> bool:
        """Return whether the manifest exists."""
        return Folder(self.spark, self.path).has(MANIFEST_FILE)

    def manifest(self) -> DataFrame:
        """Read the manifest of customer IDs covered by the blocks."""
        return read_csv(
            self.spark, f"{self.path}/{MANIFEST_FILE}", f"{CUSTOMER} string"
        )

    def spine(self, split: Split) -> DataFrame:
        """Read the labels, or the submission template without its placeholder predictions."""
        path = f"{self.path}/{split.spine}.csv"
        return read_csv(self.spark, path, split.spine_schema).drop(PREDICTION)

    def parquet_blocks(self) -> dict[str, DataFrame]:
        """Read the Parquet blocks, keyed by name. The result may be empty."""
        block_paths = self._find(PARQUET_BLOCK_GLOB)
        return {
            name: _normalize_key_column(name, self.spark.read.parquet(path))
            for name, path in block_paths.items()
        }

    def csv_blocks(
        self, schemas: Mapping[str, str] | None = None
    ) -> dict[str, DataFrame]:
        """Read the CSV blocks, keyed by name. Each is a single file or a folder of part files.

        For externally written blocks, ``schemas`` may declare types for any subset of columns.
        The remaining types are inferred, and the join key is always read as a string.
        """
        blocks = {}
        for name, path in self._find(CSV_BLOCK_GLOB).items():
            if Folder(self.spark, path).has(SCHEMA_FILE):
                block = read_csv(self.spark, path)
            else:
                ddl_parts = filter(
                    None, [(schemas or {}).get(name), f"{CUSTOMER} string"]
                )
                block = read_external_csv(self.spark, path, ", ".join(ddl_parts))
            blocks[name] = _normalize_key_column(name, block)
        return blocks

    def _find(self, pattern: str) -> dict[str, str]:
        block_paths: dict[str, str] = {}
        for entry in Folder(self.spark, self.path).names():
            if fnmatchcase(entry, pattern):
                name = entry.rpartition(".")[0].removeprefix("df_")
                if name in block_paths:
                    raise ValueError(f"two blocks in {self.path} are named {name}")
                block_paths[name] = f"{self.path}/{entry}"
        return block_paths


def _normalize_key_column(name: str, block: DataFrame) -> DataFrame:
    """Lowercase the join key's name to match other tables, leaving feature names unchanged."""
    if CUSTOMER not in (column.lower() for column in block.columns):
        raise ValueError(f"the block {name} has no {CUSTOMER} column")
    return block.toDF(
        *(CUSTOMER if c.lower() == CUSTOMER else c for c in block.columns)
    )
