"""Helpers for reading Parquet tables from any writer and for unioning DataFrames."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from riskpanel.sources.files import Folder
from riskpanel.sources.plain import OverwriteTable


def union_tables(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def read_table_if_exists(spark: SparkSession, path: str) -> DataFrame | None:
    """Read a published table, Parquet file or complete Parquet directory, or return ``None``."""
    folder = Folder(spark, path)
    table = OverwriteTable(spark, path)
    if folder.is_file():
        return spark.read.parquet(path) if path.endswith(".parquet") else None
    if table.exists():
        return table.read()
    is_complete = folder.matches("*.parquet") and not folder.has("_temporary")
    return spark.read.parquet(path) if is_complete else None
