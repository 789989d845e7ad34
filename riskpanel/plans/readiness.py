"""Check before training that the train and test model tables exist and have matching schemas."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import SparkSession

from riskpanel.layout import CUSTOMER, TARGET
from riskpanel.sources.files import Folder
from riskpanel.sources.inputs import TEST, TRAIN
from riskpanel.sources.tables import read_table_if_exists

READINESS_SCHEMA = (
    "table_count bigint, train_rows bigint, test_rows bigint, train_columns bigint, "
    "test_columns bigint, unmatched_columns bigint, ready boolean"
)


class ReadinessReport(NamedTuple):
    """Result of a readiness check on a model table folder.

    Row and column counts are ``None`` unless the folder contains exactly the train and test tables.
    Column counts exclude the customer ID. ``unmatched_columns`` counts the non-label columns that
    appear in only one table or differ in type.
    """

    table_count: int
    train_rows: int | None = None
    test_rows: int | None = None
    train_columns: int | None = None
    test_columns: int | None = None
    unmatched_columns: int | None = None
    ready: bool = False


def check_readiness(spark: SparkSession, path: str) -> ReadinessReport:
    """Inspect a folder using only Parquet metadata. Problems are reported, not raised."""
    entries = {
        name: read_table_if_exists(spark, f"{path}/{name}")
        for name in Folder(spark, path).names()
    }
    found = {name: table for name, table in entries.items() if table is not None}
    tables = {
        name.removesuffix(".parquet").removesuffix("_df"): found[name] for name in found
    }
    if len(found) != 2 or tables.keys() != {TRAIN.name, TEST.name}:
        return ReadinessReport(len(found))

    train = tables[TRAIN.name]
    test = tables[TEST.name]
    unmatched = {name for name, _ in set(train.dtypes) ^ set(test.dtypes)} - {TARGET}
    return ReadinessReport(
        table_count=2,
        train_rows=train.count(),
        test_rows=test.count(),
        train_columns=len(train.drop(CUSTOMER).columns),
        test_columns=len(test.drop(CUSTOMER).columns),
        unmatched_columns=len(unmatched),
        ready=not unmatched,
    )


def require_readiness(spark: SparkSession, path: str) -> None:
    """Raise ``ValueError`` unless ``path`` has just train and test tables with matching schemas."""
    readiness = check_readiness(spark, path)
    if not readiness.ready:
        raise ValueError(f"{path} is not ready for training: {readiness}")
