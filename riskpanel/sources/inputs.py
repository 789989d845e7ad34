"""Readers and schemas for the input tables in a data directory."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from riskpanel.layout import CARD_STATEMENTS, CUSTOMER, PREDICTION, TARGET, Layout
from riskpanel.sources.csv import read_csv
from riskpanel.sources.files import Folder


@dataclass(frozen=True)
class Split:
    """A dataset split: its statements and the spine of customers required in the output."""

    name: str
    statements: str
    spine: str
    spine_schema: str


TRAIN = Split(
    "train", "train_statements", "train_labels", f"{CUSTOMER} string, {TARGET} int"
)
TEST = Split(
    "test",
    "test_statements",
    "sample_submission",
    f"{CUSTOMER} string, {PREDICTION} double",
)
SPLITS = {split.name: split for split in (TRAIN, TEST)}

FEED = "statement_feed"
STATEMENT_FILES = "statement_files"
LABEL_LINES = "label_lines"
COHORT = "cohort_ids"
SCORES = "holdout_scores"

STATEMENT_SOURCES = (TRAIN.statements, TEST.statements, FEED)

SCORES_SCHEMA = (
    f"{CUSTOMER} string, model_name string, fold int, {TARGET} int, {PREDICTION} double"
)


def statement_schema(layout: Layout = CARD_STATEMENTS) -> str:
    """Return the DDL schema of raw statements."""
    return ", ".join(f"{name} {dtype}" for name, dtype in layout.raw_types.items())


def feed_schema(layout: Layout = CARD_STATEMENTS) -> str:
    """Return the feed's DDL schema: delivery ID, received timestamp and statement columns."""
    return f"feed_id bigint, received_at timestamp_ntz, {statement_schema(layout)}"


def get_input_path(data_dir: str, table_name: str) -> str:
    """Return the path to an input table's Parquet file or directory."""
    return f"{data_dir}/{table_name}.parquet"


def read_input(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table and lowercase its column names."""
    return _lowercase_columns(spark.read.parquet(get_input_path(data_dir, table_name)))


def read_spine(spark: SparkSession, data_dir: str, split: Split) -> DataFrame:
    """Read a split's labels or submission template from CSV if present, otherwise Parquet."""
    extension = (
        "csv" if Folder(spark, data_dir).has(f"{split.spine}.csv") else "parquet"
    )
    return read_spine_file(spark, f"{data_dir}/{split.spine}.{extension}", split)


def read_spine_file(spark: SparkSession, path: str, split: Split) -> DataFrame:
    """Read labels or a template as CSV if the path ends in ``.csv``, otherwise as Parquet."""
    if path.rstrip("/").endswith(".csv"):
        return read_csv(spark, path, split.spine_schema, multiline=False)
    return _lowercase_columns(spark.read.parquet(path))


def _lowercase_columns(df: DataFrame) -> DataFrame:
    lowercase_names = [column.lower() for column in df.columns]
    return df if lowercase_names == df.columns else df.toDF(*lowercase_names)
