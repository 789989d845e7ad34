"""Helpers for creating small DataFrames from Python values and logging them."""

from __future__ import annotations

import logging
from collections.abc import Iterable, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: str
) -> DataFrame:
    """Create a small DataFrame, using Arrow to avoid running Python worker tasks."""
    struct_type = StructType.fromDDL(schema)
    columns = list(zip(*rows, strict=True)) or [()] * len(struct_type)
    return spark.createDataFrame(
        pa.table([*map(pa.array, columns)], names=struct_type.names), struct_type
    )


def log_rows(
    logger: logging.Logger, title: str, df: DataFrame, limit: int = 100
) -> None:
    """Log the first ``limit`` rows of a DataFrame at INFO level."""
    lines = [df.columns, *df.take(limit)]
    logger.info("%s\n%s", title, "\n".join("\t".join(map(str, line)) for line in lines))
