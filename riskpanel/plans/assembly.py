"""Join and union stored feature blocks, including those written by other jobs or tools."""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame

from riskpanel.layout import CUSTOMER
from riskpanel.operators.joins import join_blocks, union_blocks
from riskpanel.sources.blocks import BlockFolder
from riskpanel.sources.inputs import Split
from riskpanel.sources.plain import OverwriteTable
from riskpanel.sources.reports import log_rows
from riskpanel.sources.scratch import scratch_scope

log = logging.getLogger(__name__)


def preview_rows(df: DataFrame, num_rows: int = 5) -> DataFrame:
    """Return the first ``num_rows`` rows, ordered by customer."""
    return df.orderBy(CUSTOMER).limit(num_rows)


def load_spine(folder: BlockFolder, split: Split, sampled: bool = False) -> DataFrame:
    """Load the customers required in the output, filtered to the manifest if ``sampled``."""
    spine = folder.spine(split)
    return spine.join(folder.manifest(), CUSTOMER, "left_semi") if sampled else spine


def assemble_model_table(
    folder: BlockFolder,
    spine: DataFrame,
    table: OverwriteTable,
    schemas: Mapping[str, str] | None = None,
) -> DataFrame:
    """Join all blocks in a folder to the spine, write the result and return the stored table.

    The Parquet blocks are inner-joined on customer, then full-outer-joined with the spine and the
    CSV blocks. Duplicate feature names raise an error, as do duplicate customers within a block.
    ``schemas`` maps block names to column types for CSV blocks written by other tools.
    """
    with scratch_scope():
        parquet = folder.parquet_blocks()
        csv = folder.csv_blocks(schemas)
        intersection = [join_blocks(list(parquet.values()), "inner")] if parquet else []
        joined = join_blocks([spine, *intersection, *csv.values()], "full")
        _check_one_row_per_customer(
            {f"{name} (Parquet)": parquet[name] for name in parquet} | csv
        )
        stored = table.replace(joined)
    log_rows(log, "assembled model table", preview_rows(stored))
    return stored


def union_stored_blocks(
    folder: BlockFolder, table: OverwriteTable, schemas: Mapping[str, str] | None = None
) -> DataFrame:
    """Union all blocks in a folder by column name and write the result to ``table``."""
    parquet = folder.parquet_blocks()
    csv = folder.csv_blocks(schemas)
    if not parquet and not csv:
        raise FileNotFoundError(f"there are no blocks in {folder.path}")
    if duplicates := sorted(parquet.keys() & csv.keys()):
        raise ValueError(f"blocks stored in both formats: {', '.join(duplicates)}")
    return table.replace(union_blocks(parquet | csv))


def _check_one_row_per_customer(blocks: Mapping[str, DataFrame]) -> None:
    if not blocks:
        return
    keys = union_blocks(
        {name: block.select(CUSTOMER) for name, block in blocks.items()}
    )
    invalid = (
        keys.groupBy(*keys.columns)
        .count()
        .filter(f"count > 1 OR {CUSTOMER} IS NULL")
        .first()
    )
    if invalid is not None:
        name, customer, row_count = invalid
        raise ValueError(
            f"the block {name} has {row_count} rows for the customer {customer!r}"
        )
