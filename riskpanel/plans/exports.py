"""Statement exports for downstream teams: by column family, by shard and by sample."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskpanel.layout import CARD_STATEMENTS, CUSTOMER, STATEMENT_KEYS, Family, Layout
from riskpanel.operators import sampling
from riskpanel.operators.sampling import SHARD_COL, SHARDS, Sample
from riskpanel.plans.outputs import OutputFolder
from riskpanel.session import run_concurrently
from riskpanel.sources.files import Folder
from riskpanel.sources.plain import AppendOnlyTable, OverwriteTable
from riskpanel.sources.reports import log_rows
from riskpanel.sources.tables import union_tables

log = logging.getLogger(__name__)

SOURCE_COL = "source_table"


def export_families(
    statements: DataFrame, output: OutputFolder, layout: Layout = CARD_STATEMENTS
) -> DataFrame:
    """Write one narrow table per column family and return row and non-null counts per column."""

    def export(family: Family) -> DataFrame:
        columns = family.among(layout.values)
        table = output.table(f"families/{family.name}")
        stored = table.replace(statements.selectExpr(*STATEMENT_KEYS, *columns))
        entries = ", ".join(
            f"struct('{c}' AS column_name, '{family.name}' AS family, "
            f"'{layout.role(c)}' AS column_role, count(1) AS row_count, count({c}) AS filled_count)"
            for c in columns
        )
        return stored.selectExpr(f"array({entries}) AS entries").selectExpr(
            "inline(entries)"
        )

    non_empty = [family for family in layout.families if family.among(layout.values)]
    return union_tables(
        run_concurrently(
            output.spark, [partial(export, family) for family in non_empty]
        )
    )


def draw_sample(statements: DataFrame, sample: Sample) -> DataFrame:
    """Draw an exact sample of complete customer histories and log its size."""
    sampled = sampling.draw_exact_sample(statements, sample)
    size = sampled.agg(
        F.count_distinct(CUSTOMER).alias("customers"), F.count("*").alias("rows")
    )
    log_rows(log, "sample size", size)
    return sampled


def export_stable_sample(
    statements: DataFrame, table: AppendOnlyTable, sample: Sample
) -> None:
    """Append the sampled customers' statements to a table that later batches can extend."""
    table.append(statements.filter(sampling.in_stable_sample(sample)))


def export_balanced_shards(
    statements: DataFrame,
    table: OverwriteTable,
    num_shards: int = SHARDS,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Write one partition per shard, balanced by customer count, and return the stored table."""
    sharded = sampling.with_balanced_shard(statements, num_shards)
    output_cols = dict.fromkeys([CUSTOMER, *(columns or statements.columns), SHARD_COL])
    return table.replace(sharded.selectExpr(*output_cols), partition_by=[SHARD_COL])


def append_to_stable_shards(
    statements: DataFrame, path: str, source: str, num_shards: int = SHARDS
) -> DataFrame:
    """Append a named batch to the shards without moving existing rows; return the full table.

    Each batch is written to its own subpartition of each shard and can be appended only once.
    """
    spark = statements.sparkSession
    if Folder(spark, path).matches(f"{SHARD_COL}=*/{SOURCE_COL}={source}"):
        raise FileExistsError(f"{source} has already been added to {path}")
    rows = sampling.with_stable_shard(statements, num_shards).withColumn(
        SOURCE_COL, F.lit(source)
    )
    rows.write.parquet(path, mode="append", partitionBy=[SHARD_COL, SOURCE_COL])
    return spark.read.schema(rows.schema).parquet(path)
