"""Pairwise column correlations for tables where most rows have missing values."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from riskpanel.functions.compose import to_aliased_columns
from riskpanel.sources.reports import create_small_df

# Sufficient statistics for a column pair (x, y), summed over rows where both are non-null.
_SUM_FIELDS = ("n", "x", "y", "xx", "yy", "xy")

# A variance this small relative to the sum of squares is rounding error in a constant column.
_ZERO_VARIANCE_TOLERANCE = 1e-12


def compute_pairwise_correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the Pearson correlation of each column pair over rows where both are non-null.

    The result is null if either column is constant. MLlib does not support pairwise deletion, and
    one SQL aggregate per pair produces a huge plan, so each task accumulates matrix products.
    """
    # Mean-centre the columns to keep the sums of squares small and avoid catastrophic cancellation.
    means = df.selectExpr(f"array({', '.join(f'avg({column})' for column in columns)})")
    centred_df = df.withColumn("_means", means.scalar()).selectExpr(
        *(f"{column} - _means[{i}] AS {column}" for i, column in enumerate(columns))
    )
    row_indices, col_indices = np.triu_indices(len(columns), 1)

    def aggregate_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums = np.zeros((len(_SUM_FIELDS), len(columns), len(columns)))
        for batch in batches:
            not_null = batch.notna().to_numpy(float)
            values = batch.fillna(0).to_numpy(float)
            sum_x = values.T @ not_null
            sum_xx = (values**2).T @ not_null
            sums += (
                not_null.T @ not_null,
                sum_x,
                sum_x.T,
                sum_xx,
                sum_xx.T,
                values.T @ values,
            )
        yield pd.DataFrame(
            sums[:, row_indices, col_indices].T, columns=_SUM_FIELDS
        ).reset_index(names="pair")

    schema = ", ".join(["pair bigint", *(f"{name} double" for name in _SUM_FIELDS)])
    partial_sums = centred_df.mapInPandas(aggregate_partition, schema)
    totals = partial_sums.groupBy("pair").agg(
        *to_aliased_columns({name: f"sum({name})" for name in _SUM_FIELDS})
    )
    pairs = create_small_df(
        df.sparkSession,
        [(pair_id, *pair) for pair_id, pair in enumerate(combinations(columns, 2))],
        "pair bigint, column_name string, other_column string",
    )
    scaled_var_x = "(n * xx - x * x)"
    scaled_var_y = "(n * yy - y * y)"
    has_variance = f"{scaled_var_x} > {_ZERO_VARIANCE_TOLERANCE} * n * xx AND {scaled_var_y} > {_ZERO_VARIANCE_TOLERANCE} * n * yy"
    return pairs.join(totals, "pair", "left").selectExpr(
        "column_name",
        "other_column",
        "bigint(coalesce(n, 0)) AS row_count",
        f"if({has_variance}, (n * xy - x * y) / sqrt({scaled_var_x} * {scaled_var_y}), NULL) AS correlation",
    )
