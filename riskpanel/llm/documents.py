"""Column names and helpers shared by the corpus operators."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskpanel.functions.compose import unique_column_name
from riskpanel.operators.ordering import top_n_per_group

DOC_ID = "doc_id"
TEXT = "text"


def text_or_empty() -> Column:
    """Return the text column with nulls replaced by the empty string."""
    return F.coalesce(F.col(TEXT).cast("string"), F.lit(""))


def in_fold(num_folds: int, fold: int) -> Column:
    """Test whether the id string's CRC-32 modulo ``num_folds`` equals ``fold``; false for null ids."""
    return (F.crc32(F.col(DOC_ID).cast("string")) % num_folds).eqNullSafe(fold)


def deduplicate_by_id(
    df: DataFrame, key: str = DOC_ID, content_col: str = TEXT
) -> DataFrame:
    """Deduplicate by ``key``, keeping the row whose content sorts last. Null ids form one group.

    The ids are checked first to avoid shuffling the content when there are no duplicates.
    """
    if df.groupBy(key).count().filter("count > 1").isEmpty():
        return df
    rank_col = unique_column_name(df, "place")
    return top_n_per_group(df, [key], [F.desc(content_col)], 1, rank_col).drop(rank_col)


def hash_uniform(key: str, seed: int) -> Column:
    """Hash a row's key and the seed to a deterministic uniform value between 0 and 1."""
    return F.xxhash64(key, F.lit(seed)) / 2.0**64 + 0.5


def deterministic_sample(
    df: DataFrame, key: str, sample_size: int, total_rows: int, seed: int
) -> DataFrame:
    """Return the ``sample_size`` rows with the lowest key hashes, in hash order.

    A pre-filter based on ``total_rows`` leaves about twice the sample size to be sorted, regardless
    of the number of partitions.
    """
    candidates = df.filter(
        hash_uniform(key, seed) <= (2 * sample_size + 100) / max(total_rows, 1)
    )
    return candidates.orderBy(hash_uniform(key, seed), key).limit(sample_size)


def replicate_to_tiles(
    df: DataFrame, key: str, hash_axis: str, replica_axis: str
) -> DataFrame:
    """Replicate one side of a pairwise comparison over a grid, so each pair shares exactly one tile.

    The columns ``hash_axis`` and ``replica_axis`` hold the grid dimensions on input and tile
    coordinates on output. Each row is hashed by key to one coordinate on ``hash_axis`` and
    replicated to every coordinate on ``replica_axis``.
    """
    bucketed = df.withColumn(hash_axis, F.pmod(F.xxhash64(key), hash_axis))
    return bucketed.withColumn(
        replica_axis, F.explode(F.sequence(F.lit(0), F.col(replica_axis) - 1))
    )


def resolve_tokenizer_path(filename: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], filename)
