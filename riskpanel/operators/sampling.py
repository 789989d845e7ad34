"""Customer-level sampling, sharding and fold assignment. A customer's history is never split.

The exact methods rank all customers, so each assignment depends on the other customers present.
The stable methods hash the ID instead: sizes are approximate, but they need no shuffle and are
consistent across deliveries.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskpanel.functions.compose import to_select_exprs, floor_fraction
from riskpanel.functions.hashing import seeded_digest, stable_bucket
from riskpanel.layout import CUSTOMER, STATEMENT, TARGET
from riskpanel.operators.features import get_distinct_customers
from riskpanel.operators.ordering import GROUP_SIZE, ROW_NUMBER, with_window_aggregates
from riskpanel.operators.skew import lookup_join
from riskpanel.sources.scratch import materialize

SEED = 42
SHARDS = 12
SHARD_COL = "shard"

_HASH_RANGE = 2**40


@dataclass(frozen=True)
class Sample:
    """The fraction of customers to sample and the random seed."""

    ratio: float = 0.2
    seed: int = SEED

    def __post_init__(self) -> None:
        if not 0 <= self.ratio <= 1:
            raise ValueError("the sample ratio must lie between 0 and 1")


def draw_exact_sample(statements: DataFrame, spec: Sample) -> DataFrame:
    """Sample the full histories of exactly ``floor(ratio * customers)`` customers, without replacement.

    The customers with the smallest seeded digests are selected. Only the boundary customer is
    collected; the statements are then filtered against it without a join.
    """
    digest = F.expr(seeded_digest(spec.seed))
    hashed = materialize(
        get_distinct_customers(statements).withColumn("digest", digest)
    )
    ranked = with_window_aggregates(
        hashed, [], ["digest", CUSTOMER], {"place": ROW_NUMBER, "n": GROUP_SIZE}
    )
    boundary_row = ranked.filter(f"place = {floor_fraction('n', spec.ratio)}").first()
    if boundary_row is None:
        return statements.limit(0)
    boundary = F.struct(F.lit(boundary_row["digest"]), F.lit(boundary_row[CUSTOMER]))
    return statements.filter(F.struct(digest, CUSTOMER) <= boundary)


def in_stable_sample(spec: Sample) -> Column:
    """Return a sample membership predicate based on a hash of only the customer ID and seed."""
    return stable_bucket(_HASH_RANGE, f"sample:{spec.seed}") < int(
        spec.ratio * _HASH_RANGE
    )


def with_balanced_shard(statements: DataFrame, num_shards: int = SHARDS) -> DataFrame:
    """Add ``shard`` by splitting customers, ordered by first appearance, into equal contiguous ranges.

    If they don't divide evenly, the first shards each get one extra customer.
    """
    _check_positive(num_shards, "shards")
    first_seen = materialize(
        statements.groupBy(CUSTOMER).agg(F.min(STATEMENT).alias("arrival"))
    )
    ranked = with_window_aggregates(
        first_seen, [], ["arrival", CUSTOMER], {"place": ROW_NUMBER, "n": GROUP_SIZE}
    )
    base_size = f"(n div {num_shards})"
    remainder = f"(n % {num_shards})"
    shard_expr = f"""if(place <= {remainder} * ({base_size} + 1),
        (place - 1) div ({base_size} + 1), (place - 1 - {remainder}) div {base_size})"""
    assignment = materialize(
        ranked.selectExpr(CUSTOMER, f"int({shard_expr}) AS {SHARD_COL}")
    )
    joined = lookup_join(statements, assignment, [CUSTOMER], "inner")
    return joined.selectExpr(*statements.columns, SHARD_COL)


def with_stable_shard(statements: DataFrame, num_shards: int = SHARDS) -> DataFrame:
    """Add a ``shard`` column by hashing the customer ID."""
    _check_positive(num_shards, "shards")
    return statements.withColumn(
        SHARD_COL, stable_bucket(num_shards, "shard").cast("int")
    )


def with_stratified_folds(
    labels: DataFrame, fold_counts: Mapping[str, int], seed: int = SEED
) -> DataFrame:
    """Add one fold column per entry of ``fold_counts`` to a table with one row per customer.

    Rows are ordered by class, pseudo-randomly within each class, and assigned round-robin. Fold
    sizes therefore differ by at most one, both within each class and overall.
    """
    _check_positive(min(fold_counts.values()), "folds")
    hashed = labels.withColumn("_draw", F.xxhash64(F.lit(f"folds:{seed}"), CUSTOMER))
    ranked = with_window_aggregates(
        hashed, [], [TARGET, "_draw", CUSTOMER], {"_place": ROW_NUMBER}
    )
    fold_exprs = {
        name: f"int((_place - 1) % {count})" for name, count in fold_counts.items()
    }
    return ranked.selectExpr(*labels.columns, *to_select_exprs(fold_exprs))


def _check_positive(count: int, name: str) -> None:
    if count < 1:
        raise ValueError(f"the number of {name} must be at least 1")
