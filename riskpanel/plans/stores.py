"""Stores that hold the latest version of each statement and label, maintained by upserts.

Each row records its source delivery and is only replaced by a later one. Merges are therefore
idempotent, and deliveries can be split into batches and applied in any order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskpanel.layout import CUSTOMER, STATEMENT, TARGET
from riskpanel.operators.labels import parse_label_lines
from riskpanel.operators.ordering import first_row_per_group
from riskpanel.operators.skew import disable_broadcast
from riskpanel.sources.plain import AppendOnlyTable, KeyedTable

# The feed's columns that order the versions of a statement.
DELIVERY_ORDER_COLUMNS = ("received_at", "feed_id")

# Number of consecutive statement IDs that share a bucket. This way new statements touch few
# buckets, and a customer's statements tend to be co-located, which helps partial aggregation.
_RUN_LENGTH = 1024


class StatementStore:
    """A table with one row per statement. A merge rewrites only the affected buckets.

    Each row also records the store version that last changed it and the customers it previously
    belonged to, so derived tables can determine which customers to recompute.
    """

    def __init__(self, spark: SparkSession, path: str):
        bucket_expr = f"{STATEMENT} div {_RUN_LENGTH}"
        self.table = KeyedTable(spark, path, [STATEMENT], bucket_by=[bucket_expr])

    def exists(self) -> bool:
        """Return whether the initial statements have been loaded."""
        return self.table.exists()

    def version(self) -> int:
        """Return the store version, which increases with every load and merge."""
        return self.table.note("version", 0)

    def load(self, statements: DataFrame) -> None:
        """Load cleaned statements into a new store, dropping duplicates."""
        if self.exists():
            raise FileExistsError(f"{self.table.path} already holds statements")
        initial_df = statements.selectExpr(
            "*",
            "'kept' AS outcome",
            "cast(NULL AS timestamp_ntz) AS received_at",
            "bigint(NULL) AS feed_id",
            "1 AS changed_in",
            "cast(array() AS array<string>) AS former_customers",
        )
        self.table.load(initial_df, version=1)

    def merge(self, deliveries: DataFrame) -> None:
        """Upsert cleaned statements that have ``DELIVERY_ORDER_COLUMNS``, replacing whole rows."""
        version = self.version() + 1
        received_at = F.col("received_at").cast("timestamp_ntz")
        deliveries = deliveries.withColumn("received_at", received_at)
        latest = first_row_per_group(
            deliveries,
            [STATEMENT],
            [F.desc(column) for column in DELIVERY_ORDER_COLUMNS],
        )
        existing = self.table.find(deliveries)
        old_struct = F.struct(
            *DELIVERY_ORDER_COLUMNS, CUSTOMER, "outcome", "former_customers"
        ).alias("old")
        customers_expr = f"array_union(old.former_customers, array(old.{CUSTOMER}))"
        changes = (
            latest.join(
                disable_broadcast(existing.select(STATEMENT, old_struct)),
                STATEMENT,
                "left",
            )
            .filter(
                "old.feed_id IS NULL OR (received_at, feed_id) > (old.received_at, old.feed_id)"
            )
            .selectExpr(
                "*",
                "if(old IS NULL OR old.outcome = 'inserted', 'inserted', 'replaced') AS outcome",
                f"{version} AS changed_in",
                f"coalesce(array_remove({customers_expr}, {CUSTOMER}), array()) AS former_customers",
            )
        )
        self.table.upsert(changes.selectExpr(*existing.columns), version=version)

    def read(self) -> DataFrame:
        """Return the current statements with their ``outcome``: kept, inserted or replaced."""
        return self.table.read().drop(
            *DELIVERY_ORDER_COLUMNS, "changed_in", "former_customers"
        )

    def customers_changed_since(self, version: int) -> DataFrame:
        """Return the current and former customers of statements changed after ``version``."""
        changes = self.table.read().filter(F.col("changed_in") > version)
        customers_expr = (
            f"explode(array_append(former_customers, {CUSTOMER})) AS {CUSTOMER}"
        )
        return changes.selectExpr(customers_expr).distinct()


class LabelStore:
    """A table with one label per customer, from their latest valid line or the initial load."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = KeyedTable(spark, path, [CUSTOMER])

    def exists(self) -> bool:
        """Return whether the initial labels have been loaded."""
        return self._table.exists()

    def load(self, labels: DataFrame) -> None:
        """Initialise the store from a table of customers and targets."""
        columns = CUSTOMER, f"{TARGET} AS old_target", TARGET, "bigint(NULL) AS line_id"
        self._table.replace(labels.selectExpr(*columns))

    def merge(self, labels: DataFrame) -> None:
        """Upsert labels, keeping the one with the highest ``line_id`` for each customer."""
        latest = labels.groupBy(CUSTOMER).agg(
            F.max_by(TARGET, "line_id").alias(TARGET), F.max("line_id").alias("line_id")
        )
        existing = self._table.read()
        existing_versions = existing.selectExpr(
            CUSTOMER, "old_target", "line_id AS known_line"
        )
        joined = latest.join(existing_versions, CUSTOMER, "left")
        updates = joined.filter("known_line IS NULL OR line_id > known_line")
        self._table.upsert(updates.select(*existing.columns))

    def read(self) -> DataFrame:
        """Return current labels with their ``outcome``: kept, inserted, confirmed or changed."""
        outcome_expr = f"""CASE
            WHEN line_id IS NULL THEN 'kept'
            WHEN old_target IS NULL THEN 'inserted'
            WHEN old_target = {TARGET} THEN 'confirmed'
            ELSE 'changed'
        END"""
        return self._table.read().selectExpr("*", f"{outcome_expr} AS outcome")


def quarantine_bad_label_lines(
    lines: DataFrame, quarantine: AppendOnlyTable
) -> DataFrame:
    """Quarantine invalid lines unmodified and return the labels parsed from the valid ones."""
    parsed = parse_label_lines(lines)
    quarantine.add_new(
        parsed.filter("status = 'bad'").select(*lines.columns), "line_id"
    )
    return parsed.filter("status = 'good'").select("line_id", CUSTOMER, TARGET)
