"""Statement feed ingestion: archiving, daily statistics and corrected totals."""

from __future__ import annotations

from functools import cached_property, partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskpanel.functions.compose import to_aliased_columns
from riskpanel.functions.rowwise import count_nulls
from riskpanel.functions.validity import IS_VALID, PARSED_DATE
from riskpanel.layout import CUSTOMER, DATE, STATEMENT
from riskpanel.operators.skew import (
    get_broadcast_threshold,
    measure_size_bytes,
    disable_broadcast,
)
from riskpanel.operators.statements import clean, get_rejected_rows, with_family_sums
from riskpanel.plans.refresh import STORE_VERSION_COL
from riskpanel.plans.stores import DELIVERY_ORDER_COLUMNS, StatementStore
from riskpanel.session import run_concurrently
from riskpanel.sources.inputs import FEED, feed_schema
from riskpanel.sources.plain import AppendOnlyTable, KeyedTable
from riskpanel.sources.scratch import materialize
from riskpanel.sources.tables import union_tables
from riskpanel.streaming.jobs import StreamJob, deduplicate_stream, has_batch

# A statement received more than this many days after its date is late.
LATE_AFTER_DAYS = 30


class StatementArchive(StreamJob):
    """Archives each valid delivery exactly once, and quarantines each invalid one."""

    @cached_property
    def archive(self) -> AppendOnlyTable:
        """The table of valid deliveries, with types cast and retired columns dropped."""
        return AppendOnlyTable(self.spark, f"{self.folder}/archive")

    @cached_property
    def quarantine(self) -> AppendOnlyTable:
        """The table of raw invalid deliveries and their rejection reasons."""
        return AppendOnlyTable(self.spark, f"{self.folder}/quarantine")

    def schema(self) -> str:
        return feed_schema(self.layout)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.dropDuplicates(["feed_id"])

    def store(self, batch: DataFrame, batch_id: int) -> None:
        deliveries = materialize(batch)
        writes = (
            (self.archive, clean(deliveries, self.layout, keep=DELIVERY_ORDER_COLUMNS)),
            (self.quarantine, get_rejected_rows(deliveries, FEED)),
        )
        pending = [
            (table, df) for table, df in writes if not has_batch(table, batch_id)
        ]
        run_concurrently(
            self.spark,
            [partial(table.append, df, batch=batch_id) for table, df in pending],
        )

    def read(self) -> DataFrame:
        """Return all deliveries with a ``status`` of ``archived`` or the rejection reason."""
        keys = ("feed_id", STATEMENT, CUSTOMER)
        archived_df = self.archive.read().selectExpr(
            *keys, DATE, "'archived' AS status"
        )
        quarantined_df = self.quarantine.read().withColumn(DATE, F.expr(PARSED_DATE))
        return archived_df.unionByName(
            quarantined_df.selectExpr(*keys, DATE, "reason AS status")
        )


class DailyIntake(StreamJob):
    """Counts the feed's rows, deliveries, customers and data quality issues per received date."""

    output_mode = "update"

    @cached_property
    def report(self) -> KeyedTable:
        """The report table, with one row per received date."""
        return KeyedTable(self.spark, f"{self.folder}/report", ["received_date"])

    def schema(self) -> str:
        return feed_schema(self.layout)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        value_exprs = [
            *(f"nanvl({m}, NULL)" for m in self.layout.measures),
            *self.layout.categoricals,
        ]
        flagged_df = stream_df.selectExpr(
            "feed_id",
            CUSTOMER,
            "date(received_at) AS received_date",
            f"{IS_VALID} AS valid",
            f"datediff(date(received_at), {PARSED_DATE}) > {LATE_AFTER_DAYS} AS late",
            f"{count_nulls(value_exprs)} AS missing",
        )
        # Streaming doesn't support distinct aggregates, so deduplicate each count's input first.
        all_rows = flagged_df.selectExpr("received_date", "true AS arrived")
        deliveries = flagged_df.drop(CUSTOMER).dropDuplicates(["feed_id"])
        dedup_keys = ["received_date", CUSTOMER]
        customers = deduplicate_stream(
            flagged_df.filter("valid").select(*dedup_keys), dedup_keys
        )
        count_exprs = {
            "row_count": "count(arrived)",
            "deliveries": "count(feed_id)",
            "invalid_deliveries": "count_if(NOT valid)",
            "late_deliveries": "count_if(valid AND late)",
            "customer_count": f"count({CUSTOMER})",
            "missing_cells": "sum(if(valid, missing, 0))",
        }
        combined_df = union_tables([all_rows, deliveries, customers])
        return combined_df.groupBy("received_date").agg(
            *to_aliased_columns(count_exprs)
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        self.report.upsert(batch)

    def read(self) -> DataFrame:
        return self.report.read()


class CorrectedTotals(StreamJob):
    """Maintains each customer's family totals as statements are added, corrected and reassigned.

    Totals for customers affected by a batch are recomputed from the current statements. Subtracting
    replaced values instead would accumulate rounding errors and could not retract a latest date.
    """

    @cached_property
    def statements(self) -> StatementStore:
        """The current version of each statement, reduced to its keys and family sums."""
        return StatementStore(self.spark, f"{self.folder}/statements")

    @cached_property
    def totals(self) -> KeyedTable:
        """The totals table, with one row per customer who has a statement."""
        return KeyedTable(self.spark, f"{self.folder}/totals", [CUSTOMER])

    def load(self, raw_df: DataFrame) -> None:
        """Bootstrap from existing raw statements. Call this before the first batch."""
        if not self.statements.exists():
            self.statements.load(self._sums(clean(raw_df, self.layout)))
        notes = {STORE_VERSION_COL: self.statements.version()}
        self.totals.replace(self._total(self.statements.read()), **notes)

    def schema(self) -> str:
        return feed_schema(self.layout)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return self._sums(clean(stream_df, self.layout, keep=DELIVERY_ORDER_COLUMNS))

    def store(self, batch: DataFrame, batch_id: int) -> None:
        self.statements.merge(batch)
        applied_version = self.totals.note(STORE_VERSION_COL)
        changed_customers = materialize(
            self.statements.customers_changed_since(applied_version)
        )
        totals = self._totals_of(changed_customers)
        self.totals.upsert(
            totals,
            scope=changed_customers,
            **{STORE_VERSION_COL: self.statements.version()},
        )

    def read(self) -> DataFrame:
        return self.totals.read()

    def _sums(self, statements: DataFrame) -> DataFrame:
        return with_family_sums(statements, self.layout).drop(*self.layout.values)

    def _totals_of(self, customers: DataFrame) -> DataFrame:
        """Compute totals for ``customers`` without sorting the statements.

        Filter first if ``customers`` is small enough to broadcast; otherwise aggregate, then join.
        """
        statements = self.statements.read()
        if measure_size_bytes(customers) <= get_broadcast_threshold(self.spark):
            return self._total(
                statements.join(F.broadcast(customers), CUSTOMER, "left_semi")
            )
        return self._total(statements).join(disable_broadcast(customers), CUSTOMER)

    def _total(self, statements: DataFrame) -> DataFrame:
        return statements.groupBy(CUSTOMER).agg(
            F.count("*").alias("statement_count"),
            F.max(DATE).alias("last_date"),
            *(
                F.sum(family.total).alias(family.total)
                for family in self.layout.families
            ),
        )
