"""Streaming jobs that update customer features as statements arrive, even out of order."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskpanel.functions.compose import to_select_exprs
from riskpanel.functions.statistics import MERGEABLE_AGGREGATES
from riskpanel.layout import CARD_STATEMENTS, CUSTOMER, DATE, STATEMENT_KEYS, Layout
from riskpanel.operators import calendars, features, smoothing
from riskpanel.operators.features import FeatureBlock
from riskpanel.operators.holistic import DistinctCounter, find_heavy_customers
from riskpanel.operators.joins import filter_by_customers
from riskpanel.operators.skew import lookup_join
from riskpanel.operators.statements import clean
from riskpanel.sources.inputs import statement_schema
from riskpanel.sources.plain import AppendOnlyTable, KeyedTable
from riskpanel.sources.scratch import materialize
from riskpanel.sources.tables import union_tables
from riskpanel.streaming.jobs import StreamJob, deduplicate_stream, has_batch

_MONTH_COL = "month"


class CustomerBlocks(StreamJob):
    """Maintains the categorical, numeric, sum and missing-count feature blocks.

    The state store holds one row of partial aggregates per customer, plus one key per distinct
    string value per customer, so the cost of a batch doesn't grow with history length.
    """

    output_mode = "update"

    @cached_property
    def table(self) -> KeyedTable:
        """The feature table, with one row per customer."""
        return KeyedTable(self.spark, f"{self.folder}/blocks", [CUSTOMER])

    def schema(self) -> str:
        return statement_schema(self.layout)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        layout = self.layout
        statements = clean(stream_df, layout)
        counter = DistinctCounter(statements, layout.categoricals)
        values = statements.selectExpr(
            CUSTOMER, f"posexplode({counter.keyed}) AS (place, value)"
        )
        distinct_values = deduplicate_stream(
            values.filter("value IS NOT NULL"), values.columns
        )
        combined_df = union_tables(
            [
                statements.selectExpr("*", *to_select_exprs(counter.masks)),
                distinct_values,
            ]
        )
        # A stream allows only one aggregation, so compute categorical and numeric stats together.
        categorical_aggs = {}
        for column, statistic in product(
            layout.categoricals, features.CATEGORICAL_STATISTICS
        ):
            name = f"{column}_{statistic}"
            categorical_aggs[name] = counter.counts.get(name) or MERGEABLE_AGGREGATES[
                statistic
            ].format(column)
        return features.build_customer_features(
            combined_df,
            FeatureBlock.of_aggregates(categorical_aggs),
            features.build_statistics_block(
                combined_df, layout.measures, features.NUMERIC_STATISTICS
            ),
            features.build_family_totals_block(layout),
            features.build_missing_counts_block(layout),
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        self.table.upsert(batch)

    def read(self) -> DataFrame:
        return self.table.read()


class DateFeatures(StreamJob):
    """Maintains each customer's statement calendar, from which date features are derived per row.

    Recency is computed at read time, so advancing the latest date doesn't require rewriting rows.
    """

    @cached_property
    def table(self) -> KeyedTable:
        """The calendar table, with one row per customer."""
        return KeyedTable(self.spark, f"{self.folder}/calendars", [CUSTOMER])

    def schema(self) -> str:
        return statement_schema(self.layout)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return clean(stream_df, self.layout).select(CUSTOMER, DATE)

    def store(self, batch: DataFrame, batch_id: int) -> None:
        if not has_batch(self.table, batch_id):
            existing_df = self.table.find(batch) if self.table.exists() else None
            self.table.upsert(
                calendars.build_calendars(batch, existing_df), batch=batch_id
            )

    def read(self) -> DataFrame:
        calendars_df = self.table.read()
        return calendars.date_features_from_calendars(
            calendars_df, calendars.date_range_from_calendars(calendars_df)
        )


class LatestSmoothed(StreamJob):
    """Maintains each customer's latest smoothed values.

    A late statement changes the weights of all earlier ones, so short histories affected by a batch
    are recomputed in full. To avoid re-sorting long histories, they are summarised per date. A
    batch recomputes only the affected dates' summaries, then merges all summaries in date order.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        layout: Layout = CARD_STATEMENTS,
        columns: Sequence[str] | None = None,
        half_lives: Sequence[float] = smoothing.HALF_LIVES,
    ):
        super().__init__(spark, folder, layout)
        self.columns = columns or layout.family_measures("payment")
        [self.series] = smoothing.plan_smoothing_stages(self.columns, half_lives)
        self.history = AppendOnlyTable(spark, f"{folder}/history")
        self.by_date = KeyedTable(spark, f"{folder}/by_date", [CUSTOMER, DATE])
        self.latest = KeyedTable(spark, f"{folder}/latest", [CUSTOMER])

    def schema(self) -> str:
        return statement_schema(self.layout)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return clean(stream_df, self.layout).select(*STATEMENT_KEYS, *self.columns)

    def store(self, batch: DataFrame, batch_id: int) -> None:
        if not has_batch(self.history, batch_id):
            batch_with_month = batch.withColumn(_MONTH_COL, F.trunc(DATE, "month"))
            self.history.append(batch_with_month, [_MONTH_COL], batch=batch_id)
        existing_summaries = self.by_date.read() if self.by_date.exists() else None
        customers = features.get_distinct_customers(batch)
        if existing_summaries is not None:
            customers = lookup_join(
                customers,
                features.get_distinct_customers(existing_summaries),
                [CUSTOMER],
                "left_anti",
            )
        histories = filter_by_customers(
            self.history.read().drop(_MONTH_COL), materialize(customers)
        )
        histories = materialize(histories)
        new_heavy_customers = find_heavy_customers(histories)
        short_histories = lookup_join(
            histories, new_heavy_customers, [CUSTOMER], "left_anti"
        )
        smoothed_df = smoothing.summarise_groups(
            short_histories, [CUSTOMER], self.series
        )

        if existing_summaries is not None or not new_heavy_customers.isEmpty():
            key = self.by_date.key
            pending_dfs = [filter_by_customers(histories, new_heavy_customers)]
            if existing_summaries is not None:
                changed_keys = materialize(
                    filter_by_customers(batch, existing_summaries)
                    .select(*key)
                    .distinct()
                )
                pending_dfs.append(
                    lookup_join(
                        self.statements_on(changed_keys), changed_keys, key, "left_semi"
                    )
                )
            statements = materialize(union_tables(pending_dfs))
            self.by_date.upsert(
                smoothing.summarise_groups(statements, key, self.series)
            )
            summaries = filter_by_customers(self.by_date.read(), statements)
            merged_summaries = smoothing.merge_summaries(
                summaries, [CUSTOMER], [DATE], self.series
            )
            smoothed_df = smoothed_df.unionByName(merged_summaries)
        series_names = (series.name for series in self.series)
        statement_count = F.col("steps").alias("statement_count")
        self.latest.upsert(smoothed_df.select(CUSTOMER, statement_count, *series_names))

    def read(self) -> DataFrame:
        return self.latest.read()

    def statements_on(self, df: DataFrame) -> DataFrame:
        """Return the stored statements for the dates in ``df``, pruning other month partitions."""
        dates = [date for [date] in df.select(DATE).distinct().collect()]
        months = sorted({date.replace(day=1) for date in dates})
        date_filter = F.col(_MONTH_COL).isin(months) & F.col(DATE).isin(dates)
        return self.history.read().filter(date_filter).drop(_MONTH_COL)
