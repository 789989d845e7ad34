"""Streaming jobs that update scores and scorecard metrics as statements and outcomes arrive."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskpanel.functions.compose import quoted
from riskpanel.layout import CARD_STATEMENTS, CUSTOMER, DATE, PREDICTION, TARGET, Layout
from riskpanel.models.ensemble import Ensemble
from riskpanel.operators import calendars
from riskpanel.operators.blending import MODEL_COL
from riskpanel.operators.joins import filter_by_customers, join_blocks
from riskpanel.operators.ranking import metric_report, filter_scored
from riskpanel.operators.reshape import get_feature_types
from riskpanel.session import run_concurrently
from riskpanel.sources.inputs import SCORES_SCHEMA, statement_schema
from riskpanel.sources.plain import AppendOnlyTable, KeyedTable, OverwriteTable
from riskpanel.sources.reports import create_small_df
from riskpanel.sources.scratch import materialize
from riskpanel.sources.tables import union_tables
from riskpanel.streaming.features import CustomerBlocks, DateFeatures
from riskpanel.streaming.jobs import StreamJob, has_batch


class RunningMetric(StreamJob):
    """Publishes each scorecard's exact metric over all outcomes received so far.

    One new row can shift the cutoff and every rank below it, so each micro-batch re-ranks all
    stored scores. The rows are narrow, with one per customer and scorecard.
    """

    @cached_property
    def scores(self) -> AppendOnlyTable:
        """The table of valid scores received so far."""
        return AppendOnlyTable(self.spark, f"{self.folder}/scores")

    @cached_property
    def report(self) -> OverwriteTable:
        """The metric report table, with one row per scorecard."""
        return OverwriteTable(self.spark, f"{self.folder}/report")

    def schema(self) -> str:
        return SCORES_SCHEMA

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return filter_scored(stream_df).select(MODEL_COL, CUSTOMER, TARGET, PREDICTION)

    def store(self, batch: DataFrame, batch_id: int) -> None:
        if not has_batch(self.scores, batch_id):
            self.scores.append(batch, batch=batch_id)
        self.report.replace(metric_report(self.scores.read(), [MODEL_COL]))

    def read(self) -> DataFrame:
        return self.report.read()


class _FeaturePacker:
    """Packs feature columns into one array column per data type.

    A micro-batch is a union of statement date rows and customer feature rows. With one column
    per feature, each date row would add a hundred nulls to every copy and write.
    """

    def __init__(self, table: DataFrame):
        self._features = get_feature_types(table)
        dtypes = dict.fromkeys(self._features.values())
        self._arrays = {
            f"_packed_{i}": [
                name for name, col_type in self._features.items() if col_type == dtype
            ]
            for i, dtype in enumerate(dtypes)
        }

    def pack(self, table: DataFrame) -> DataFrame:
        arrays = (
            F.array(*map(quoted, cols)).alias(array)
            for array, cols in self._arrays.items()
        )
        return table.select(CUSTOMER, *arrays)

    def unpack(self, packed_df: DataFrame) -> DataFrame:
        feature_exprs = {
            name: f"{array}[{i}] AS {quoted(name)}"
            for array, cols in self._arrays.items()
            for i, name in enumerate(cols)
        }
        return packed_df.selectExpr(
            CUSTOMER, *(feature_exprs[name] for name in self._features)
        )


class CustomerScores(StreamJob):
    """Rescores customers with pretrained fold models as their statements arrive.

    Usually only the customers in a micro-batch are scored. However, recency is relative to the
    global min and max statement dates, so a batch that changes either triggers a full rescore.
    """

    output_mode = "update"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        ensemble: Ensemble,
        layout: Layout = CARD_STATEMENTS,
    ):
        super().__init__(spark, folder, layout)
        self.ensemble = ensemble
        self.blocks = CustomerBlocks(spark, folder, layout)
        self.dates = DateFeatures(spark, folder, layout)
        self.scores = KeyedTable(spark, f"{folder}/scores", [CUSTOMER])
        self._packing = _FeaturePacker(
            self.blocks.transform(create_small_df(spark, [], self.schema()))
        )

    def schema(self) -> str:
        return statement_schema(self.layout)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        # Run both feature jobs in one query so that they always reflect the same statements.
        blocks_df = self._packing.pack(self.blocks.transform(stream_df))
        return union_tables([blocks_df, self.dates.transform(stream_df)])

    def store(self, batch: DataFrame, batch_id: int) -> None:
        batch = materialize(batch)
        has_date = F.col(DATE).isNotNull()
        blocks_df = self._packing.unpack(batch.filter(~has_date))
        dates_df = batch.filter(has_date)
        run_concurrently(
            self.spark,
            [
                lambda: self.blocks.store(blocks_df, batch_id),
                lambda: self.dates.store(dates_df, batch_id),
            ],
        )

        calendars_df = self.dates.table.read()
        date_range_df = calendars.date_range_from_calendars(calendars_df)
        [bounds] = date_range_df.first()
        date_range_df = create_small_df(
            self.spark, [[bounds.asDict()]], date_range_df.schema.toDDL()
        )
        anchor_dates = [str(date) for date in bounds]
        if anchor_dates == self.scores.note("anchors"):
            scores_df = self._score(
                blocks_df, filter_by_customers(calendars_df, blocks_df), date_range_df
            )
            self.scores.upsert(scores_df, anchors=anchor_dates)
        else:
            scores_df = self._score(self.blocks.read(), calendars_df, date_range_df)
            self.scores.replace(scores_df, anchors=anchor_dates)

    def read(self) -> DataFrame:
        return self.scores.read()

    def _score(
        self, blocks_df: DataFrame, calendars_df: DataFrame, date_range_df: DataFrame
    ) -> DataFrame:
        date_features_df = calendars.date_features_from_calendars(
            calendars_df, date_range_df
        )
        extra_cols = {
            "statement_count": F.col("rec_len_date"),
            "last_date": F.expr(calendars.LAST_DATE_EXPR),
        }
        features_df = join_blocks(
            [date_features_df.withColumns(extra_cols), blocks_df], "inner"
        )
        return self.ensemble.score(features_df, list(extra_cols)).select(
            CUSTOMER, *extra_cols, PREDICTION
        )
