"""Test streaming jobs, including recovery from a failure after a batch is written but not committed."""

import re
from dataclasses import replace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from riskpanel.operators.calendars import LAST_DATE_EXPR
from riskpanel.operators.skew import HEAVY_ROWS_SETTING
from riskpanel.operators.smoothing import summarise_groups
from riskpanel.queries import common_sql, features_sql, model_tables_sql
from riskpanel.session import overridden
from riskpanel.sources.inputs import FEED, SCORES, TRAIN, read_input
from riskpanel.sources.scratch import materialize
from riskpanel.streaming import results_sql
from riskpanel.streaming.features import CustomerBlocks, DateFeatures, LatestSmoothed
from riskpanel.streaming.intake import CorrectedTotals, DailyIntake, StatementArchive
from riskpanel.streaming.scoring import RunningMetric
from tests.helpers import assert_matches_sql, assert_same_table, get_physical_plan


def run_with_failure_and_restart(job, batches, input_dir):
    """Ingest one file per micro-batch, fail right after writing the second, and restart."""
    input_dir.mkdir()
    original_store, stored_batch_ids = job.store, []

    def store_then_fail(batch_df, batch_id):
        original_store(batch_df, batch_id)
        stored_batch_ids.append(batch_id)
        if stored_batch_ids == [0, 1]:
            raise InterruptedError("stopped on purpose")

    job.store = store_then_fail
    for batch_id, batch in enumerate(batches):
        pq.write_table(batch, input_dir / f"{batch_id}.parquet")
        if batch_id == 1:
            with pytest.raises(StreamingQueryException, match="stopped on purpose"):
                job.start(str(input_dir)).awaitTermination()
        else:
            job.start(str(input_dir), files_per_batch=1).awaitTermination()
    assert stored_batch_ids == [0, 1, 1, 2]


@pytest.mark.parametrize(
    ("kind", "source", "sql"),
    [
        (StatementArchive, FEED, results_sql.DELIVERY_STATUS),
        (DailyIntake, FEED, results_sql.DAILY_INTAKE),
        (CorrectedTotals, FEED, results_sql.CORRECTED_TOTALS),
        (
            CustomerBlocks,
            TRAIN.statements,
            model_tables_sql.value_features_sql(common_sql.TRAIN_SQL),
        ),
        (DateFeatures, TRAIN.statements, features_sql.DATE_FEATURES),
        (LatestSmoothed, TRAIN.statements, results_sql.LATEST_SMOOTHED),
        (RunningMetric, SCORES, results_sql.RUNNING_METRIC),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_batch_replay_is_idempotent(spark, small_data, tmp_path, kind, source, sql):
    job = kind(spark, f"{tmp_path}/job")
    if kind is CorrectedTotals:
        job.load(read_input(spark, small_data, TRAIN.statements))
    source_table = pq.read_table(f"{small_data}/{source}.parquet")
    interleaved = [
        source_table.take(pa.array(range(start, len(source_table), 3)))
        for start in (2, 0, 1)
    ]
    run_with_failure_and_restart(job, interleaved, tmp_path / "inbox")
    assert_matches_sql(job.read(), sql, small_data)


def test_ingestion_uses_rocksdb_state_store_and_native_deduplication(
    spark, odd_data, tmp_path
):
    input_dir = f"{tmp_path}/table"
    job = StatementArchive(spark, f"{tmp_path}/job")
    read_input(spark, odd_data, FEED).repartition(5).write.parquet(input_dir)
    assert "HDFSBacked" in spark.conf.get(
        "spark.sql.streaming.stateStore.providerClass"
    )
    query = job.start(input_dir, files_per_batch=2)
    query.awaitTermination()
    assert_matches_sql(job.read(), results_sql.DELIVERY_STATUS, odd_data)
    assert job.archive.note("batch") == 2
    assert (
        "RocksDBStateStoreProvider"
        in (tmp_path / "job/checkpoint/offsets/0").read_text()
    )
    plan = query._jsq.explainInternal(False)
    assert "StreamingDeduplicate" in plan and "Arrow" not in plan


def test_compacted_archive_supports_restart_and_external_readers(
    spark, odd_data, tmp_path
):
    input_dir = f"{tmp_path}/inbox"
    job = StatementArchive(spark, f"{tmp_path}/job")
    for parity in (0, 1):
        batch_df = read_input(spark, odd_data, FEED).filter(
            f"pmod(feed_id, 2) = {parity}"
        )
        batch_df.write.parquet(input_dir, mode="append")
        if parity:
            job.archive.compact()
        job.start(input_dir).awaitTermination()
    assert_matches_sql(job.read(), results_sql.DELIVERY_STATUS, odd_data)
    archived_ids = sorted(row.feed_id for row in job.archive.read().collect())
    assert (
        sorted(pq.read_table(job.archive.path)["feed_id"].to_pylist()) == archived_ids
    )


def test_only_heavy_keys_get_per_date_summaries(spark, tmp_path):
    statements = spark.range(0, 90, 1, 1).selectExpr(
        "id AS statement_id",
        "if(id < 9, 'short', if(id < 36, 'growing', 'long')) AS customer_id",
        "date_add(date'2024-01-01', int(id * 7 % 40)) AS s_2",
        "if(id % 4 = 0, NULL, sin(id)) AS p_2",
    )
    job = LatestSmoothed(spark, f"{tmp_path}/job", columns=["p_2"], half_lives=[2])
    with overridden(spark, {HEAVY_ROWS_SETTING: 20}):
        for batch_id, expected_keys in enumerate([{"long"}, {"long", "growing"}]):
            job.store(statements.filter(f"statement_id % 2 = {batch_id}"), batch_id)
            assert {
                row.customer_id for row in job.by_date.read().collect()
            } == expected_keys
    expected_df = summarise_groups(statements, ["customer_id"], job.series)
    select_exprs = "customer_id", "steps AS statement_count", "p_2ewm2"
    assert_same_table(job.read(), expected_df.selectExpr(*select_exprs))


def test_late_statement_lookup_prunes_history_partitions_by_month(
    spark, odd_data, tmp_path
):
    job = LatestSmoothed(spark, f"{tmp_path}/job")
    statements = job.transform(read_input(spark, odd_data, TRAIN.statements))
    job.store(statements.filter("statement_id % 2 = 0"), 0)
    job.store(statements.filter("statement_id % 2 = 1"), 1)
    april_df = statements.filter("s_2 BETWEEN '2023-04-01' AND '2023-04-30'")
    result_df = job.statements_on(april_df)
    assert_same_table(result_df, april_df)
    assert re.search(r"PartitionFilters: \[.*2023-04-01", get_physical_plan(result_df))
