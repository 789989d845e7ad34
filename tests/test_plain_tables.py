"""Fixed-path tables: external readability, upsert rewrite scope, and crash recovery."""

import csv
import itertools
import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from riskpanel.cli import main
from riskpanel.plans.outputs import OutputFolder
from riskpanel.session import overridden
from riskpanel.sources import swaps
from riskpanel.sources.csv import read_csv
from riskpanel.sources.files import Folder
from riskpanel.sources.plain import (
    BUCKET_BYTES_SETTING,
    AppendOnlyTable,
    KeyedTable,
    OverwriteTable,
)
from riskpanel.sources.reports import create_small_df
from tests.helpers import assert_same_rows, get_physical_plan


def make_key_value_df(spark, values):
    return create_small_df(spark, values.items(), "id bigint, value int").coalesce(1)


def read_raw_parquet(table):
    """Read all rows from every Parquet file under the table's path, recursively."""
    files = map(pq.ParquetFile, Path(table.path).rglob("*.parquet"))
    return [tuple(row.values()) for file in files for row in file.read().to_pylist()]


def assert_table_contents(table, expected):
    assert_same_rows(table.read().collect(), expected.items())
    assert_same_rows(read_raw_parquet(table), expected.items())


@pytest.fixture
def stop_at_move(monkeypatch):
    """Simulate an application crash after a given number of renames."""
    original_move = Folder.move

    def install(allowed_moves):
        move_counter = itertools.count()

        def move_or_fail(*args):
            if next(move_counter) == allowed_moves:
                raise InterruptedError
            original_move(*args)

        monkeypatch.setattr(Folder, "move", move_or_fail)

    return install


def test_replace_exposes_only_latest_rows_and_backs_up_old_files(spark, tmp_path):
    table = OverwriteTable(spark, tmp_path / "a table")
    with pytest.raises(FileNotFoundError):
        table.read()
    initial_df = table.replace(make_key_value_df(spark, {1: 1, 2: 2}))
    with pytest.raises(Exception, match="disk on fire"):
        table.replace(
            initial_df.withColumn("value", F.raise_error("disk on fire").cast("int"))
        )
    staged = table.stage(initial_df.filter("id = 2"), origin="second")
    assert_table_contents(table, {1: 1, 2: 2})
    assert len(swaps.superseded(spark, f"{tmp_path}/{swaps.BACKUP_FOLDER}")) == 1

    table.publish(staged)
    assert_table_contents(table, {2: 2})
    assert table.note("origin") == "second"
    assert pq.read_table(table.path).to_pylist() == [{"id": 2, "value": 2}]
    *_, latest_backup = swaps.superseded(spark, f"{tmp_path}/{swaps.BACKUP_FOLDER}")
    assert pq.read_table(f"{latest_backup}/old").num_rows == 2


def test_upsert_inserts_updates_and_deletes_like_a_dict(spark, tmp_path):
    table, expected, rng = (
        KeyedTable(spark, tmp_path / "t", ["id"]),
        {},
        random.Random(4),
    )
    table.upsert(make_key_value_df(spark, {}))
    for step in range(6):
        affected_keys = rng.sample(range(12), 12 if step == 4 else 5)
        changes = dict.fromkeys(affected_keys[: 0 if step == 4 else 3], step)
        table.upsert(
            make_key_value_df(spark, changes),
            make_key_value_df(spark, dict.fromkeys(affected_keys, 0)),
            step=step,
        )
        expected = {
            key: value for key, value in expected.items() if key not in affected_keys
        } | changes
        assert_table_contents(table, expected)
        assert table.note("step") == step


@pytest.mark.parametrize(
    "large", [False, True], ids=["few keys", "keys beyond a broadcast"]
)
def test_upsert_reads_and_rewrites_only_affected_buckets(
    spark, tmp_path, request, large
):
    if large:
        request.getfixturevalue("as_if_large")
    table = KeyedTable(spark, tmp_path / "t", ["id"])
    initial = dict.fromkeys(range(400), 0)
    files_before = set(table.replace(make_key_value_df(spark, initial)).inputFiles())
    # A key of a narrower type hashes differently but must still map to the same bucket.
    update_df = make_key_value_df(spark, {5: 1}).withColumn(
        "id", F.col("id").cast("int")
    )
    matched_df = table.find(update_df)
    assert (matched_df.collect(), len(matched_df.inputFiles())) == ([(5, 0)], 1)

    table.upsert(update_df)
    assert_table_contents(table, initial | {5: 1})
    files_after = set(table.read().inputFiles())
    assert (len(files_before), len(files_after), len(files_before & files_after)) == (
        8,
        8,
        7,
    )
    assert not any(
        node in get_physical_plan(table.read())
        for node in ("Join", "Exchange", "Union")
    )


def test_upsert_buckets_unbucketed_table_and_rebuckets_on_growth(spark, tmp_path):
    unbucketed = OverwriteTable(spark, tmp_path / "t")
    initial = dict.fromkeys(range(400), 0)
    unbucketed.replace(make_key_value_df(spark, initial))
    table = unbucketed.keyed_by(["id"])
    table.upsert(make_key_value_df(spark, {1: 1}))
    assert table.note("buckets") == 8
    with overridden(
        spark, {BUCKET_BYTES_SETTING: Folder(spark, table.path).size() // 9}
    ):
        table.upsert(make_key_value_df(spark, {400: 2}))
    assert table.note("buckets") >= 18
    table.upsert(make_key_value_df(spark, {1: 3}))
    assert_table_contents(unbucketed, initial | {1: 3, 400: 2})


def test_load_derives_bucket_count_from_row_count(spark, tmp_path):
    table = KeyedTable(spark, tmp_path / "t", ["id"])
    initial = dict.fromkeys(range(400), 0)
    with overridden(spark, {"spark.riskpanel.bucketRows": 40}):
        table.load(make_key_value_df(spark, initial))
    assert table.note("buckets") == len(table.read().inputFiles()) == 20
    assert_table_contents(table, initial)


def test_upsert_splits_buckets_over_row_limit_regardless_of_file_size(spark, tmp_path):
    table = KeyedTable(spark, tmp_path / "t", ["id"])
    initial = dict.fromkeys(range(400), 0)
    table.load(make_key_value_df(spark, initial))
    with overridden(spark, {"spark.riskpanel.bucketRows": 40}):
        table.upsert(make_key_value_df(spark, {1: 1}))
    assert table.note("buckets") == 20
    assert_table_contents(table, initial | {1: 1})


def test_load_removes_duplicates(spark, tmp_path, as_if_large):
    table = KeyedTable(spark, tmp_path / "t", ["id"], bucket_by=["id div 10"])
    table.load(
        spark.range(300).selectExpr("if(id < 200, 0, id % 20) AS id", "1 AS value")
    )
    assert_table_contents(table, dict.fromkeys(range(20), 1))
    assert len(table.read().inputFiles()) <= 2


@pytest.mark.parametrize("whole", [True, False], ids=["replace", "upsert"])
def test_crash_at_any_rename_preserves_previous_table(
    spark, tmp_path, stop_at_move, whole
):
    table = KeyedTable(spark, tmp_path / "t", ["id"])
    initial = {0: 0, 1: 0, 2: 0}
    updated = {1: 1, 2: 0, 3: 1}
    table.replace(make_key_value_df(spark, initial), batch=0)
    # Each attempt first rolls back the previous one, then gets one rename further.
    for attempt in itertools.count():
        stop_at_move(max(2 * attempt - 1, 0))
        try:
            if whole:
                table.replace(make_key_value_df(spark, updated), batch=1)
            else:
                table.upsert(
                    make_key_value_df(spark, {1: 1, 3: 1}),
                    make_key_value_df(spark, {0: 0}),
                    batch=1,
                )
            break
        except InterruptedError:
            files = sorted(tmp_path.rglob("*"))
            assert_same_rows(table.read().collect(), initial.items())
            assert table.note("batch") == 0 and sorted(tmp_path.rglob("*")) == files
    assert attempt == 2 if whole else attempt >= 5
    assert_table_contents(table, updated)
    assert table.note("batch") == 1


def test_recovers_from_crash_during_rollback(spark, tmp_path, stop_at_move):
    table = KeyedTable(spark, tmp_path / "t", ["id"])
    initial = dict.fromkeys(range(40), 0)
    table.replace(make_key_value_df(spark, initial))
    for allowed_moves in (9, 3):
        stop_at_move(allowed_moves)
        with pytest.raises(InterruptedError):
            table.upsert(table.read().withColumn("value", F.col("value") + 1))
    stop_at_move(None)
    table.upsert(table.read().withColumn("value", F.col("value") + 1))
    assert_table_contents(table, dict.fromkeys(initial, 1))


def test_append_preserves_existing_files_and_matches_columns_by_name(spark, tmp_path):
    table = AppendOnlyTable(spark, tmp_path / "t")
    table.append(make_key_value_df(spark, {}))
    table.append(make_key_value_df(spark, {1: 1}))
    files_before = set(table.read().inputFiles())
    table.append(make_key_value_df(spark, {2: 5}).selectExpr("value", "int(id) AS id"))
    assert_table_contents(table, {1: 1, 2: 5})
    assert files_before < set(table.read().inputFiles())
    assert "Union" not in get_physical_plan(table.read())

    with pytest.raises(ValueError, match="other types for: value"):
        table.append(
            make_key_value_df(spark, {3: 3}).selectExpr("id", "value / 2 AS value")
        )
    with pytest.raises(ValueError, match="is partitioned by"):
        table.append(make_key_value_df(spark, {3: 3}), ["value"])
    table.append(make_key_value_df(spark, {3: 3}).selectExpr("id", "'new' AS remark"))
    assert_same_rows(
        table.read().collect(), [(1, 1, None), (2, 5, None), (3, None, "new")]
    )


@pytest.mark.parametrize("partition_by", [[], ["value"]])
def test_retrying_interrupted_append_writes_rows_exactly_once(
    spark, tmp_path, stop_at_move, partition_by
):
    table = AppendOnlyTable(spark, tmp_path / "t")
    for batch in (0, 1):
        table.append(
            make_key_value_df(spark, {batch: batch}), partition_by, batch=batch
        )
    # The last attempt uses its first rename to roll back the previous attempt.
    for allowed_moves in (0, 1, 3):
        stop_at_move(allowed_moves)
        with pytest.raises(InterruptedError):
            table.append(make_key_value_df(spark, {2: 0}), partition_by, batch=2)
        assert (dict(table.read().collect()), table.note("batch")) == ({0: 0, 1: 1}, 1)
    stop_at_move(None)
    table.append(make_key_value_df(spark, {2: 0}), partition_by, batch=2)
    for df in (table.read(), spark.read.parquet(table.path).select("id", "value")):
        assert_same_rows(df.collect(), [(0, 0), (1, 1), (2, 0)])


def test_compaction_preserves_rows_partitions_and_metadata(spark, tmp_path):
    table = AppendOnlyTable(spark, tmp_path / "archive")
    expected = {}
    for batch in range(4):
        new_rows = {2 * batch: 7, 2 * batch + 1: None}
        table.append(make_key_value_df(spark, new_rows), ["value"], batch=batch)
        expected |= new_rows
    assert len(table.read().inputFiles()) == 8
    assert main(["--quiet", "compact", str(tmp_path), "archive"]) == 0
    assert (len(table.read().inputFiles()), table.note("batch")) == (2, 3)
    table.append(make_key_value_df(spark, {8: 7}), ["value"], batch=4)
    assert_same_rows(table.read().collect(), (expected | {8: 7}).items())

    KeyedTable(spark, tmp_path / "keyed", ["id"]).replace(
        make_key_value_df(spark, {1: 1})
    )
    with pytest.raises(ValueError, match="no growing table"):
        AppendOnlyTable(spark, tmp_path / "keyed").compact()


def test_same_named_tables_share_backup_folder_without_conflict(
    spark, tmp_path, stop_at_move
):
    output = OutputFolder(spark, tmp_path)
    interrupted_table = output.report("feed")
    other_table = output.table("imported/feed")
    interrupted_table.replace(make_key_value_df(spark, {1: 1}))
    stop_at_move(1)
    with pytest.raises(InterruptedError):
        interrupted_table.replace(make_key_value_df(spark, {2: 2}))
    stop_at_move(None)
    assert not other_table.exists()
    other_table.replace(make_key_value_df(spark, {3: 3}))
    assert (
        dict(interrupted_table.read().collect()),
        dict(other_table.read().collect()),
    ) == ({1: 1}, {3: 3})


def test_predictions_keep_stable_path_and_survive_crash(spark, tmp_path, stop_at_move):
    output = OutputFolder(spark, tmp_path)
    with pytest.raises(FileNotFoundError):
        output.predictions_path("test")
    paths = {
        output.write_predictions("test", make_key_value_df(spark, {1: value}))
        for value in (0, 1)
    }
    assert (
        paths
        == {output.predictions_path("test")}
        == {f"{tmp_path}/predictions/test.csv"}
    )
    [part_file] = tmp_path.glob("predictions/test.csv/**/*.csv")
    assert list(csv.reader(part_file.read_text().splitlines())) == [
        ["id", "value"],
        ["1", "1"],
    ]

    stop_at_move(1)
    with pytest.raises(InterruptedError):
        output.write_predictions("test", make_key_value_df(spark, {1: 2}))
    assert read_csv(spark, output.predictions_path("test")).collect() == [(1, 1)]
