"""File and table I/O: lossless round trips, atomic writes and scratch space."""

import csv
from types import SimpleNamespace

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from riskpanel.session import overridden, run_concurrently
from riskpanel.sources import csv as csv_source
from riskpanel.sources import scratch
from riskpanel.sources.csv import read_csv, read_external_csv, write_csv
from riskpanel.sources.files import Folder
from riskpanel.sources.inputs import TRAIN, read_spine
from riskpanel.sources.plain import AppendOnlyTable
from riskpanel.sources.reports import create_small_df
from tests import helpers
from tests.made_up_tables import EDGE_CASE_CUSTOMER_IDS, EDGE_CASE_TEXTS

SPECIAL_CHAR_TEXT_STRATEGY = st.text('a ,"\\\r\n\t#\x00\ufeffé', max_size=6)


def make_key_value_df(spark, **values):
    return create_small_df(spark, values.items(), "key string, value int").coalesce(1)


@settings(max_examples=12, deadline=None, database=None, derandomize=True)
@given(
    rows=st.lists(
        st.tuples(st.none() | SPECIAL_CHAR_TEXT_STRATEGY, st.none() | st.floats()),
        min_size=40,
    )
)
@example(rows=[(text, 0.1 + 0.2) for text in [*EDGE_CASE_TEXTS, None, "x" * 50_000]])
def test_csv_round_trip_is_lossless(spark, rows):
    path = f"{scratch.create_scratch_folder(spark)}/rows.csv"
    write_csv(
        create_small_df(spark, rows, "text string, number double").coalesce(1), path
    )
    helpers.assert_same_rows(read_csv(spark, path).collect(), rows)


def test_single_column_csv_preserves_blank_values(spark, tmp_path):
    rows = [
        (customer_id,)
        for customer_id in [*EDGE_CASE_CUSTOMER_IDS, "\t", "\n", "\r", "customer_id"]
    ]
    write_csv(create_small_df(spark, rows, "customer_id string"), f"{tmp_path}/ids.csv")
    helpers.assert_same_rows(read_csv(spark, f"{tmp_path}/ids.csv").collect(), rows)


def test_csv_output_is_readable_by_standard_parser(spark, tmp_path):
    rows = [[str(i), text] for i, text in enumerate([*EDGE_CASE_TEXTS, '""', '"\\"'])]
    write_csv(
        create_small_df(spark, rows, "id string, text string").coalesce(1),
        f"{tmp_path}/out",
    )
    [file] = tmp_path.glob("out/*.csv")
    with file.open(newline="", encoding="utf-8") as lines:
        assert list(csv.reader(lines)) == [["id", "text"], *rows]


def test_labels_are_read_from_csv_with_schema_enforced(spark, tmp_path):
    file = tmp_path / "train_labels.csv"
    file.write_text("customer_ID,target\r\n007,1\r\nNA,0\r\n")
    assert dict(read_spine(spark, str(tmp_path), TRAIN).collect()) == {
        "007": 1,
        "NA": 0,
    }
    # Both files are intentionally malformed.
    for malformed_csv in (
        "target,customer_ID\n1,007\n",
        "customer_ID,target\n007,yes\n",
    ):
        file.write_text(malformed_csv)
        with pytest.raises(Exception, match="FAILED_READ_FILE"):
            read_spine(spark, str(tmp_path), TRAIN).collect()


def test_external_csv_types_are_inferred_strictly_from_all_values(spark, tmp_path):
    inf, nan = float("inf"), float("nan")
    columns = {
        "suffixed": (["1d", "2f", "3"], "string", None),
        "zeros": (["007", "8", "9"], "string", None),
        "padded": ([" 1", "2", "3"], "string", None),
        "signed": (["+49", "2", "3"], "string", None),
        "hex": (["0x1p3", "2", "3"], "string", None),
        "words": (["NA", "2", "true"], "string", None),
        "too_long": (["1", "2", str(2**63)], "string", None),
        "too_large": (["1", "2", "1e999"], "string", None),
        "too_fine": (["0.5", "2", str(2**53 + 1)], "string", None),
        "whole": (["0", "", str(-(2**63))], "bigint", [0, None, -(2**63)]),
        "real": (
            ["1", "-.5e-3", "0.30000000000000004"],
            "double",
            [1.0, -0.0005, 0.1 + 0.2],
        ),
        "unbounded": (["inf", "-inf", "1.5"], "double", [inf, -inf, 1.5]),
        "undefined": (["NaN", "nan", "Infinity"], "double", [nan, nan, inf]),
        "empty": (["", '""', ""], "double", [None] * 3),
    }
    lines = [
        columns,
        *zip(*(raw_values for raw_values, _, _ in columns.values()), strict=True),
    ]
    (tmp_path / "rows.csv").write_text(
        "".join(f"{','.join(line)}\r\n" for line in lines)
    )
    inferred_df = read_external_csv(spark, f"{tmp_path}/rows.csv", "absent int")
    assert inferred_df.dtypes == [
        (name, dtype) for name, (_, dtype, _) in columns.items()
    ]
    expected = (
        parsed_values or raw_values for raw_values, _, parsed_values in columns.values()
    )
    helpers.assert_same_rows(inferred_df.collect(), zip(*expected, strict=True))
    assert 0.1 + 0.2 in {row.real for row in inferred_df.collect()}

    declared_df = read_external_csv(
        spark, f"{tmp_path}/rows.csv", "ZEROS int, whole string"
    )
    assert declared_df.select("zeros", "whole").first() == (7, "0")
    with pytest.raises(ValueError, match="suffixed .* no double"):
        read_external_csv(spark, f"{tmp_path}/rows.csv", "suffixed double")


@pytest.mark.parametrize(("note", "is_split"), [('a, "b"', True), ('a",\n"b', False)])
def test_external_csv_is_parsed_once_and_split_unless_multiline(
    spark, tmp_path, monkeypatch, note, is_split
):
    rows = [(i, note if i == 1_500 else "x") for i in range(2_000)]
    with (tmp_path / "rows.csv").open("w", newline="") as file:
        csv.writer(file).writerows([("id", "note"), *rows])
    partition_counts = []

    def materialize_spy(parsed_df):
        partition_counts.append(parsed_df.rdd.getNumPartitions())
        return scratch.materialize(parsed_df)

    monkeypatch.setattr(csv_source, "materialize", materialize_spy)
    with overridden(spark, {"spark.sql.files.maxPartitionBytes": 4_000}):
        df = read_external_csv(spark, f"{tmp_path}/rows.csv", "note string")
    assert [count > 1 for count in partition_counts] == [is_split]
    assert "csv" not in helpers.get_physical_plan(df)
    helpers.assert_same_rows(df.collect(), rows)


def test_failed_write_preserves_previous_table(spark, tmp_path):
    table = AppendOnlyTable(spark, tmp_path / "table")
    with pytest.raises(FileNotFoundError):
        table.read()
    initial_df = table.replace(make_key_value_df(spark, a=1))
    with pytest.raises(Exception, match="disk on fire"):
        table.replace(
            initial_df.withColumn("value", F.raise_error("disk on fire").cast("int"))
        )
    assert dict(table.read().collect()) == {"a": 1}

    table.replace(make_key_value_df(spark, b=2), origin="second try")
    table.append(make_key_value_df(spark, c=3), origin="addition")
    assert dict(table.read().collect()) == {"b": 2, "c": 3}
    assert table.note("origin") == "addition"
    [backup_path] = tmp_path.glob("_replaced/table/*/old/addition_no=1")
    assert dict(spark.read.parquet(str(backup_path)).collect()) == {"a": 1}
    assert Folder(spark, table.path).names() == ["addition_no=2", "addition_no=3"]


def test_scratch_scope_removes_only_its_own_folders(spark):
    checkpoint_dir = Folder(spark, scratch.get_checkpoint_dir(spark))
    unscoped_df = scratch.materialize(make_key_value_df(spark, a=1))
    folders_before = checkpoint_dir.names()
    with scratch.scratch_scope():
        run_concurrently(spark, [lambda: scratch.materialize(unscoped_df)])
        assert len(checkpoint_dir.names()) == len(folders_before) + 1
    assert checkpoint_dir.names() == folders_before
    assert unscoped_df.count() == 1


def test_iteration_checkpoint_keeps_only_latest_state(spark):
    checkpoint_dir = Folder(spark, scratch.get_checkpoint_dir(spark))
    folders_before = checkpoint_dir.names()
    state_df = make_key_value_df(spark, a=1)
    with scratch.IterationCheckpoint(spark) as checkpoint:
        for _ in range(3):
            state_df = checkpoint.advance(
                state_df.withColumn("value", F.col("value") * 2)
            )
        assert (state_df.first().value, len(checkpoint_dir.names())) == (
            8,
            len(folders_before) + 1,
        )
    assert checkpoint_dir.names() == folders_before


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_explicit_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=context))
    configured_spark = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs:///shared/"}, sparkContext=context
    )
    assert scratch.get_checkpoint_dir(configured_spark) == "hdfs:///shared"
