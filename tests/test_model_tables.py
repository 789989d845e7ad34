"""Tests for building, assembling, validating and refreshing model tables."""

import gzip
import shutil
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from riskpanel.models.inputs import FeatureEncoder
from riskpanel.operators.reshape import by_feature
from riskpanel.operators.statements import clean
from riskpanel.plans import assembly, refresh
from riskpanel.plans.feature_build import FeatureSet, build_model_table, stage_build
from riskpanel.plans.onboarding import import_statements
from riskpanel.plans.outputs import OutputFolder
from riskpanel.plans.readiness import ReadinessReport, check_readiness
from riskpanel.plans.stores import (
    DELIVERY_ORDER_COLUMNS,
    LabelStore,
    quarantine_bad_label_lines,
)
from riskpanel.queries import common_sql, model_tables_sql, statements_sql
from riskpanel.session import SHUFFLE_PARTITIONS, overridden
from riskpanel.sources.blocks import BlockFolder
from riskpanel.sources.files import Folder
from riskpanel.sources.inputs import FEED, LABEL_LINES, TRAIN, read_input, read_spine
from riskpanel.sources.plain import AppendOnlyTable, OverwriteTable
from riskpanel.sources.reports import create_small_df
from riskpanel.sources.tables import read_table_if_exists
from tests.helpers import (
    assert_matches_sql,
    assert_same_rows,
    assert_same_table,
    run_sql,
)
from tests.made_up_tables import hex_id


def make_feature_block(spark, feature, customers):
    rows = [(customer, 1) for customer in customers]
    return create_small_df(spark, rows, f"customer_id string, {feature} int")


def test_rerun_after_interruption_starts_clean_and_blocks_match_model_table(
    spark, odd_data, tmp_path
):
    output = OutputFolder(spark, tmp_path)
    with pytest.raises(InterruptedError):
        with stage_build(
            odd_data, output, TRAIN, feature_set=FeatureSet(smoothing=True)
        ) as build:
            build.export(["ewm", "date"])
            raise InterruptedError
    assert check_readiness(spark, output.model_tables) == ReadinessReport(0)
    assert output.blocks(TRAIN).latest() is None

    model_df = build_model_table(odd_data, output, TRAIN)
    assert len(model_df.columns) == 2 + 119
    [interrupted_path] = output.blocks(TRAIN).superseded()
    assert Path(interrupted_path, "df_ewm.parquet").exists()
    folder = BlockFolder(spark, output.blocks(TRAIN).current().path)
    block_files = [
        f"df_{name}.csv" for name in ("cats", "date", "nans", "nums", "sums")
    ]
    assert Folder(spark, folder.path).names() == [
        "cust_ids.csv",
        *block_files,
        "train_labels.csv",
    ]
    assert_matches_sql(folder.manifest(), statements_sql.CUSTOMER_MANIFEST, odd_data)

    spine_df = assembly.load_spine(folder, TRAIN)
    assembled_df = assembly.assemble_model_table(
        folder, spine_df, output.table("again")
    )
    assert_same_table(assembled_df.selectExpr(*model_df.columns), model_df)

    total_rows = output.quarantine(TRAIN.statements).read().count()
    total_rows += model_df.agg(F.sum("rec_len_date")).first()[0]
    assert total_rows == run_sql("FROM train_statements", odd_data).num_rows


def test_interrupted_rebuild_preserves_existing_table(spark, odd_data, tmp_path):
    output = OutputFolder(spark, tmp_path)
    path = tmp_path / "final_dfs" / "train_df.parquet"
    output.model_table(TRAIN).replace(make_feature_block(spark, "target", "a"))
    with pytest.raises(InterruptedError), stage_build(odd_data, output, TRAIN):
        raise InterruptedError
    assert pq.read_table(path).to_pylist() == [{"customer_id": "a", "target": 1}]
    assert list(path.parent.iterdir()) == [path]


def test_build_fails_before_writing_if_retired_column_is_missing(
    spark, odd_data, tmp_path
):
    data_dir = shutil.copytree(odd_data, tmp_path / "data")
    statements_path = data_dir / "train_statements.parquet"
    pq.write_table(pq.read_table(statements_path).drop_columns("b_42"), statements_path)
    with pytest.raises(ValueError, match="b_42"):
        build_model_table(
            str(data_dir), OutputFolder(spark, tmp_path / "output"), TRAIN
        )
    assert not (tmp_path / "output").exists()


def test_assembly_inner_joins_parquet_blocks_and_outer_joins_csv_blocks_and_spine(
    spark, tmp_path, caplog
):
    folder = BlockFolder(spark, f"{tmp_path}/blocks")
    table = OverwriteTable(spark, tmp_path / "table")
    spine_df = make_feature_block(spark, "target", "abd")
    assert_same_table(assembly.assemble_model_table(folder, spine_df, table), spine_df)

    folder.write_parquet_block("one", make_feature_block(spark, "x", "abe"))
    folder.write_parquet_block("two", make_feature_block(spark, "y", "bc"))
    folder.write_manifest(make_feature_block(spark, "x", "abcdef"))
    Path(folder.path, "df_foreign.csv").write_text("customer_id,z\na,1\nc,1\n")
    schemas = {"foreign": "customer_id string, z int"}
    with caplog.at_level("INFO", "riskpanel"):
        rows = assembly.assemble_model_table(folder, spine_df, table, schemas).collect()
    assert_same_rows(
        rows,
        [
            ("a", 1, None, None, 1),
            ("b", 1, 1, 1, None),
            ("c", None, None, None, 1),
            ("d", 1, None, None, None),
        ],
    )
    assert "customer_id\ttarget\tx\ty\tz\na\t1\tNone" in caplog.text

    folder.write_csv_block("again", make_feature_block(spark, "X", "a"))
    with pytest.raises(ValueError, match="more than one block: x"):
        assembly.assemble_model_table(folder, spine_df, table, schemas)


def test_external_column_names_and_values_are_preserved_in_model_inputs(
    spark, tmp_path
):
    folder = BlockFolder(spark, str(tmp_path))
    table = OverwriteTable(spark, tmp_path / "table")
    Path(folder.path, "df_pairs.csv").write_text(
        "B_11,P_2_AB,B_11-P_2_AB,customer_ID,it's `a.code`,day,zip\n"
        '5,2,99.5,007," NA ""x""\n\\",2024-01-01,01\n'
        '1,1,"",08,"",,02\n'
    )
    spine_df = make_feature_block(spark, "target", ["007"])
    assembled_df = assembly.assemble_model_table(
        folder, spine_df, table, {"pairs": "ZIP string"}
    )
    assert assembled_df.columns[2:6] == [
        "B_11",
        "P_2_AB",
        "B_11-P_2_AB",
        "it's `a.code`",
    ]
    expected_row = ("007", 1, 5, 2, 99.5, ' NA "x"\n\\', "2024-01-01", "01")
    assert_same_rows(
        assembled_df.collect(),
        [expected_row, ("08", None, 1, 1, None, None, None, "02")],
    )
    labelled_df = assembled_df.filter("target = 1")
    assert list(
        FeatureEncoder.fit(assembled_df).vectors(labelled_df).first().inputs
    ) == [5, 2, 99.5, 1, 1, 1]
    feature_values = {
        row.feature_name: row[-2:] for row in by_feature(labelled_df).collect()
    }
    assert (feature_values["B_11-P_2_AB"], feature_values["it's `a.code`"]) == (
        (99.5, None),
        (None, expected_row[5]),
    )


@pytest.mark.parametrize(
    ("content", "complaint"),
    [
        ("id,x\na,1\n", "has no customer_id"),
        ("customer_id,x\na,1\na,2\n", "2 rows for the"),
    ],
)
def test_assembly_rejects_block_with_missing_or_duplicate_join_key(
    spark, tmp_path, content, complaint
):
    Path(tmp_path, "df_bad.csv").write_text(content)
    folder = BlockFolder(spark, str(tmp_path))
    table = OverwriteTable(spark, tmp_path / "table")
    with pytest.raises(ValueError, match=complaint):
        assembly.assemble_model_table(
            folder, make_feature_block(spark, "target", "a"), table
        )
    assert not table.exists()


def test_readiness_check_accepts_any_folder_and_is_read_only(spark, tmp_path):
    def run_readiness_check():
        paths_before = sorted(tmp_path.rglob("*"))
        report = check_readiness(spark, str(tmp_path))
        assert sorted(tmp_path.rglob("*")) == paths_before
        return report

    assert check_readiness(spark, f"{tmp_path}/nowhere") == ReadinessReport(0)
    (tmp_path / "notes.txt").write_text("not a table")
    train_df = make_feature_block(spark, "x", "abc").withColumn("target", F.lit(1))
    pq.write_table(train_df.toArrow(), tmp_path / "train.parquet")
    assert run_readiness_check() == ReadinessReport(1)

    test_table = OverwriteTable(spark, tmp_path / "test")
    test_table.replace(make_feature_block(spark, "x", "de"))
    assert run_readiness_check() == ReadinessReport(2, 3, 2, 2, 1, 0, True)
    test_table.replace(make_feature_block(spark, "y", "de").withColumn("x", F.lit(1.0)))
    assert run_readiness_check() == ReadinessReport(2, 3, 2, 2, 2, 2, False)
    train_df.write.parquet(f"{tmp_path}/spare")
    assert run_readiness_check() == ReadinessReport(3)


def test_refresh_matches_full_rebuild_after_out_of_order_and_replayed_batches(
    spark, odd_data, tmp_path
):
    output = OutputFolder(spark, tmp_path)
    labels_df = read_spine(spark, odd_data, TRAIN)
    store = refresh.open_statement_store(odd_data, output)
    table = output.model_table(TRAIN)
    refresh.refresh_model_table(table, store, labels_df)
    feed_df = clean(read_input(spark, odd_data, FEED), keep=DELIVERY_ORDER_COLUMNS)
    for batch_filter in (
        "day(received_at) = 3",
        "day(received_at) = 4",
        "day(received_at) < 3",
        "true",
    ):
        store.merge(feed_df.filter(batch_filter))
    assert_matches_sql(store.read(), model_tables_sql.UPSERT_STATEMENTS, odd_data)
    assert store.customers_changed_since(store.version() - 1).isEmpty()

    rebuild_sql = model_tables_sql.model_table(
        f"({model_tables_sql.UPSERT_STATEMENTS})", "train_labels"
    )
    assert_matches_sql(
        refresh.refresh_model_table(table, store, labels_df), rebuild_sql, odd_data
    )
    flipped_labels_df = labels_df.withColumn("target", 1 - F.col("target"))
    relabelled_sql = f"SELECT * REPLACE (1 - target AS target) FROM {rebuild_sql}"
    assert_matches_sql(
        refresh.refresh_model_table(table, store, flipped_labels_df),
        relabelled_sql,
        odd_data,
    )


def test_batched_feed_quarantines_each_invalid_row_once(spark, odd_data, tmp_path):
    output = OutputFolder(spark, tmp_path / "output")
    store = refresh.open_statement_store(odd_data, output)
    for batch_id in (1, 0, 0):
        batch = run_sql(f"FROM statement_feed WHERE feed_id % 2 = {batch_id}", odd_data)
        pq.write_table(batch, tmp_path / "statement_feed.parquet")
        refresh.apply_feed(str(tmp_path), output, store)
    invalid_ids_sql = (
        f"SELECT DISTINCT feed_id FROM statement_feed WHERE NOT {common_sql.IS_VALID}"
    )
    assert_matches_sql(
        output.quarantine(FEED).read().select("feed_id"), invalid_ids_sql, odd_data
    )


def test_incremental_refresh_rewrites_only_affected_files(spark, odd_data, tmp_path):
    output = OutputFolder(spark, tmp_path)
    labels_df = read_spine(spark, odd_data, TRAIN)
    store = refresh.open_statement_store(odd_data, output)
    table = output.model_table(TRAIN)
    with overridden(spark, {SHUFFLE_PARTITIONS: 24}):
        initial_files = set(
            refresh.refresh_model_table(table, store, labels_df).inputFiles()
        )
    assert (
        set(refresh.refresh_model_table(table, store, labels_df).inputFiles())
        == initial_files
    )

    feed_df = clean(read_input(spark, odd_data, FEED), keep=DELIVERY_ORDER_COLUMNS)
    store.merge(
        feed_df.filter(
            "statement_id < 40 AND s_2 BETWEEN '2023-06-01' AND '2023-09-01'"
        )
    )
    # This customer has a label but no valid statement, so removing the label must delete their row.
    filtered_labels_df = labels_df.filter(F.col("customer_id") != hex_id(99))
    refreshed_df = refresh.refresh_model_table(table, store, filtered_labels_df)
    rebuilt_table = OutputFolder(spark, tmp_path / "afresh").model_table(TRAIN)
    assert_same_table(
        refreshed_df,
        refresh.refresh_model_table(rebuilt_table, store, filtered_labels_df),
    )
    changed_count = store.customers_changed_since(1).count()
    assert (
        0
        < len(initial_files - set(refreshed_df.inputFiles()))
        <= changed_count + 1
        < min(len(initial_files), 21)
    )
    assert_same_table(read_table_if_exists(spark, table.path), refreshed_df)


def test_label_upsert_handles_out_of_order_and_replayed_batches(
    spark, odd_data, tmp_path
):
    store = LabelStore(spark, f"{tmp_path}/labels")
    quarantine = AppendOnlyTable(spark, tmp_path / "bad")
    store.load(read_spine(spark, odd_data, TRAIN))
    lines_df = read_input(spark, odd_data, LABEL_LINES)
    for batch_filter in ("line_id >= 30", "line_id < 30", "line_id < 30"):
        store.merge(
            quarantine_bad_label_lines(lines_df.filter(batch_filter), quarantine)
        )
    assert_matches_sql(store.read(), model_tables_sql.UPSERT_LABELS, odd_data)
    invalid_ids_sql = (
        f"SELECT line_id FROM ({statements_sql.LOAD_LABEL_FILES}) WHERE status = 'bad'"
    )
    assert_matches_sql(
        quarantine.read(),
        f"FROM label_lines WHERE line_id IN ({invalid_ids_sql})",
        odd_data,
    )


def test_import_assigns_statement_ids_in_file_order(spark, odd_data, tmp_path):
    (tmp_path / "raw").mkdir()
    for name, codes in (("part-1", [2.0]), ("part-2", [float("nan"), 0.0, 1.0])):
        dates = ["2024-01-01"] * len(codes)
        columns = {"customer_ID": [name] * len(codes), "S_2": dates, "B_30": codes}
        pq.write_table(pa.table(columns), tmp_path / "raw" / f"{name}.parquet")
    with pytest.raises(ValueError, match="absent columns: s_2"):
        import_statements(
            spark, f"{odd_data}/cohort_ids.parquet", f"{tmp_path}/imported"
        )
    imported_df = import_statements(
        spark, f"{tmp_path}/raw", f"{tmp_path}/imported"
    ).drop("s_2")
    expected_schema = "statement_id BIGINT,file_name STRING,customer_id STRING,b_30 INT"
    assert imported_df.schema.toDDL() == expected_schema
    rows = enumerate([("part-1", 2), ("part-2", None), ("part-2", 0), ("part-2", 1)])
    expected = [
        (statement_id, f"{name}.parquet", name, code)
        for statement_id, (name, code) in rows
    ]
    assert_same_rows(imported_df.collect(), expected)


def test_csv_blocks_are_compressed_and_include_headers(spark, tmp_path):
    folder = BlockFolder(spark, str(tmp_path))
    block_df = make_feature_block(spark, "x", "ab").coalesce(1)
    folder.write_csv_block("own", block_df)
    [part_file] = tmp_path.glob("df_own.csv/*.csv.gz")
    assert gzip.decompress(part_file.read_bytes()) == b"customer_id,x\na,1\nb,1\n"
    assert_same_table(folder.csv_blocks()["own"], block_df)
