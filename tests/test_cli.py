"""End-to-end tests that run CLI commands in sequence, as a user would."""

import shutil

import pytest

from riskpanel.cli import main
from riskpanel.plans.outputs import OutputFolder
from riskpanel.queries import model_tables_sql, scorecards_sql
from riskpanel.sources.blocks import BlockFolder
from riskpanel.sources.csv import read_csv
from riskpanel.sources.inputs import TEST, TRAIN
from riskpanel.streaming import results_sql
from riskpanel.streaming.scoring import RunningMetric
from tests.helpers import assert_matches_sql


def run(*args):
    return main(["--quiet", *map(str, args)])


def test_builds_blended_submission_from_raw_tables(spark, odd_data, tmp_path, capsys):
    assert run("check", tmp_path) == 1
    assert run("submit", odd_data, tmp_path, "--rounds", 1) == 0
    assert run("check", tmp_path) == 0
    with pytest.raises(SystemExit, match="exported no blocks"):
        run("assemble", tmp_path)
    assert run("drift", tmp_path) == 0
    train_args = "train", tmp_path, "--model", "deep", "--rounds", 1
    assert (
        run(*train_args, "--pause-after", 1)
        == run("log", tmp_path, "--model", "deep")
        == 0
    )
    assert "paused after report 1" in capsys.readouterr().out
    assert run(*train_args, "--curve-every", 1) == 0
    assert run("importance", tmp_path, "--rounds", 1) == 0
    assert run("score", tmp_path, "--model", "deep") == 0
    assert run("blend", tmp_path, "subsampled", "deep") == 0

    output = OutputFolder(spark, tmp_path)
    submission = read_csv(
        spark, output.predictions_path("test_blend_subsampled_deep")
    ).collect()
    customers = output.model_table(TEST).read().select("customer_id").collect()
    assert sorted(row.customer_id for row in submission) == sorted(
        customer for [customer] in customers
    )
    assert all(0 <= row.prediction <= 1 for row in submission)


def test_assemble_includes_block_added_to_sampled_build(
    spark, odd_data, tmp_path, capsys
):
    output = OutputFolder(spark, tmp_path)
    assert run("build", odd_data, tmp_path, "--sample", "--add", "missing_columns") == 0
    folder = BlockFolder(spark, output.blocks(TRAIN).current().path)
    folder.write_parquet_block(
        "own", folder.manifest().selectExpr("*", "1 AS own_feature")
    )
    assert run("assemble", tmp_path) == 0
    model_df = output.model_table(TRAIN).read()
    assert len(model_df.columns) == 2 + 119 + 31 + 1
    assert model_df.count() == model_df.filter("own_feature = 1").count() == 11
    assert (
        capsys.readouterr().out.splitlines()
        == [f"{tmp_path}/final_dfs/train_df.parquet"] * 2
    )
    assert run("superseded", tmp_path) == 0
    _, superseded_path, quarantine_path = capsys.readouterr().out.splitlines()
    assert f"quarantine--{TRAIN.statements}" in quarantine_path
    assert (
        len(spark.read.parquet(f"{superseded_path}/old").columns)
        == len(model_df.columns) - 1
    )


def test_builds_from_files_exports_parquet_and_assembles_external_blocks(
    spark, odd_data, tmp_path
):
    statements_path, labels_path = (
        f"{odd_data}/{name}.parquet" for name in ("statement_files", "train_labels")
    )
    feature_args = (
        "--numeric-statistics std --smoothed-columns L_1 B_30 --half-lives 3".split()
    )
    assert (
        run("build-from-files", statements_path, labels_path, tmp_path, *feature_args)
        == 0
    )
    assert run("export", tmp_path, tmp_path / "plain") == 0
    columns = set(spark.read.parquet(f"{tmp_path}/plain").columns)
    assert {"l_1_std", "l_1ewm3_last"} <= columns and not {
        "l_1_min",
        "b_30ewm3_last",
    } & columns

    (tmp_path / "df_own.csv").write_text("customer_ID,code\nUPPER,01\n")
    schema_args = "--types", "own", "code string"
    assert (
        run(
            "assemble",
            tmp_path,
            "--blocks",
            tmp_path,
            "--spine",
            labels_path,
            *schema_args,
        )
        == 0
    )
    assert (
        OutputFolder(spark, tmp_path).model_table(TRAIN).read().dropna().first().code
        == "01"
    )


def test_refresh_upserts_feed_and_label_files(spark, odd_data, tmp_path):
    assert run("refresh", odd_data, tmp_path, "--label-files") == 0
    labels_sql = f"(SELECT customer_id, target FROM ({model_tables_sql.UPSERT_LABELS}))"
    expected_sql = model_tables_sql.model_table(
        f"({model_tables_sql.UPSERT_STATEMENTS})", labels_sql
    )
    assert_matches_sql(
        OutputFolder(spark, tmp_path).model_table(TRAIN).read(), expected_sql, odd_data
    )


def test_query_and_stream_commands(spark, odd_data, tmp_path):
    assert run("query", "cv_scores", odd_data, "--save", tmp_path / "result") == 0
    assert_matches_sql(
        spark.read.parquet(f"{tmp_path}/result"), scorecards_sql.CV_SCORES, odd_data
    )

    input_dir = tmp_path / "inbox"
    job_dir = f"{tmp_path}/job"
    input_dir.mkdir()
    shutil.copy(f"{odd_data}/holdout_scores.parquet", input_dir)
    assert run("stream", "running-metric", input_dir, job_dir) == 0
    report_df = RunningMetric(spark, job_dir).read()
    assert_matches_sql(report_df, results_sql.RUNNING_METRIC, odd_data)
    with pytest.raises(SystemExit, match="needs --trained"):
        run("stream", "customer-scores", input_dir, job_dir)
