"""Tests for samples, shards, folds and sketches, which guarantee bounds rather than exact results."""

import math
from collections import Counter

import pytest

from riskpanel import CARD_STATEMENTS
from riskpanel.operators import sampling
from riskpanel.operators.sampling import Sample
from riskpanel.plans import exports
from riskpanel.queries import common_sql, features, statements
from riskpanel.queries import sampling as queries
from riskpanel.sources.inputs import STATEMENT_SOURCES
from riskpanel.sources.plain import OverwriteTable
from riskpanel.sources.reports import create_small_df
from tests.helpers import keyed, run_sql


@pytest.fixture
def seven_rows(spark):
    rows = [(i, customer_id, i * 10) for i, customer_id in enumerate("aaabbcd")]
    return create_small_df(
        spark, rows, "statement_id long, customer_id string, amount long"
    )


@pytest.fixture(scope="module")
def delivered(medium_data):
    """Return valid row counts keyed by source and customer."""
    counts_sql = f"""SELECT '@' AS s, customer_id AS c, count(*) AS n
        FROM {common_sql.valid_statements_sql("@")} GROUP BY ALL"""
    rows = run_sql(
        common_sql.union(counts_sql, ["train_statements", "statement_feed"]),
        medium_data,
    )
    return {(row["s"], row["c"]): row["n"] for row in rows.to_pylist()}


@pytest.mark.parametrize(
    ("shards", "expected"),
    [(2, "0000011"), (3, "0000012"), (6, "0001123"), (1, "0000000")],
)
def test_balanced_shards_are_assigned_in_first_seen_order(seven_rows, shards, expected):
    rows = (
        sampling.with_balanced_shard(seven_rows, shards)
        .orderBy("statement_id")
        .collect()
    )
    assert "".join(str(row.shard) for row in rows) == expected


def test_export_partitions_selected_columns_by_shard(spark, seven_rows, tmp_path):
    table = OverwriteTable(spark, tmp_path / "shards")
    exported_df = exports.export_balanced_shards(seven_rows, table, 2, ["amount"])
    assert exported_df.columns == ["customer_id", "amount", "shard"]
    assert sorted(folder.name for folder in tmp_path.glob("*/shard=*")) == [
        "shard=0",
        "shard=1",
    ]


@pytest.mark.parametrize(
    ("ratio", "customers"), [(0.2, 0), (0.5, 2), (0.99, 3), (1, 4)]
)
def test_exact_sample_rounds_down_and_keeps_full_histories(
    seven_rows, ratio, customers
):
    rows = sampling.draw_exact_sample(seven_rows, Sample(ratio)).collect()
    rows_per_customer = Counter(row.customer_id for row in rows)
    assert len(rows_per_customer) == customers
    assert rows_per_customer.items() <= Counter("aaabbcd").items()


def test_draw_sample_logs_sample_size(seven_rows, caplog):
    with caplog.at_level("INFO", "riskpanel"):
        exports.draw_sample(seven_rows, Sample(1))
    assert "customers\trows\n4\t7" in caplog.text


def test_stable_sample_is_consistent_across_sources(spark, medium_data, delivered):
    rows = keyed(
        queries.approx_sample_customers(spark, medium_data),
        "source_table",
        "customer_id",
    )
    assert {key: row.statement_count for key, row in rows.items()} == delivered
    assert all(
        row.rows_written == row.statement_count * row.sampled for row in rows.values()
    )
    sample_flags = {(row.customer_id, row.sampled) for row in rows.values()}
    assert len(sample_flags) == len(dict(sample_flags))
    assert abs(
        sum(dict(sample_flags).values()) - len(sample_flags) / 5
    ) <= 2 * math.sqrt(len(sample_flags))


def test_stable_shards_are_consistent_per_customer_and_roughly_balanced(
    spark, medium_data, delivered
):
    rows = keyed(
        queries.stable_shards(spark, medium_data), "source_table", "customer_id"
    )
    assert {key: row.statement_count for key, row in rows.items()} == delivered
    assignments = {(row.customer_id, row.shard) for row in rows.values()}
    assert len(assignments) == len(dict(assignments))
    sizes = Counter(shard for _, shard in assignments)
    expected_size = len(assignments) / 12
    assert sorted(sizes) == [*range(12)]
    assert all(
        abs(size - expected_size) <= 5 * math.sqrt(expected_size)
        for size in sizes.values()
    )


def test_stable_shard_append_preserves_files_and_rejects_duplicate_batch(
    seven_rows, tmp_path
):
    exports.append_to_stable_shards(seven_rows, str(tmp_path), "march")
    files_before = set(tmp_path.rglob("*.parquet"))
    assert (
        exports.append_to_stable_shards(seven_rows, str(tmp_path), "april").count()
        == 14
    )
    assert files_before < set(tmp_path.rglob("*.parquet"))
    with pytest.raises(FileExistsError):
        exports.append_to_stable_shards(seven_rows, str(tmp_path), "april")


def test_folds_are_balanced_within_classes_and_overall(spark, medium_data, as_if_large):
    rows = keyed(queries.stratified_folds(spark, medium_data), "customer_id")
    assert len(rows) == run_sql("FROM train_labels", medium_data).num_rows
    for num_folds in (4, 5):
        for classes in ({0}, {1}, {0, 1}):
            sizes = Counter(
                r[f"fold_of_{num_folds}"] for r in rows.values() if r.target in classes
            )
            assert sorted(sizes) == [*range(num_folds)]
            assert max(sizes.values()) - min(sizes.values()) <= 1


def test_folds_depend_on_seed_but_not_partitioning(spark, small_data):
    labels_df = spark.read.parquet(f"{small_data}/train_labels.parquet")

    def assign_folds(df, seed):
        return sorted(sampling.with_stratified_folds(df, {"fold": 5}, seed).collect())

    assert (
        assign_folds(labels_df.repartition(7, "customer_id"), 42)
        == assign_folds(labels_df, 42)
        != assign_folds(labels_df, 43)
    )


def test_estimated_customer_counts_are_within_five_percent(spark, medium_data):
    exact_sql = f"""SELECT '@' AS source, coalesce(strftime(s_2, '%Y-%m'), 'all') AS month,
        count(*) AS n, count(DISTINCT customer_id) AS customers
        FROM {common_sql.valid_statements_sql("@")} GROUP BY ROLLUP (strftime(s_2, '%Y-%m'))"""
    expected = run_sql(
        common_sql.union(exact_sql, STATEMENT_SOURCES), medium_data
    ).to_pylist()
    result = statements.approx_customer_counts(spark, medium_data)
    rows = keyed(result, "source_table", "statement_month")
    assert len(rows) == len(expected)
    for expected_row in expected:
        row = rows[expected_row["source"], expected_row["month"]]
        assert row.row_count == expected_row["n"]
        assert row.customer_estimate == pytest.approx(
            expected_row["customers"], rel=0.05
        )


@pytest.mark.parametrize("tables", ["medium_data", "odd_data"])
def test_estimated_medians_are_within_one_percent_rank_error(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    sorted_list_template = "list(@ ORDER BY @) FILTER (@ IS NOT NULL) AS @"
    list_exprs = common_sql.expand_template(
        sorted_list_template, CARD_STATEMENTS.measures
    )
    exact_sql = f"SELECT customer_id, count(*) AS n, {list_exprs} FROM {common_sql.TRAIN_SQL} GROUP BY ALL"
    rows = keyed(features.approx_customer_medians(spark, data_dir), "customer_id")
    for expected_row in run_sql(exact_sql, data_dir).to_pylist():
        row = rows.pop(expected_row["customer_id"])
        assert row.statement_count == expected_row["n"]
        for measure in CARD_STATEMENTS.measures:
            values = expected_row[measure]
            median = row[f"{measure}_median"]
            if values:
                n = len(values)
                assert (
                    values[math.ceil(0.49 * n) - 1]
                    <= median
                    <= values[math.floor(0.51 * n)]
                )
            else:
                assert median is None
    assert not rows
