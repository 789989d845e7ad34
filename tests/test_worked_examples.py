"""Test queries on a small synthetic dataset against hand-calculated results."""

import math
from datetime import date

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from riskpanel.operators.blending import fit_greedy_blend
from riskpanel.queries import features, scorecards, statements
from tests.helpers import assert_same_rows
from tests.made_up_tables import SCHEMAS, hex_id

INPUT_ROWS = {
    "train_statements": (
        "statement_id customer_id s_2 p_2 b_2 d_63",
        (1, "a", "2024-01-10", 1, 2, "x"),
        (2, "a", "2024-03-01", 3, 6, ""),
        (2, "a", "2024-03-01", 3, 6, ""),
        (3, "a", "2024-04-02", math.nan, 1, None),
        (4, "b", "2024-02-01", 2, 4, "x"),
        (5, "c", "2024-02-30", 9, 9, "y"),
        (6, "u", "2024-05-05", -1, None, None),
        (7, "", "2024-01-01", 9, 9, "y"),
    ),
    "train_labels": ("customer_id target", ("a", 1), ("b", 0), ("c", 0)),
    "sample_submission": ("customer_id", ("t",)),
    "label_lines": (
        "line_id line_text",
        *enumerate(
            ["customer_ID,target\r", f'"{hex_id(1)}",1', None, f"{hex_id(1)},2"]
        ),
    ),
    "holdout_scores": (
        "model_name customer_id target prediction",
        *(
            ("m", *row)
            for row in zip("abcde", (1, 0, 0, 1, 0), (0.9, 0.5, 0.1, 0.5, math.nan))
        ),
        *(("n", *row) for row in zip("abcd", (1, 0, 0, 1), (0.2, 0.3, 0.1, 0.8))),
    ),
}

JANUARY = date(2024, 1, 10)
MARCH = date(2024, 3, 1)
APRIL = date(2024, 4, 2)

# Both scorecards rank the targets in the order 1, 0, 1, 0 (1 = default). The cutoff covers a weight
# of 1 out of 42. The Gini terms sum to 40/42, versus 460/42 for a perfect ranking.
EXPECTED_METRIC = (1 / 2 + 40 / 460) / 2

EXAMPLES = [
    (
        features.features_as_of,
        "customer_id <> 'b'",
        (
            date(2024, 3, 31),
            "a",
            3,
            51,
            30,
            1.0,
            3.0,
            7 / 3,
            3.0,
            14.0,
            0.0,
            0.0,
            7.0,
            0.0,
            84,
        ),
        (
            date(2024, 6, 30),
            "a",
            4,
            83,
            89,
            1.0,
            3.0,
            7 / 3,
            3.0,
            15.0,
            0.0,
            0.0,
            7.0,
            0.0,
            114,
        ),
        (
            date(2024, 6, 30),
            "u",
            1,
            0,
            56,
            -1.0,
            -1.0,
            -1.0,
            -1.0,
            0.0,
            0.0,
            0.0,
            -1.0,
            0.0,
            30,
        ),
    ),
    (
        features.statement_timeline,
        "customer_id = 'a'",
        ("a", 1, 1, JANUARY, 4, JANUARY, APRIL, 83, 0, 83),
        ("a", 2, 2, MARCH, 4, JANUARY, APRIL, 83, 51, 32),
        ("a", 3, 2, MARCH, 4, JANUARY, APRIL, 83, 0, 32),
        ("a", 4, 3, APRIL, 4, JANUARY, APRIL, 83, 32, 0),
    ),
    (
        statements.column_profile,
        "column_name IN ('p_2', 'd_63')",
        ("train", "p_2", "measure", 6, 1, 1 / 6, 4, 3, -1.0, 3.0, 1.6),
        ("train", "d_63", "categorical", 6, 2, 1 / 3, 2, 2, None, None, None),
        ("test", "p_2", "measure", 0, 0, None, 0, 0, None, None, None),
        ("test", "d_63", "categorical", 0, 0, None, 0, 0, None, None, None),
    ),
    (
        statements.table_profile,
        "true",
        ("train_statements", 8, 44, 1, 5, 4, 6, JANUARY, date(2024, 5, 5)),
        ("test_statements", 0, 44, 0, 0, 0, 0, None, None),
        ("statement_feed", 0, 46, 0, 0, 0, 0, None, None),
    ),
    (
        statements.spine_coverage,
        "true",
        ("train", "c", "no_statements", 0, 1),
        ("train", "u", "not_listed", 1, 0),
        ("test", "t", "no_statements", 0, 0),
    ),
    (
        statements.load_label_files,
        "true",
        (0, None, "header", None, None),
        (1, None, "good", hex_id(1), 1),
        (2, None, "blank", None, None),
        (3, None, "bad", None, None),
    ),
    (
        statements.export_column_families,
        "filled_count > 0 OR column_name = 's_3'",
        ("p_2", "payment", "measure", 6, 5),
        ("b_2", "balance", "measure", 6, 5),
        ("d_63", "delinquency", "categorical", 6, 4),
        ("s_3", "spend", "measure", 6, 0),
    ),
    (statements.column_correlations, "row_count > 0", ("p_2", "b_2", 4, 1.0)),
    (
        scorecards.rank_by_score,
        "model_name = 'm'",
        ("m", "a", 1, 0.9, 1, 1),
        ("m", "b", 0, 0.5, 2, 3),
        ("m", "d", 1, 0.5, 3, 2),
        ("m", "c", 0, 0.1, 4, 4),
    ),
    (
        scorecards.lorenz_curve,
        "model_name = 'm'",
        ("m", 1, "a", 1, 1, 1, 1 / 42, 0.5),
        ("m", 2, "b", 20, 21, 1, 21 / 42, 0.5),
        ("m", 3, "d", 1, 22, 2, 22 / 42, 1.0),
        ("m", 4, "c", 20, 42, 2, 1.0, 1.0),
    ),
    (
        scorecards.top_weight_cut,
        "true",
        ("m", "a", 1, 0.9, 1, 1, 1),
        ("n", "d", 1, 0.8, 1, 1, 1),
    ),
    (
        scorecards.capture_by_cut,
        "model_name = 'm' AND cut_percent IN (2, 49, 50, 53, 100)",
        ("m", 2, 0, 0, 0, None, 0.0),
        ("m", 49, 20, 1, 1, 0.9, 0.5),
        ("m", 50, 21, 2, 1, 0.5, 0.5),
        ("m", 53, 22, 3, 2, 0.5, 1.0),
        ("m", 100, 42, 4, 2, 0.1, 1.0),
    ),
    (
        scorecards.hard_label_metric,
        "true",
        ("m", 4, 1, 1, EXPECTED_METRIC, (1 / 2 - 380 / 460) / 2),
        ("n", 4, 1, 1, EXPECTED_METRIC, 0.75),
    ),
    (
        scorecards.average_scores,
        "true",
        *zip("abcde", (2, 2, 2, 2, 0), (0.55, 0.4, 0.1, 0.65, None)),
    ),
    (
        scorecards.greedy_score_blend,
        "round_no <= 3",
        (1, "m", 1, EXPECTED_METRIC),
        (2, "n", 1, 0.75),
        (3, "m", 2, 0.75),
    ),
    (
        scorecards.feature_ranking_power,
        "measure_name IN ('p_2', 'r_1')",
        ("p_2", "high", 2, 1, 0.0, 1.0, 0.5),
        ("p_2", "low", 2, 1, 0.0, -20.0, -10.0),
        ("r_1", "high", 0, 0, None, None, None),
        ("r_1", "low", 0, 0, None, None, None),
    ),
    (
        scorecards.metric_by_history_length,
        "model_name = 'm'",
        ("m", 0, 2, 1, 0.0, 1.0, 0.5),
        ("m", 1, 1, 0, None, None, None),
        ("m", 4, 1, 1, None, None, None),
    ),
]


@pytest.fixture(scope="module")
def data(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("worked")
    for name, fields in SCHEMAS.items():
        header, *rows = INPUT_ROWS.get(name, [""])
        records = [dict(zip(header.split(), row, strict=True)) for row in rows]
        pq.write_table(
            pa.Table.from_pylist(records, pa.schema(fields)),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


@pytest.mark.parametrize("example", EXAMPLES, ids=lambda example: example[0].__name__)
def test_worked_example(spark, data, example):
    query, predicate, *expected = example
    assert_same_rows(query(spark, data).filter(predicate).collect(), expected)


def test_greedy_blend_selects_best_of_many_models(spark):
    scores = spark.range(2 * 1_200).selectExpr(
        "string(id div 2) AS model_name",
        "string(id % 2) AS customer_id",
        "int(id % 2) AS target",
        "double((id div 2 = 777) = (id % 2 = 1)) AS prediction",
    )
    assert fit_greedy_blend(scores, steps=1).collect() == [(1, "777", 1, 0.5)]
