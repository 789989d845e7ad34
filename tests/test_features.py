"""Tests for feature operators on panel data small enough to verify by hand."""

import datetime
import random
import re
import statistics
from collections import Counter
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from riskpanel import CARD_STATEMENTS, Layout
from riskpanel.operators import calendars, features, holistic, statements
from riskpanel.operators.features import build_customer_features, build_statistics_block
from riskpanel.session import overridden
from riskpanel.sources.reports import create_small_df
from tests.helpers import assert_same_rows, keyed, get_physical_plan

NAN = float("nan")

LAYOUT = Layout(
    measures=("p_2", "b_11"),
    categoricals=("d_63",),
    text_categoricals=("d_63",),
    families=CARD_STATEMENTS.families,
    pair_measures=("b_11", "b_14"),
    pair_payments=("p_2",),
)


@pytest.fixture
def raw(spark):
    rows = [
        (5, "b", "2020-03-01", 6.0, 8.0, "x"),
        (3, "a", "2020-03-11", 4.0, 60.0, "y"),
        (6, "c", "2020-02-15", NAN, None, None),
        (1, "a", "2020-01-01", 1.0, 10.0, None),
        (4, "b", "2020-02-01", 2.0, NAN, "x"),
        (2, "a", "2020-01-31", None, 20.0, "x"),
    ]
    schema = "statement_id long, customer_id string, s_2 string, p_2 float, b_11 float, d_63 string"
    return create_small_df(spark, rows, schema)


@pytest.fixture
def panel(raw):
    return statements.clean(raw, LAYOUT)


def test_statistics_skip_missing_values(panel):
    numeric_block = build_statistics_block(
        panel, ["b_11"], ["min", "max", "mean", "median"]
    )
    categorical_block = build_statistics_block(
        panel, ["d_63"], features.CATEGORICAL_STATISTICS
    )
    assert_same_rows(
        build_customer_features(panel, numeric_block, categorical_block).collect(),
        [
            ("a", 10.0, 60.0, 30.0, 20.0, 2, "x", 2),
            ("b", 8.0, 8.0, 8.0, 8.0, 2, "x", 1),
            ("c", None, None, None, None, 0, None, 0),
        ],
    )


def test_totals_and_missing_counts_are_never_null(panel):
    blocks = features.build_family_totals_block(
        LAYOUT
    ), features.build_missing_counts_block(LAYOUT)
    assert_same_rows(
        build_customer_features(panel, *blocks).collect(),
        [
            ("a", 90.0, 0.0, 0.0, 5.0, 0.0, 2),
            ("b", 8.0, 0.0, 0.0, 8.0, 0.0, 1),
            ("c", 0.0, 0.0, 0.0, 0.0, 0.0, 3),
        ],
    )


def test_recent_values_distinguish_nulls_from_short_history(panel):
    assert_same_rows(
        build_customer_features(
            panel, features.build_recent_values_block(panel, ["p_2"], too_short=-1)
        ).collect(),
        [("a", 4.0, None, 1.0), ("b", 6.0, 2.0, -1.0), ("c", None, -1.0, -1.0)],
    )


def test_first_statement_preserves_nulls(panel):
    first_statements_df = features.get_first_statements(panel).select(
        "customer_id", "d_63"
    )
    assert dict(first_statements_df.collect()) == {"a": None, "b": "x", "c": None}


def test_date_features(panel):
    rows_by_customer = keyed(calendars.compute_date_features(panel), "customer_id")
    expected = {
        "s_2_period": [70, 29, 0],
        "days_between_statements_mean": [70 / 3, 14.5, 0],
        "days_between_statements_std": [20.816660, 20.506097, None],
        "s_2_last_diff_date": [0, 10, 25],
        "s_2_first_diff_date": [0, -31, -45],
        "s_2_last_2": [40, 29, -127],
        "s_2_last_3": [70, -127, -127],
        "days_between_statements_last": [40, 29, 0],
        "days_between_statements_last_2": [30, 0, -127],
        "days_between_statements_last_3": [0, -127, -127],
    }
    for name, values in expected.items():
        assert [
            rows_by_customer[customer][name] for customer in "abc"
        ] == pytest.approx(values), name


def test_supports_custom_statistics(panel):
    sum_of_squares = ("squares", lambda column: F.sum(column * column))
    result_df = build_customer_features(
        panel, build_statistics_block(panel, ["p_2"], [sum_of_squares])
    )
    assert result_df.columns == ["customer_id", "p_2_squares"]
    assert dict(result_df.collect()) == {"a": 17.0, "b": 40.0, "c": None}


def test_rejects_unknown_statistics_and_duplicate_features(panel):
    with pytest.raises(ValueError, match="unknown statistic 'mode'"):
        build_statistics_block(panel, ["p_2"], ["mode"])
    block = build_statistics_block(panel, ["p_2"], ["min"])
    with pytest.raises(ValueError, match="p_2_min"):
        build_customer_features(panel, block, block)


def test_pair_differences_skip_missing_measure_but_require_payment_column(panel):
    differences_df = statements.with_pair_differences(panel, LAYOUT).orderBy(
        "statement_id"
    )
    assert differences_df.columns == [*panel.columns, "b_11_p_2_ab"]
    assert [row.b_11_p_2_ab for row in differences_df.collect()] == [
        9,
        None,
        56,
        None,
        2,
        None,
    ]
    with pytest.raises(ValueError, match="p_2"):
        statements.with_pair_differences(panel.drop("p_2"), LAYOUT)


def test_clean_validates_column_names_and_types(raw):
    duplicate_layout = replace(LAYOUT, retired=("d_88", "d_88"))
    with pytest.raises(ValueError, match="absent columns: d_88$"):
        statements.clean(raw, duplicate_layout)
    assert (
        statements.clean(raw.withColumn("d_88", F.lit(1.0)), duplicate_layout).columns
        == raw.columns
    )
    with pytest.raises(ValueError, match="p_2 is string"):
        statements.clean(raw.withColumn("p_2", F.lit("1")), LAYOUT)


def test_clean_accepts_already_parsed_dates(raw):
    cleaned_df = statements.clean(raw.withColumn("s_2", F.to_date("s_2")), LAYOUT)
    assert cleaned_df.agg(F.count("*"), F.max("s_2")).first() == (
        6,
        datetime.date(2020, 3, 11),
    )


def test_layout_infers_measures_from_undeclared_columns():
    columns = ["customer_ID", "S_2", "B_30", "D_88", "P_2", "R_27"]
    assert CARD_STATEMENTS.with_measures_from(columns).measures == ("p_2", "r_27")


def test_medians_and_distinct_counts_of_long_histories(spark, as_if_large):
    rng = random.Random(1)
    histories = {
        "odd": [rng.random() for _ in range(101)],
        "even": [rng.random() for _ in range(100)] + [None] * 30,
        "two values": [1.0] * 40 + [3.0] * 40,
        "zeros": [0.0, -0.0] * 20,
        "no values": [None] * 50,
        "short": [2.0, 7.0],
    }
    rows = [
        (customer, value) for customer, values in histories.items() for value in values
    ]
    df = create_small_df(spark, rows, "customer_id string, x double")
    non_null_values = {
        customer: [v for v in values if v is not None]
        for customer, values in histories.items()
    }
    assert dict(holistic.medians(df, ["x"]).collect()) == {
        customer: statistics.median(values) if values else None
        for customer, values in non_null_values.items()
    }
    assert dict(holistic.count_distinct_values(df, ["x"]).collect()) == {
        customer: len(set(values)) for customer, values in non_null_values.items()
    }


@pytest.mark.parametrize("numbers", [(0, 1, 2**41 - 1), (-(2**63), 2**41, 2**63 - 1)])
def test_first_and_last_handle_boundary_dates_and_statement_ids(spark, numbers):
    rng = random.Random(2)
    days = [datetime.date.min, datetime.date(1969, 12, 31), datetime.date(1970, 1, 1)]
    sort_keys = [
        (day, statement_id)
        for day in [*days, datetime.date.max]
        for statement_id in numbers
    ]
    non_null_positions = {f"c{i}": sorted(rng.sample(range(12), 2)) for i in range(60)}
    rows = [
        (
            customer,
            *key,
            *(
                (position, f"{12 - position}")
                if position in positions
                else (None, None)
            ),
        )
        for customer, positions in non_null_positions.items()
        for position, key in enumerate(sort_keys)
    ]
    rng.shuffle(rows)
    schema = "customer_id string, s_2 date, statement_id bigint, code int, note string"
    df = create_small_df(spark, rows, schema)
    block = build_statistics_block(df, ["code", "note"], ["first", "last", "count"])
    expected = [
        (customer, first, last, 2, f"{12 - first}", f"{12 - last}", 2)
        for customer, (first, last) in non_null_positions.items()
    ]
    assert_same_rows(build_customer_features(df, block).collect(), expected)


def test_only_skewed_keys_are_shuffled_by_date(spark, as_if_large):
    df = spark.range(0, 120, 1, 3).selectExpr(
        "if(id % 2 = 0, 'pooled', string(id % 11)) AS customer_id",
        "date_add(date'2024-01-01', pmod(hash(id), 5)) AS s_2",
    )
    calendars_df = calendars.build_calendars(df)
    daily_counts = [
        (row.customer_id, *day)
        for row in sorted(calendars_df.collect())
        for day in row.days
    ]
    assert daily_counts == sorted(
        (*key, count) for key, count in Counter(df.collect()).items()
    )
    assert not re.search(
        r"hashpartitioning\(customer_id#\d+, day#", get_physical_plan(calendars_df)
    )


def test_numeric_distinct_counts_avoid_explode_for_short_histories(spark, as_if_large):
    input_df = spark.range(0, 66, 1, 3).selectExpr(
        "if(id < 6, 'short', 'pooled') AS customer_id",
        "array(0D, -0D, NULL, 1.5D, double('nan'), double('nan'))[int(id % 6)] AS p_2",
        "if(id < 6, NULL, double(id)) AS b_11",
    )

    def count_distinct(df):
        return build_customer_features(
            df, build_statistics_block(df, ["p_2", "b_11"], ["nunique"])
        )

    assert_same_rows(
        count_distinct(input_df).collect(), [("short", 3, 0), ("pooled", 3, 60)]
    )
    assert "Generate" not in get_physical_plan(
        count_distinct(input_df.filter("customer_id = 'short'"))
    )


@pytest.mark.parametrize("peeked", [0, 3, 1_000])
def test_string_statistics_match_with_and_without_dictionary_encoding(
    spark, monkeypatch, peeked
):
    monkeypatch.setattr(holistic, "_PEEKED_ROWS", peeked)
    # Synthetic edge-case strings.
    rng = random.Random(3)
    texts = [None, "", "a", "A", "a ", "it's\\", "é", "long" * 40]
    histories = {f"c{n}": rng.choices(texts, k=rng.randint(1, 6)) for n in range(80)}
    histories |= {"many": [str(n % 90) for n in range(200)], "none": [None]}
    day = datetime.date(2020, 1, 1)
    rows = [
        (customer, day, *entry)
        for customer, values in histories.items()
        for entry in enumerate(values)
    ]
    df = create_small_df(
        spark, rows, "customer_id string, s_2 date, statement_id long, note string"
    )
    block = build_statistics_block(df, ["note"], ["first", "last", "count", "nunique"])
    non_null_values = {
        customer: [text for text in values if text is not None]
        for customer, values in histories.items()
    }
    expected = [
        (
            customer,
            *((values[0], values[-1]) if values else (None, None)),
            len(values),
            len(set(values)),
        )
        for customer, values in non_null_values.items()
    ]
    assert_same_rows(build_customer_features(df, block).collect(), expected)


def test_distinct_counts_of_frequent_strings_shuffle_one_row_per_customer(spark):
    df = spark.range(0, 300, 1, 3).selectExpr(
        "string(id div 10) AS customer_id", "string(id % 3) AS a", "string(id % 4) AS b"
    )
    with overridden(spark, {"spark.sql.adaptive.enabled": False}):
        counts_df = holistic.count_distinct_values(df, ["a", "b"])
        assert {row[1:] for row in counts_df.collect()} == {(3, 4)}
    node = counts_df._jdf.queryExecution().executedPlan()
    shuffle_record_counts = []
    while node.children().nonEmpty():
        if node.nodeName() == "Exchange":
            shuffle_record_counts.append(
                node.metrics().apply("shuffleRecordsWritten").value()
            )
        node = node.children().head()
    assert shuffle_record_counts == [30, 30]
