"""Test exponential smoothing against its definition on histories too long for naive methods."""

import datetime
import random

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from riskpanel.functions.decay import SmoothedSeries, exponential_smooth
from riskpanel.operators import smoothing
from riskpanel.operators.skew import HEAVY_ROWS_SETTING
from riskpanel.session import overridden
from riskpanel.sources.reports import create_small_df
from riskpanel.sources.scratch import materialize


def reference_ewm(values, half_life):
    """Compute the EWM with weights anchored at the latest value: same means, but no underflow."""
    values = np.array(values, dtype=float)
    means = np.full(len(values), np.nan)
    valid_indices = np.flatnonzero(~np.isnan(values))
    for count, i in enumerate(valid_indices, 1):
        weights = 0.5 ** ((i - valid_indices[:count]) / half_life)
        means[i:] = np.average(values[valid_indices[:count]], weights=weights)
    return means


@pytest.fixture(scope="module")
def histories():
    rng = random.Random(3)

    def make_noise(length):
        return [
            rng.choice([None, rng.uniform(-5, 5), rng.uniform(-5, 5)])
            for _ in range(length)
        ]

    return {
        "long": make_noise(3000),
        "silent for ages": make_noise(40) + [None] * 6000 + make_noise(40),
        "ends in silence": make_noise(900) + [None] * 5000,
        "late starter": [None] * 1500 + make_noise(5),
        "never": [None] * 900,
        "short": [1.0, None, 4.0],
    }


@pytest.fixture(params=[500, 10**6], ids=["segmented", "whole"])
def panel(request, spark, histories):
    start = datetime.date(2023, 1, 1)
    rows = [
        (i, customer_id, start + datetime.timedelta(days=i // 700), value)
        for customer_id, values in histories.items()
        for i, value in enumerate(values)
    ]
    random.Random(4).shuffle(rows)
    conf_overrides = {
        HEAVY_ROWS_SETTING: request.param,
        "spark.sql.execution.arrow.maxRecordsPerBatch": 333,
    }
    with overridden(spark, conf_overrides):
        schema = "statement_id long, customer_id string, s_2 date, x double"
        yield materialize(create_small_df(spark, rows, schema))


def test_cascaded_smoothing_matches_reference(panel, histories):
    result = smoothing.compute_smoothed_series(
        panel, ["x"], [2, 300, 0.5], cascade=True
    ).toPandas()
    for customer_id, values in histories.items():
        customer_pdf = result[result.customer_id == customer_id].sort_values(
            "statement_no"
        )
        assert (
            list(customer_pdf.statement_no)
            == list(customer_pdf.statement_id + 1)
            == [*range(1, len(values) + 1)]
        )
        for column, half_life in (
            ("xewm2", 2),
            ("xewm2ewm300", 300),
            ("xewm2ewm300ewm0_5", 0.5),
        ):
            values = reference_ewm(values, half_life)
            np.testing.assert_allclose(customer_pdf[column], values, rtol=0, atol=1e-11)


def test_merged_daily_summaries_match_final_ewm(panel, histories):
    series = [SmoothedSeries("x", 2), SmoothedSeries("x", 300)]
    daily_df = smoothing.summarise_groups(panel, ["customer_id", "s_2"], series)
    merged_pdf = smoothing.merge_summaries(
        daily_df, ["customer_id"], ["s_2"], series
    ).toPandas()
    assert len(merged_pdf) == len(histories)
    for row in merged_pdf.itertuples():
        values = histories[row.customer_id]
        expected = [
            len(values),
            reference_ewm(values, 2)[-1],
            reference_ewm(values, 300)[-1],
        ]
        actual = [row.steps, row.xewm2, row.xewm300]
        np.testing.assert_allclose(actual, expected, rtol=0, atol=1e-11)


@settings(deadline=None, database=None)
@given(
    runs=st.lists(
        st.lists(st.none() | st.floats(-1e3, 1e3), min_size=1, max_size=30), min_size=1
    ),
    half_life=st.floats(0.6, 50),
)
def test_smoothing_state_resets_for_each_run(runs, half_life):
    values = np.array([value for run in runs for value in run], dtype=float)
    is_run_start = np.array([i == 0 for run in runs for i in range(len(run))])
    states = exponential_smooth(
        values,
        is_run_start,
        np.full((len(runs), 2), np.nan),
        SmoothedSeries("x", half_life).ratio,
    )
    expected = pd.concat(
        pd.Series(run, dtype=float).ewm(halflife=half_life).mean() for run in runs
    )
    np.testing.assert_allclose(states[:, 0], expected, atol=1e-9)


def test_half_lives_must_be_positive():
    with pytest.raises(ValueError, match="positive half-lives"):
        smoothing.plan_smoothing_stages(["x"], [2, 0])
