"""Tests for estimators, cross-validation and saved models, evaluated on held-out data."""

import math
from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.tuning import CrossValidator
from riskpanel.models.evaluator import RankingEvaluator
from riskpanel.models.inputs import MISSING_SENTINEL, FeatureEncoder, build_training_set
from riskpanel.sources.reports import create_small_df
from tests.helpers import keyed


@pytest.fixture(scope="module")
def table(spark):
    """Return a model table whose label correlates with ``risk``.

    Includes a noise feature, missing values, a string column and unlabelled rows.
    """
    rng = np.random.default_rng(2)
    rows = [
        (
            f"c{i}",
            None if i % 50 == 0 else int(rng.random() < risk**2),
            None if i % 17 == 0 else risk,
            rng.random(),
            [None, "", "x"][i % 3],
        )
        for i, risk in enumerate(rng.random(600))
    ]
    schema = "customer_id string, target int, risk double, noise double, kind string"
    return create_small_df(spark, rows, schema)


@pytest.fixture(scope="module")
def data(table):
    return build_training_set(table, folds=3, seed=1)


def compute_log_loss(predictions_df):
    rows = predictions_df.collect()
    return -np.mean(
        [math.log(r.prediction if r.target else 1 - r.prediction) for r in rows]
    )


def predict_tree(tree, rows):
    def predict_row(node, row):
        while node.feature >= 0:
            node = tree[
                node.left if row[node.feature] <= node.threshold else node.right
            ]
        return node.value

    return np.array([predict_row(tree[0], row) for row in rows])


def test_encoder_indexes_strings_exactly_and_maps_unseen_values_to_zero(
    spark, as_if_large
):
    schema = "customer_id string, kind string, size long"
    train_values = ["a", "A", "a ", "", None, *["common"] * 60]
    train_df = create_small_df(
        spark, [(str(i), text, i) for i, text in enumerate(train_values)], schema
    )
    encoder = FeatureEncoder.fit(train_df)
    test_values = [*train_values, "new", "newer"]
    test_df = create_small_df(
        spark, [(str(i), text, None) for i, text in enumerate(test_values)], schema
    )
    vectors = keyed(encoder.vectors(test_df), "customer_id")
    codes = {(text, vectors[str(i)].inputs[1]) for i, text in enumerate(test_values)}
    assert encoder.features == ["size", "kind"]
    assert {row.inputs[0] for row in vectors.values()} == {MISSING_SENTINEL}
    expected = {
        "": 1,
        "A": 2,
        "a": 3,
        "a ": 4,
        "common": 5,
        "new": 0,
        "newer": 0,
        None: MISSING_SENTINEL,
    }
    assert codes == expected.items()
    with pytest.raises(ValueError, match="absent columns: size"):
        encoder.vectors(test_df.drop("size"))


def test_ranking_evaluator_supports_mllib_model_selection(data):
    estimator = GBTClassifier(
        featuresCol="inputs", labelCol="target", maxIter=1, seed=1
    )
    param_grid = [{estimator.maxDepth: 0}, {estimator.maxDepth: 2}]
    cv_model = CrossValidator(
        estimator=estimator,
        estimatorParamMaps=param_grid,
        evaluator=RankingEvaluator(),
        numFolds=3,
        foldCol="fold",
    ).fit(data.rows)
    assert cv_model.bestModel.getMaxDepth() == 2
    assert cv_model.avgMetrics[1] > 0.3


def test_rejects_fewer_labelled_rows_than_folds(table):
    with pytest.raises(ValueError, match="cannot make 5 folds of 2"):
        build_training_set(
            table.filter("customer_id IN ('c0', 'c1', 'c2')"), folds=5, seed=1
        )
