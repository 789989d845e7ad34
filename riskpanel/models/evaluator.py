"""The ranking metric as an MLlib evaluator, for ``CrossValidator`` and other model selection."""

from __future__ import annotations

import math

from pyspark.ml.evaluation import Evaluator
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskpanel.layout import CUSTOMER, PREDICTION, TARGET
from riskpanel.operators.ranking import (
    DEFAULT_METRIC_CONFIG,
    MetricConfig,
    compute_ranking_metric,
)


class RankingEvaluator(Evaluator):
    """Evaluates rows of customer, target and score (a number or a probability vector)."""

    def __init__(
        self,
        score_column: str = "probability",
        rule: MetricConfig = DEFAULT_METRIC_CONFIG,
    ):
        super().__init__()
        self.score_column = score_column
        self.rule = rule

    def isLargerBetter(self) -> bool:
        """Return True: higher is better, and a perfect ranking scores 1."""
        return True

    def _evaluate(self, dataset: DataFrame) -> float:
        """Return the ranking metric, or NaN if either class is absent."""
        score = F.col(self.score_column)
        if isinstance(dataset.schema[self.score_column].dataType, VectorUDT):
            score = vector_to_array(score)[1]
        target = F.col(TARGET).cast("int")
        # Ranking scans its input several times, so persist it to avoid rerunning inference.
        scores_df = dataset.select(CUSTOMER, target, score.alias(PREDICTION)).persist()
        try:
            metric = compute_ranking_metric(scores_df, rule=self.rule).first()["metric"]
        finally:
            scores_df.unpersist()
        return math.nan if metric is None else metric
