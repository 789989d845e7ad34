"""Loss and metric reports, written to a log that other jobs can read during training."""

from __future__ import annotations

import logging
import math
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskpanel.functions.rowwise import log_loss
from riskpanel.layout import CUSTOMER, PREDICTION, TARGET
from riskpanel.models.inputs import FOLD_COL
from riskpanel.models.margins import HELD_OUT
from riskpanel.operators.ranking import compute_ranking_metric
from riskpanel.sources.files import Folder
from riskpanel.sources.reports import create_small_df

log = logging.getLogger(__name__)

ROUNDS_PER_REPORT = 500

REPORT_SCHEMA = (
    f"{FOLD_COL} int, report_no int, attempt int, labelled_rows bigint, boost_round int, "
    "train_loss double, valid_loss double, train_metric double, valid_metric double"
)


class FitPaused(Exception):
    """Raised when training pauses after the requested report. Rerun training to resume."""


class TrainingAttempt(NamedTuple):
    """A training run's report directory and its attempt number for the same data and settings."""

    reports: Folder
    attempt: int


class TrainingLog:
    """Stores one small JSON file per fold and report, in a subdirectory per dataset and config.

    Files are written atomically and are immutable, so the log can be read at any time.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark, self._path = spark, path
        self._starts = Folder(spark, f"{path}/starts")

    def start(self, digest: str) -> TrainingAttempt:
        """Record a new training attempt for the data and settings identified by ``digest``."""
        previous_digests = [
            self._starts.read_json(name) for name in self._starts.names()
        ]
        reports_dir = Folder(self._spark, f"{self._path}/{digest}")
        reports_dir.create()
        self._starts.write_json(f"{len(previous_digests) + 1:08d}.json", digest)
        return TrainingAttempt(reports_dir, previous_digests.count(digest) + 1)

    def read(self) -> DataFrame:
        """Return a snapshot of the most recently started fit's reports, excluding later writes."""
        attempt_files = self._starts.names()
        if not attempt_files:
            return create_small_df(self._spark, [], REPORT_SCHEMA)
        digest = self._starts.read_json(attempt_files[-1])
        return self._spark.read.schema(REPORT_SCHEMA).json(f"{self._path}/{digest}")


@dataclass(frozen=True)
class Reporting:
    """The training log, reporting interval in rounds and optional report number to pause after."""

    log: TrainingLog
    every: int = ROUNDS_PER_REPORT
    pause_after: int | None = None

    def __post_init__(self) -> None:
        if self.every < 1:
            raise ValueError("reports must be at least one round apart")


@dataclass(frozen=True)
class FoldMonitor:
    """Reports training progress for one fold."""

    reporting: Reporting
    start: TrainingAttempt
    fold: int

    def is_due(self, boost_round: int, is_final: bool) -> bool:
        """Return whether a report is due at this round. The final round is always reported."""
        return boost_round > 0 and (is_final or boost_round % self.reporting.every == 0)

    def report(self, boost_round: int, scores_df: DataFrame) -> None:
        """Write the round's report unless it already exists; raise ``FitPaused`` if a pause is due."""
        report_no = math.ceil(boost_round / self.reporting.every)
        filename = f"fold_{self.fold}_round_{boost_round:08d}.json"
        if not self.start.reports.has(filename):
            entry = {
                FOLD_COL: self.fold,
                "report_no": report_no,
                "attempt": self.start.attempt,
            }
            entry |= {"boost_round": boost_round, **_compute_loss_and_metric(scores_df)}
            self.start.reports.write_json(filename, entry)
            log.info("%s", ", ".join(f"{key} {value}" for key, value in entry.items()))
        if (
            self.reporting.pause_after is not None
            and report_no >= self.reporting.pause_after
        ):
            raise FitPaused(f"paused after report {report_no}, at round {boost_round}")


def _compute_loss_and_metric(scores_df: DataFrame) -> dict[str, float | None]:
    """Compute the exact log loss and ranking metric for the training and validation splits."""
    # Ranking scans its input several times, so persist it to avoid rerunning tree inference.
    predictions_df = scores_df.select(HELD_OUT, CUSTOMER, TARGET, PREDICTION).persist()
    try:
        mean_loss = F.expr(f"avg({log_loss(TARGET, PREDICTION)})")
        losses = dict(predictions_df.groupBy(HELD_OUT).agg(mean_loss).collect())
        split_metrics = compute_ranking_metric(predictions_df, [HELD_OUT]).collect()
    finally:
        predictions_df.unpersist()
    metrics = {"labelled_rows": sum(row["row_count"] for row in split_metrics)}
    for row in sorted(split_metrics):
        split = "valid" if row[HELD_OUT] else "train"
        metrics |= {
            f"{split}_loss": losses[row[HELD_OUT]],
            f"{split}_metric": row["metric"],
        }
    return metrics
