"""Row-wise SQL expressions."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from riskpanel.functions.compose import balanced_sum
from riskpanel.layout import Layout

DECISION_THRESHOLD = 0.5


def family_sums(layout: Layout) -> dict[str, str]:
    """Return SQL summing each family's measures, keyed by feature name. Nulls count as 0."""
    return {
        family.total: balanced_sum(
            [f"coalesce({c}, 0D)" for c in family.among(layout.measures)]
        )
        for family in layout.families
    }


def count_nulls(columns: Iterable[str]) -> str:
    """Return SQL counting the nulls across the given columns."""
    return balanced_sum([f"int({column} IS NULL)" for column in columns], zero="0")


def pairwise_differences(
    measures: Iterable[str], payments: Sequence[str]
) -> dict[str, str]:
    """Return SQL subtracting each payment from each measure, keyed by feature name."""
    return {f"{m}_{p}_ab": f"({m} - {p})" for m in measures for p in payments}


def hard_label(probability: str) -> str:
    """Return SQL that is 1 if the probability is strictly above the decision threshold, else 0."""
    return f"int({probability} > {DECISION_THRESHOLD}D)"


def log_loss(target: str, probability: str) -> str:
    """Return SQL for the per-row log loss (natural log), clipped to avoid ``ln(0)``."""
    return f"-ln(greatest(if({target} = 1, {probability}, 1 - {probability}), 1e-15))"
