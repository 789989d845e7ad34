"""Credit-default features, models and scorecard metrics from card statements, on Spark."""

from riskpanel.layout import CARD_STATEMENTS, Family, Layout

__all__ = ["CARD_STATEMENTS", "Family", "Layout"]
