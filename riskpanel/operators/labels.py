"""Parsing of raw label file lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskpanel.functions import validity
from riskpanel.layout import CUSTOMER, TARGET


def parse_label_lines(lines: DataFrame) -> DataFrame:
    """Add a ``status`` (blank, header, good or bad) and, for good lines, customer and target.

    Each ``line_text`` is validated independently. A CSV reader would merge the lines following an
    unclosed quote into one field, and would accept malformed IDs.
    """
    text = F.coalesce("line_text", F.lit(""))
    is_valid = text.rlike(validity.LABEL_LINE_PATTERN)
    status = (
        F.when(is_valid, "good")
        .when(text.rlike(validity.BLANK_LINE_PATTERN), "blank")
        .when(text.rlike(validity.HEADER_LINE_PATTERN), "header")
        .otherwise("bad")
    )
    customer, target = (
        F.when(is_valid, F.regexp_extract(text, validity.LABEL_LINE_PATTERN, group))
        for group in (
            validity.LABEL_LINE_CUSTOMER_GROUP,
            validity.LABEL_LINE_TARGET_GROUP,
        )
    )
    return lines.withColumns(
        {"status": status, CUSTOMER: customer, TARGET: target.cast("int")}
    )
