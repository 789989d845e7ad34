"""Deterministic hashing of customer IDs for reproducible ordering and bucketing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from riskpanel.layout import CUSTOMER


def seeded_digest(seed: int) -> str:
    """Return SQL for a pseudorandom customer sort key that any tool with MD5 can reproduce."""
    return f"md5(concat('{seed:d}:', {CUSTOMER}))"


def stable_bucket(num_buckets: int, salt: str) -> Column:
    """Hash the salted customer ID to a deterministic bucket from 0 to ``num_buckets - 1``."""
    return F.pmod(F.xxhash64(F.lit(salt), CUSTOMER), F.lit(num_buckets))
