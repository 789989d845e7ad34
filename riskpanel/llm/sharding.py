"""Assign rows to shards using Maglev consistent hashing (Eisenbud et al., 2016).

Each shard has its own preference order over the slots of a prime-sized lookup table. Shards claim
their next free slot in round-robin order, so their slot counts differ by at most one, and adding or
removing a shard moves few slots between the others. Each row's key is hashed to a slot. Assignment
uses only built-in functions and a broadcast join.
"""

from __future__ import annotations

import hashlib
import json
import math
from collections.abc import Iterable, Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskpanel.llm.documents import DOC_ID

SLOT = "slot"
SHARD = "shard"

DEFAULT_SLOTS = 65_537

# Limits the size of the broadcast lookup table, which is independent of the input data.
MAX_SLOTS = 2**21


def build_slot_table(shards: Iterable[int], slots: int = DEFAULT_SLOTS) -> list[int]:
    """Return the shard for each slot. Using 100 slots per shard keeps the imbalance within 1%."""
    shards = sorted(set(shards))
    if not 0 < len(shards) <= slots <= MAX_SLOTS:
        raise ValueError(
            f"need at least one shard, a slot for each, and {MAX_SLOTS} at most"
        )
    if slots < 2 or any(
        slots % factor == 0 for factor in range(2, math.isqrt(slots) + 1)
    ):
        raise ValueError(f"the number of slots must be prime, but is {slots}")
    preferences = {shard: _slot_permutation(shard, slots) for shard in shards}
    slot_to_shard: dict[int, int] = {}
    for i in range(slots):
        shard = shards[i % len(shards)]
        slot_to_shard[
            next(slot for slot in preferences[shard] if slot not in slot_to_shard)
        ] = shard
    return [slot_to_shard[slot] for slot in range(slots)]


def _slot_permutation(shard: int, slots: int) -> Iterator[int]:
    """Return a shard's slot preference order. ``slots`` is prime, so any step visits every slot."""
    digest = hashlib.sha256(str(shard).encode()).digest()
    offset = int.from_bytes(digest[:16]) % slots
    step = int.from_bytes(digest[16:]) % (slots - 1) + 1
    return ((offset + step * i) % slots for i in range(slots))


def build_lookup_df(
    spark: SparkSession, shards: Iterable[int], slots: int = DEFAULT_SLOTS
) -> DataFrame:
    """Build the lookup table as a DataFrame with ``slot`` and ``shard`` columns."""
    slot_to_shard = F.from_json(
        F.lit(json.dumps(build_slot_table(shards, slots))), "array<int>"
    )
    return spark.range(1, numPartitions=1).select(
        F.posexplode(slot_to_shard).alias(SLOT, SHARD)
    )


def assign_shards(
    df: DataFrame, shards: Iterable[int], key: str = DOC_ID, slots: int = DEFAULT_SLOTS
) -> DataFrame:
    """Add or replace the ``slot`` and ``shard`` columns without a shuffle.

    Assignment depends only on the key, so texts may be null, empty or of any length. Rows with
    equal keys, including null, are all kept and share a shard. Empty input produces empty output.
    """
    slotted_df = df.withColumn(
        SLOT, F.pmod(F.xxhash64(key), F.lit(slots)).cast("int")
    ).drop(SHARD)
    lookup_df = build_lookup_df(df.sparkSession, shards, slots)
    return slotted_df.join(
        F.broadcast(lookup_df), slotted_df[SLOT] == lookup_df[SLOT], "left"
    ).drop(lookup_df[SLOT])


def write_shards(assigned_df: DataFrame, path: str) -> DataFrame:
    """Write rows to a new Parquet directory partitioned by shard, and read them back.

    Rebalancing spreads a shard that is too large for one task over several tasks and files.
    """
    assigned_df.hint("rebalance", SHARD).write.partitionBy(SHARD).parquet(
        path, compression="zstd"
    )
    return assigned_df.sparkSession.read.schema(assigned_df.schema).parquet(path)
