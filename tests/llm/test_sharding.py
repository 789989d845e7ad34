from collections import Counter
from hashlib import sha256
from itertools import cycle

import numpy as np
import pytest

from riskpanel.llm import queries, sharding
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, with_conflicting_columns


def reference_slot_table(shards, slots):
    """Build a Maglev table: each shard in turn takes the first free slot in its preference list."""
    table, preferences = [None] * slots, {}
    for shard in shards:
        digest = sha256(b"%d" % shard).hexdigest()
        offset = int(digest[:32], 16)
        step = int(digest[32:], 16) % (slots - 1) + 1
        preferences[shard] = ((offset % slots + step * np.arange(slots)) % slots)[
            ::-1
        ].tolist()
    for _, shard in zip(range(slots), cycle(sorted(shards))):
        while table[preferences[shard][-1]] is not None:
            preferences[shard].pop()
        table[preferences[shard][-1]] = shard
    return table


def test_slot_counts_differ_by_at_most_one():
    slot_counts = Counter(sharding.build_slot_table(range(10), 1_009))
    assert (
        len(slot_counts) == 10
        and max(slot_counts.values()) - min(slot_counts.values()) == 1
    )


def test_removing_a_shard_reassigns_few_other_slots():
    before = sharding.build_slot_table(range(20))
    after = sharding.build_slot_table(set(range(20)) - {7})
    assert sum(old != new for old, new in zip(before, after) if old != 7) < 0.01 * len(
        before
    )


@pytest.mark.parametrize(
    ("shards", "slots"), [([], 7), ([1], 9), ([1], 1), (range(8), 7)]
)
def test_rejects_invalid_slot_table_arguments(shards, slots):
    with pytest.raises(ValueError):
        sharding.build_slot_table(shards, slots)


def test_written_rows_match_input_and_slot_table(spark, tmp_path):
    ids = [None, None, 5, 5, *range(10, 6 + len(EDGE_CASE_TEXTS))]
    docs = with_conflicting_columns(documents(spark, EDGE_CASE_TEXTS, ids))
    stored_df = sharding.write_shards(
        sharding.assign_shards(docs, [3, 8], slots=101), f"{tmp_path}/s"
    )
    table = reference_slot_table([3, 8], 101)
    rows = stored_df.selectExpr("*", "xxhash64(doc_id) AS hash").collect()
    assert Counter((row.doc_id, row.text) for row in rows) == Counter(
        zip(ids, EDGE_CASE_TEXTS)
    )
    assert all(
        (row.slot, row.shard) == (row.hash % 101, table[row.hash % 101]) for row in rows
    )


def test_shard_assignment_avoids_python_udfs_and_shuffles(spark, capsys):
    sharding.assign_shards(spark.range(10), range(4), key="id").explain()
    plan = capsys.readouterr().out
    assert "BroadcastHashJoin" in plan
    assert not any(
        keyword in plan for keyword in ("Python", "Arrow", "RDD", "hashpartitioning")
    )


def test_empty_table(spark, tmp_path):
    assigned_df = sharding.assign_shards(documents(spark, []), range(4))
    assert sharding.write_shards(assigned_df, f"{tmp_path}/s").collect() == []


def test_sample_corpus_shards_match_reference_table(spark, small_data):
    table = reference_slot_table(range(64), sharding.DEFAULT_SLOTS)
    docs = spark.read.parquet(f"{small_data}/documents.parquet")
    hashed = docs.selectExpr("doc_id", "text", "xxhash64(doc_id)").collect()
    actual = (
        queries.shard_documents(spark, small_data)
        .select("doc_id", "text", "shard")
        .collect()
    )
    assert sorted(actual) == sorted(
        (*row, table[key_hash % len(table)]) for *row, key_hash in hashed
    )
