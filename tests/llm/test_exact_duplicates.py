from collections import Counter
from hashlib import sha256

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from riskpanel.llm import exact_duplicates, queries, queries_sql
from riskpanel.llm.exact_duplicates import (
    drop_duplicates,
    misra_gries_summary,
    mark_duplicates,
)
from tests.helpers import assert_matches_sql, assert_same_rows, get_physical_plan
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, with_conflicting_columns


@given(
    st.lists(st.lists(st.sampled_from([b"a", b"a", b"b", b"c", b"d", b"e"]))),
    st.integers(1, 4),
)
def test_misra_gries_summary_has_bounded_size_and_undercount(batches, counters):
    summary = misra_gries_summary(
        (pa.array(batch, pa.binary()) for batch in batches), counters
    )
    estimates = Counter(dict(zip(*summary.to_pydict().values())))
    counts = Counter(item for batch in batches for item in batch)
    assert len(estimates) <= counters
    assert all(
        0 <= counts[key] - estimates[key] <= counts.total() / (counters + 1)
        for key in counts
    )


@pytest.mark.parametrize("counters", [1, 6, 1_000])
def test_deduplicates_edge_cases_for_any_number_of_counters(spark, counters):
    rows = [
        *enumerate(
            [*EDGE_CASE_TEXTS, *["hot"] * 20, EDGE_CASE_TEXTS[-1], "X", "é", "é"]
        )
    ]
    rows += [(None, "hot"), (None, "nameless"), (None, "nameless"), (4, "same id")]
    rows += [(70, "hot")] * 3 + [(-1, "twice")] * 2
    docs = with_conflicting_columns(documents(spark, *reversed([*zip(*rows)])))
    docs = docs.withColumns(dict.fromkeys(["digest", "winner", "row"], F.lit("mine")))

    expected_marked, expected_deduped = [], []
    for text in {text or "" for _, text in rows}:
        ids = [doc_id for doc_id, doc_text in rows if (doc_text or "") == text]
        ids.sort(key=lambda doc_id: -9 if doc_id is None else doc_id, reverse=True)
        digest = sha256(text.encode()).hexdigest()
        expected_marked += [
            (doc_id, ids[0], len(ids), not i, digest) for i, doc_id in enumerate(ids)
        ]
        expected_deduped.append(
            (ids[0], text, None, *["mine"] * (len(docs.columns) - 3))
        )
    assert_same_rows(
        mark_duplicates(docs, counters=counters).collect(), expected_marked
    )
    deduped_df = drop_duplicates(docs, counters=counters)
    assert deduped_df.columns == docs.columns
    assert_same_rows(deduped_df.collect(), expected_deduped)


def test_heavy_hitter_rows_bypass_shuffle(spark):
    text_expr = "if(id % 3 = 0, 'hot', string(id div 2)) AS text"
    docs = spark.range(0, 30_000, 1, 4).selectExpr("id AS doc_id", text_expr)
    digests = exact_duplicates._materialize_digests(docs, None)
    [heavy_hitter] = exact_duplicates.find_heavy_hitters(digests, counters=10).collect()
    assert (heavy_hitter.group_size, heavy_hitter.winner.doc_id) == (10_000, 29_997)
    plan = get_physical_plan(mark_duplicates(docs, counters=10))
    assert plan.count("Exchange hashpartitioning") == 1
    assert (
        plan.index("Exchange hashpartitioning")
        < plan.index("LeftAnti")
        < plan.index("Inner")
    )


def test_normalises_text_before_deduplication(spark):
    docs = documents(spark, ["Same", "sAME", "other"])
    assert sorted(row.text for row in drop_duplicates(docs, F.lower).collect()) == [
        "other",
        "sAME",
    ]


def test_empty_input_returns_no_rows(spark):
    docs = documents(spark, ["x"]).limit(0)
    assert mark_duplicates(docs).collect() == drop_duplicates(docs).collect() == []


def test_sample_corpus_matches_reference_sql(spark, medium_data):
    result = queries.mark_exact_duplicates(spark, medium_data)
    assert_matches_sql(result, queries_sql.EXACT_DUPLICATES, medium_data)
