import random

import pytest

import corpus_pipeline
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    with_conflicting_columns,
)


@pytest.fixture
def corpus(spark, tmp_path):
    """Return a writer for a synthetic corpus where only IDs below 100 should pass the filters."""
    rng = random.Random(14)
    benchmark_item = prose(rng, 30)
    clean = [EDGE_CASE_TEXTS[-1], *(prose(rng, 80) for _ in range(99))]
    toxic = [f"{prose(rng, n)} grobnak {prose(rng, 40 - n)}" for n in range(40)]
    other_rejects = [
        None,
        "",
        "1 2 3",
        clean[5],
        f"{clean[6]} thing",
        f"{prose(rng, 50)} {benchmark_item}",
    ]
    texts = [*clean, *toxic, *other_rejects, clean[1]]
    ids = [*range(len(texts) - 1), 1]
    labels = [(doc_id, int(doc_id >= 100)) for doc_id in range(1, 130)]

    def write_corpus(limit):
        docs = documents(spark, texts, ids, [None, *["north"] * len(texts)]).limit(
            limit
        )
        with_conflicting_columns(docs).write.parquet(f"{tmp_path}/documents.parquet")
        labels_df = spark.createDataFrame(labels, ["doc_id", "toxic"])
        labels_df.write.parquet(f"{tmp_path}/labels.parquet")
        benchmark_df = spark.createDataFrame([(0, benchmark_item)], ["item_id", "text"])
        benchmark_df.write.parquet(f"{tmp_path}/benchmark.parquet")
        return str(tmp_path)

    return write_corpus


def test_pipeline_applies_all_stages(spark, corpus):
    rows = corpus_pipeline.run(spark, corpus(limit=1_000)).collect()
    assert sorted(row.doc_id for row in rows) == list(range(100))
    assert all(row.lossless and row.n_tokens == len(row.ids) > 0 for row in rows)


def test_empty_corpus_preserves_schema(spark, corpus):
    data_dir = corpus(limit=0)
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    results = [stage(spark, docs, data_dir) for _, stage in corpus_pipeline.STAGES]
    assert all(result.collect() == [] for result in results)
    assert all(result.dtypes == docs.dtypes for result in results[:-1])
