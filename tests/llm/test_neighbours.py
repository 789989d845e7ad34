import math

import numpy as np
import pyarrow.parquet as pq
import pytest

from riskpanel.llm import cells, learned_partitions, neighbours, queries
from tests.llm.corpora import with_conflicting_columns


def table(spark, rows):
    vectors_df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    return with_conflicting_columns(vectors_df.coalesce(2))


def make_clustered_vectors(rng, count):
    return rng.normal(0, 3, (16, 12))[rng.integers(16, size=count)] + rng.normal(
        size=(count, 12)
    )


def recall(results, vectors, k):
    hits = 0
    query_ids = {row.query_id for row in results}
    for query_id in query_ids:
        scores = (vectors * vectors[query_id]).sum(axis=1)
        rows = sorted(row for row in results if row.query_id == query_id)
        assert [row.rank for row in rows] == list(range(1, k + 1))
        assert [row.score for row in rows] == pytest.approx(
            [scores[row.vec_id] for row in rows]
        )
        assert rows == sorted(rows, key=lambda row: (-row.score, row.vec_id))
        exact_top_k = [
            vec_id
            for vec_id in np.argsort(-scores, kind="stable")
            if vec_id != query_id
        ][:k]
        hits += len({row.vec_id for row in rows} & set(exact_top_k))
    return hits / (k * len(query_ids))


def test_partitions_are_balanced_and_colocate_neighbours():
    rng = np.random.default_rng(12)
    points = learned_partitions.l2_normalise(make_clustered_vectors(rng, 1_600))
    knn_graph = learned_partitions.build_knn_graph(points)
    partition_ids = learned_partitions.partition_graph(knn_graph, 3, rng)
    assert np.abs(np.bincount(partition_ids, minlength=8) - 200).max() <= 21
    assert (partition_ids[knn_graph] == partition_ids[:, None]).mean() > 0.85


def test_recall_with_varying_norms_and_duplicate_vectors(spark):
    rng = np.random.default_rng(13)
    vectors = make_clustered_vectors(rng, 1_500) * rng.uniform(0.5, 2, (1_500, 1))
    vectors[::3] = 3 * vectors[0]
    vectors_df = table(spark, list(enumerate(vectors.tolist())))
    config = neighbours.IndexConfig(
        parts=16, sample_rows=800, tile_queries=20, tile_rows=100
    )
    index = neighbours.build_index(vectors_df, config)
    results = neighbours.search(index, vectors_df.filter("vec_id % 10 = 0")).collect()
    assert index.sizes.sum() == 1_500 and index.probes <= 8
    assert len(results) == 150 * 20 and recall(results, vectors, 20) >= 0.9
    assert [row.vec_id for row in sorted(results)[:20]] == list(range(3, 63, 3))


def test_duplicate_vectors_return_lowest_ids_excluding_self(spark):
    vectors_df = table(spark, [(vec_id, [1.0, 2.0]) for vec_id in reversed(range(60))])
    results = sorted(
        neighbours.search(neighbours.build_index(vectors_df), vectors_df).collect()
    )
    expected = [
        [vec_id for vec_id in range(21) if vec_id != query_id][:20]
        for query_id in range(60)
    ]
    assert [row.vec_id for row in results] == sum(expected, [])


def test_skips_invalid_rows_and_searches_each_dimensionality_separately(spark):
    valid_rows = [
        (1, [1.0, 0.0]),
        (2, [2.0, 1.0]),
        (2, [2.0, 1.0]),
        (3, [2.0, -1.0]),
        (4, [-1.0, 0.0]),
    ]
    edge_cases = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [1.0, -math.inf],
        [1.0, 2.0, 3.0],
    ]
    vectors_df = table(
        spark,
        [
            *valid_rows,
            (None, [5.0, 5.0]),
            *enumerate(edge_cases, 10),
            (20, [1.0, 1.0, 1.0]),
        ],
    )
    results = sorted(neighbours.nearest_neighbours(vectors_df, vectors_df).collect())
    assert len(results) == 4 * 3 + 2
    assert results[:3] == [(1, 1, 2, 2.0), (1, 2, 3, 2.0), (1, 3, 4, -1.0)]
    assert results[-2:] == [(16, 1, 20, 6.0), (20, 1, 16, 6.0)]
    with pytest.raises(ValueError, match="2 different lengths"):
        neighbours.build_index(vectors_df)


def test_candidate_pairs_grow_subquadratically_on_clustered_data(spark):
    rng = np.random.default_rng(14)
    config = neighbours.IndexConfig(1, rows_per_part=60)
    pair_counts = []
    for count in (1_000, 4_000):
        centres = learned_partitions.l2_normalise(rng.normal(size=(count // 40, 16)))
        vectors = centres.repeat(40, axis=0) + rng.normal(0, 0.03, (count, 16))
        vectors_df = table(spark, list(enumerate(vectors.tolist())))
        index = neighbours.build_index(vectors_df, config)
        pair_counts.append(neighbours.count_candidate_pairs(index, vectors_df))
    results = neighbours.search(index, vectors_df.filter("vec_id % 20 = 0")).collect()
    assert pair_counts[1] <= 8 * pair_counts[0] and recall(results, vectors, 20) >= 0.9


def test_uses_cells_when_sample_size_limits_partition_count(spark, monkeypatch):
    monkeypatch.setattr(cells, "ROWS_PER_COPY", 300)
    rng = np.random.default_rng(15)
    centres = rng.normal(size=(8, 16)).repeat(16, axis=0) + rng.normal(
        0, 0.4, (128, 16)
    )
    vectors = learned_partitions.l2_normalise(centres).repeat(60, axis=0)
    vectors = learned_partitions.l2_normalise(
        vectors + rng.normal(0, 0.02, vectors.shape)
    )
    vectors_df = table(spark, list(enumerate(vectors.tolist())))
    queries_df = vectors_df.filter("vec_id % 40 = 0")
    index = neighbours.build_index(
        vectors_df, neighbours.IndexConfig(rows_per_part=55, sample_rows=190)
    )
    assert index.router.parts == 8 and index.recall >= 0.96
    assert index.rows.count() == 7_680 and index.cell_sizes.count() >= 64
    assert (
        recall(
            neighbours.search(index, queries_df).collect(), vectors.astype(float), 20
        )
        >= 0.9
    )
    # Scanning even one full partition per query would score an eighth of all pairs.
    assert neighbours.count_candidate_pairs(index, queries_df) < 192 * 7_680 / 16


def test_small_and_skewed_cells_return_full_top_k_per_query(spark, monkeypatch):
    monkeypatch.setattr(cells, "ROWS_PER_COPY", 2)
    vectors = make_clustered_vectors(np.random.default_rng(16), 300)
    vectors[::3] = vectors[0]
    vectors_df = table(spark, list(enumerate(vectors.tolist())))
    config = neighbours.IndexConfig(
        rows_per_part=5, sample_rows=60, target_recall=0.05, tile_rows=30
    )
    index = neighbours.build_index(vectors_df, config)
    results = neighbours.search(index, vectors_df.filter("vec_id % 10 = 0")).collect()
    assert (
        index.cells
        and len(set(results)) == 30 * 20
        and recall(results, vectors, 20) >= 0.05
    )
    assert neighbours.search(index, vectors_df.filter("vec_id < 0")).isEmpty()


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_empty_or_single_row_table_has_no_neighbours(spark, rows):
    vectors_df = table(spark, rows)
    assert neighbours.search(neighbours.build_index(vectors_df), vectors_df).isEmpty()


def test_recall_on_sample_embeddings(spark, medium_data):
    embeddings = pq.read_table(f"{medium_data}/embeddings.parquet").sort_by("vec_id")
    vectors = np.array(embeddings["embedding"].to_pylist())
    assert (
        recall(queries.nearest_neighbours(spark, medium_data).collect(), vectors, 20)
        >= 0.9
    )
