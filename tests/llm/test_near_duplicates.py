import math
import random
from collections import Counter
from itertools import combinations, pairwise, permutations

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskpanel.llm import near_duplicates, queries
from riskpanel.llm.arrays import mix64
from riskpanel.llm.bag_minhash import compute_signatures
from riskpanel.llm.components import connected_components
from riskpanel.llm.rare_shingles import index_rare_shingles
from riskpanel.sources.scratch import materialize
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    with_conflicting_columns,
    words,
)


def bag(text):
    tokens = [word.decode().lower() for word in (text or "").encode().split()]
    return Counter(tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, 1)))


def reference_duplicate_classes(texts):
    bags, labels = list(map(bag, texts)), list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        overlap = (
            min(bags[a], bags[b], key=len) & max(bags[b], bags[a], key=len)
        ).total()
        if overlap and overlap / (bags[a].total() + bags[b].total() - overlap) >= 0.8:
            low, high = sorted((labels[a], labels[b]))
            labels = [low if label == high else label for label in labels]
    return labels


def make_corpus():
    """Build duplicates, edit chains, near-threshold variants, shared prefixes and repeated text."""
    rng = random.Random(10)
    base_words = words(rng, 120)
    chain_words = words(rng, 100)
    prefix, phrase = prose(rng, 60), prose(rng, 9)
    texts = [*EDGE_CASE_TEXTS, *[prose(rng, 30)] * 30, " ".join(base_words).upper()]
    for _ in range(40):
        variant = base_words.copy()
        for _ in range(rng.randint(1, 5)):
            variant[rng.randrange(0, 120, 15)] = rng.choice(["this", "that"])
        chain_words[rng.randrange(100)] = prose(rng, 1, "south")
        suffix = prose(rng, rng.randint(3, 40))
        texts += [" ".join(variant), " ".join(chain_words), f"{prefix} {suffix}"]
    texts += [f"{phrase} " * repeats for repeats in (2, 10, 11, 40)]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    ("first", "second"),
    [
        ([1, 1, 1, 0], [0, 1, 1, 1]),
        ([5, 1, 0], [2, 3, 1]),
        ([1000, 7], [700, 1]),
        ([1], [2]),
    ],
)
def test_signatures_estimate_weighted_jaccard_without_bias(first, second):
    weights = np.array([first, second] * 100)
    bag_ids, element_ids = np.nonzero(weights)
    element_hashes = mix64((element_ids + 10 * (bag_ids // 2)).astype(np.uint64))
    signatures = compute_signatures(
        bag_ids, element_hashes, weights[bag_ids, element_ids], len(weights), 128
    )
    exact_jaccard = np.minimum(first, second).sum() / np.maximum(first, second).sum()
    assert (signatures[::2] == signatures[1::2]).mean() == pytest.approx(
        exact_jaccard, abs=0.015
    )


def test_connected_components_of_chain_and_star_graphs(spark):
    edges = [*pairwise(range(100, 140)), *((7, leaf) for leaf in range(5))]
    components_df = connected_components(
        materialize(spark.createDataFrame(edges, "a long, b long"))
    )
    assert dict(components_df.collect()) == {
        n: 100 * (n >= 100) for edge in edges for n in edge
    }


@pytest.mark.parametrize(
    ("plan", "tests_per_shingle"),
    [("spark", None), ("as_if_large", 0), ("as_if_large", np.inf)],
)
def test_clusters_match_brute_force(
    spark, plan, tests_per_shingle, request, monkeypatch
):
    request.getfixturevalue(plan)
    if plan == "as_if_large":
        monkeypatch.setattr(near_duplicates, "_TILE_ROWS", 3)
        monkeypatch.setattr(near_duplicates, "_TESTS_PER_SHINGLE", tests_per_shingle)
    texts = make_corpus()
    clusters_df = near_duplicates.cluster_near_duplicates(
        with_conflicting_columns(documents(spark, texts))
    )
    expected = reference_duplicate_classes(texts)
    assert sorted(clusters_df.collect()) == [
        (n, root, root != n) for n, root in enumerate(expected)
    ]


def test_rare_shingle_index_finds_all_similar_pairs_across_clusters(spark):
    rng = random.Random(3)
    sets = [set(rng.sample(range(16), rng.randint(0, 14))) for _ in range(150)]
    anchors = [0 if doc_id % 3 else doc_id for doc_id in range(len(sets))]
    rows = [
        (n, anchors[n], len(shingles), sorted(shingles))
        for n, shingles in enumerate(sets)
    ]
    bags_df = spark.createDataFrame(
        rows, "doc_id long, anchor long, size long, bag array<long>"
    )
    index_df, probes_df = index_rare_shingles(materialize(bags_df), 0.8)
    candidates = (
        probes_df.alias("x")
        .join(index_df.alias("y"), "bucket")
        .groupBy("x.doc_id", "y.doc_id")
    )
    bounds = {
        (a, b): bound
        for a, b, bound in candidates.agg(F.max(F.least("x.most", "y.most"))).collect()
    }
    similar_pairs = [
        (a, b)
        for a, b in permutations(range(len(sets)), 2)
        if anchors[a] != anchors[b]
        and 5 * len(sets[a] & sets[b]) >= 4 * len(sets[a] | sets[b]) > 0
    ]
    assert len(similar_pairs) > 50
    assert all(bounds[a, b] >= len(sets[a] & sets[b]) for a, b in similar_pairs)


def test_templated_texts_avoid_all_pairs_comparison(spark, monkeypatch):
    # Any two texts from the template have a similarity of about 0.75, unless they share a field.
    rng = random.Random(4)
    template = prose(rng, 120)
    fields = [prose(rng, 10, "south") for _ in range(900)]
    field_pairs = [
        (i + a, i + b) for i in range(0, 900, 3) for a, b in ((0, 1), (1, 2), (2, 0))
    ]
    texts = [
        f"{fields[first]} {template} {fields[last]}" for first, last in field_pairs
    ]
    texts += [
        f"{fields[first]} {template} {fields[last - 3]}"
        for first, last in field_pairs[::20]
    ]
    original_join = near_duplicates._meet
    pair_counts = []

    def join_and_count(*args):
        pair_counts.append((pairs_df := original_join(*args)).count())
        return pairs_df

    monkeypatch.setattr(near_duplicates, "_meet", join_and_count)
    monkeypatch.setattr(near_duplicates, "_TILE_ROWS", 3)
    monkeypatch.setattr(near_duplicates, "_TESTS_PER_SHINGLE", 1)
    rows = (
        near_duplicates.cluster_near_duplicates(documents(spark, texts))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.class_id for row in rows] == reference_duplicate_classes(texts)
    assert any(row.is_duplicate for row in rows)
    assert len(texts) < sum(pair_counts) < math.comb(len(texts), 2) / 10


def test_similarity_threshold_is_inclusive(spark):
    tokens = [f"w{i}" for i in range(14)]
    docs = documents(
        spark, [" ".join(tokens), " ".join(tokens[:12]), " ".join(tokens[:10])]
    )
    rows = near_duplicates.cluster_near_duplicates(docs).collect()
    assert [row.class_id for row in sorted(rows)] == [0, 0, 2]


def test_deduplication_keeps_one_row_per_cluster(spark):
    texts = ["a b", "A  b", "c", "c", "a b", None, ""]
    ids = [4, 2, 7, 7, None, 8, 9]
    docs = with_conflicting_columns(documents(spark, texts, ids))
    deduplicated_df = near_duplicates.drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert Counter(row.doc_id for row in deduplicated_df.collect()) == Counter(
        [2, 7, None, 8]
    )


def test_empty_table(spark):
    assert near_duplicates.cluster_near_duplicates(documents(spark, [])).collect() == []


def test_sample_corpus_clusters_match_brute_force(spark, small_data):
    docs = (
        spark.read.parquet(f"{small_data}/documents.parquet")
        .orderBy("doc_id")
        .collect()
    )
    labels = reference_duplicate_classes([doc.text for doc in docs])
    rows = queries.near_duplicate_classes(spark, small_data).orderBy("doc_id").collect()
    assert [row.class_id for row in rows] == [docs[label].doc_id for label in labels]
    assert any(row.is_duplicate for row in rows)
