"""Near-duplicate clustering by the weighted Jaccard similarity of word shingles.

Each document is represented as a bag of lower-cased word shingles, weighted by frequency.

1. Documents with identical bags are deduplicated to a single representative.
2. BagMinHash signatures are split into bands. Documents that match in a band share an LSH bucket.
3. A shingle unique to one candidate cannot contribute to any overlap. This bounds each document's
   similarity to all others, and prunes documents that only share a passage.
4. Each bucket's members are compared with its leader, the member with the most LSH collisions.
5. Unmatched members (``stray``: outside their leader's cluster) are paired with progressively larger
   slices of the bucket until they join that cluster or exhaust the bucket. Exact bounds prune most
   of these pairs before verification. Very large groups of near duplicates therefore resolve early,
   without losing any edge between two clusters.
6. Documents just below the threshold, such as those generated from one template, never join and
   would be paired with the whole bucket. When it needs fewer pair checks, an unmatched document is
   instead paired only with documents that share one of its rarest shingles. This is also exact, and
   the document needs no further rounds.
7. The clusters are the connected components of the verified pairs.

Verification computes the exact overlap of two bags. Only narrow rows and the candidates' hashed
shingles are stored or compared.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from riskpanel.functions.compose import balanced_sum
from riskpanel.llm.arrays import offsets_to_row_indices, positions_in_runs, mix64
from riskpanel.llm.bag_minhash import compute_signatures
from riskpanel.llm.components import connected_components
from riskpanel.llm.documents import (
    DOC_ID,
    TEXT,
    replicate_to_tiles,
    hash_uniform,
    deduplicate_by_id,
)
from riskpanel.llm.rare_shingles import index_rare_shingles, jaccard
from riskpanel.llm.tasks import map_slices
from riskpanel.llm.texts import EncodedWords, to_list_array, split_words
from riskpanel.operators.skew import lookup_join, disable_broadcast, salted_join
from riskpanel.sources.scratch import materialize, create_scratch_folder, scratch_scope

_TILE_ROWS = 1_000
_WIDENING = 32
_PARITY_WORDS = 16
_SKETCH_SLICE_BYTES = 2**20

# Build the rare-shingle index only if the pending pair checks per shingle exceed this value.
_TESTS_PER_SHINGLE = 20


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity and LSH banding parameters for near-duplicate detection.

    With the default bands, the false negative rate is 1 in 17,000 at similarity 0.8, and 1 in four
    million at 0.85.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 32
    band_slots: int = 6


def cluster_near_duplicates(
    docs: DataFrame, rule: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``class_id`` (the cluster's minimum id) and ``is_duplicate`` per document.

    A cluster is a connected component of pairs at or above the threshold. Texts are never
    truncated. A text shorter than a shingle counts as one shingle, and all null or blank texts form
    one cluster. Rows are deduplicated by id, keeping the text that sorts last. Rows with a null id
    are not compared and get a null ``class_id``. Other columns are ignored, and empty input
    produces empty output.
    """
    return _assign_clusters(deduplicate_by_id(docs.select(DOC_ID, TEXT)), rule)


def drop_near_duplicates(
    docs: DataFrame, rule: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the minimum id in each cluster, preserving all columns."""
    docs = deduplicate_by_id(docs)
    duplicate_ids = _assign_clusters(docs, rule).filter("is_duplicate").select(DOC_ID)
    return lookup_join(docs, duplicate_ids, [DOC_ID], "left_anti").select(docs["*"])


def _assign_clusters(docs: DataFrame, rule: SimilarityConfig) -> DataFrame:
    spark = docs.sparkSession
    texts = docs.select(F.col(DOC_ID).cast("long"), TEXT)
    output_path = f"{create_scratch_folder(spark)}/classes"
    with scratch_scope():
        schema = "doc_id long, fingerprint binary, buckets array<long>"
        sketch_fn = partial(_compute_sketches, rule=rule)
        sketches = materialize(
            map_slices(texts, sketch_fn, schema, _SKETCH_SLICE_BYTES)
        )
        representatives = materialize(
            sketches.dropna(subset=DOC_ID)
            .groupBy("fingerprint")
            .agg(
                F.min(DOC_ID).alias(DOC_ID),
                F.count("*").alias("copies"),
                F.first("buckets").alias("buckets"),
            )
        )
        roots = _find_components(texts, representatives, rule).toDF(DOC_ID, "root")
        duplicated = representatives.join(roots, DOC_ID, "left").filter(
            "copies > 1 OR root IS NOT NULL"
        )
        clusters = materialize(
            duplicated.selectExpr("fingerprint", "coalesce(root, doc_id) AS root")
        )
        lookup_join(
            sketches.drop("buckets"), clusters, ["fingerprint"], "left"
        ).selectExpr(
            DOC_ID,
            "if(root < doc_id, root, doc_id) AS class_id",
            "coalesce(root < doc_id, false) AS is_duplicate",
        ).write.parquet(
            output_path
        )
    return spark.read.parquet(output_path)


def _find_components(
    texts: DataFrame, representatives: DataFrame, rule: SimilarityConfig
) -> DataFrame:
    """Find the connected components of similar documents that share an LSH bucket."""
    entries = representatives.select(DOC_ID, F.explode("buckets").alias("bucket"))
    collision_buckets = materialize(
        entries.groupBy("bucket").count().filter("count > 1")
    )
    entries = materialize(lookup_join(entries, collision_buckets, ["bucket"], "inner"))
    candidates = lookup_join(
        texts, entries.select(DOC_ID).distinct(), [DOC_ID], "left_semi"
    )
    schema = "doc_id long, size long, bag array<long>, parity array<long>"
    bags = materialize(
        map_slices(candidates, partial(_build_shingle_bags, rule=rule), schema)
    )

    non_leaders = materialize(_pair_with_bucket_leaders(entries, bags, rule))
    leader_pairs = non_leaders.selectExpr("leader AS a", "doc_id AS b")
    leader_results = materialize(_verify_pairs(leader_pairs, bags, rule))
    edges = leader_results.filter("similar").select("a", "b")
    anchors = edges.groupBy(F.col("b").alias(DOC_ID)).agg(F.min("a").alias("anchor"))
    member_state = materialize(
        leader_results.withColumnsRenamed({"a": "leader", "b": DOC_ID})
        .join(non_leaders, ["leader", DOC_ID])
        .join(anchors, DOC_ID, "left")
        .join(disable_broadcast(bags.select(DOC_ID, "parity")), DOC_ID)
        .withColumns(
            {"anchor": F.coalesce("anchor", DOC_ID), "stray": ~F.col("similar")}
        )
    )
    slice_start, slice_end = 0, _TILE_ROWS
    while True:
        pairs, member_state = _next_candidate_pairs(
            member_state, bags, range(slice_start, slice_end), rule
        )
        pair_results = _verify_pairs(pairs, bags, rule)
        edges = materialize(
            edges.union(pair_results.filter("similar").select("a", "b"))
        )
        roots = connected_components(edges)
        remaining = member_state.filter(F.col("members") > slice_end)
        if remaining.isEmpty():
            return roots
        roots = materialize(roots)
        edges = roots.toDF("a", "b")
        member_state = materialize(_update_anchors(remaining, roots))
        slice_start = slice_end
        slice_end = slice_end * _WIDENING


def _update_anchors(member_state: DataFrame, roots: DataFrame) -> DataFrame:
    """Update ``anchor`` (a document known to be in the same cluster) and the ``stray`` flag."""
    for id_col, root_col in ((DOC_ID, "anchor"), ("leader", "leading")):
        joined = lookup_join(
            member_state.drop(root_col), roots.toDF(id_col, root_col), [id_col], "left"
        )
        member_state = joined.withColumn(root_col, F.coalesce(root_col, id_col))
    return member_state.withColumn("stray", F.expr("stray AND anchor <> leading"))


def _pair_with_bucket_leaders(
    entries: DataFrame, bags: DataFrame, rule: SimilarityConfig
) -> DataFrame:
    """Pair each non-leader that could reach the similarity threshold with its bucket's leader."""
    by_shingle = bags.select(DOC_ID, F.explode("bag").alias("shingle")).groupBy(
        "shingle"
    )
    doc_id_ranges = by_shingle.agg(
        F.min(DOC_ID).alias(DOC_ID), F.max(DOC_ID).alias("last")
    )
    unshared_counts = doc_id_ranges.filter("doc_id = last").groupBy(DOC_ID).count()
    sizes = bags.join(disable_broadcast(unshared_counts), DOC_ID, "left").selectExpr(
        DOC_ID, "size", "size - coalesce(count, 0) AS shared"
    )
    collision_counts = entries.groupBy(DOC_ID).agg(F.sum("count").alias("mates"))
    eligible = sizes.filter(F.try_divide("shared", "size") >= rule.threshold).join(
        collision_counts, DOC_ID
    )
    members = materialize(entries.drop("count").join(eligible, DOC_ID))
    bucket_stats = members.groupBy("bucket").agg(
        F.min(F.struct(-F.col("mates"), DOC_ID))[DOC_ID].alias("leader"),
        F.min("size").alias("least_size"),
        F.count("*").alias("members"),
    )
    max_similarity = jaccard(F.col("shared"), F.col("size"), F.col("least_size"))
    with_leaders = lookup_join(members, materialize(bucket_stats), ["bucket"], "inner")
    return with_leaders.filter(
        (F.col(DOC_ID) != F.col("leader")) & (max_similarity >= rule.threshold)
    )


def _next_candidate_pairs(
    member_state: DataFrame,
    bags: DataFrame,
    bucket_slice: range,
    rule: SimilarityConfig,
) -> tuple[DataFrame, DataFrame]:
    """Return the candidate pairs for a slice of each bucket, and the updated ``member_state``.

    Documents handled through the rare-shingle index are no longer flagged as ``stray``. The first
    slice is always paired directly, since it is small and resolves most near duplicates.
    """
    pending_checks = member_state.filter("stray").groupBy(DOC_ID)
    pending_checks = pending_checks.agg(
        F.sum(F.least("members", F.lit(bucket_slice.stop)) - bucket_slice.start).alias(
            "due"
        )
    )
    docs_to_index = (
        _select_docs_to_index(member_state, bags, pending_checks)
        if bucket_slice.start
        else None
    )
    if docs_to_index is None:
        return _generate_bucket_pairs(member_state, bucket_slice, rule), member_state

    postings, probes = index_rare_shingles(docs_to_index, rule.threshold)
    probe_costs = probes.groupBy(DOC_ID).agg(F.sum("count").alias("cost"))
    cheaper_by_index = pending_checks.join(
        disable_broadcast(probe_costs), DOC_ID, "left"
    ).filter("coalesce(cost, 0) <= due")
    resolved = materialize(cheaper_by_index.select(DOC_ID, F.lit(True).alias("done")))
    doc_metadata = disable_broadcast(docs_to_index.drop("bag"))
    probes = materialize(
        lookup_join(probes, resolved, [DOC_ID], "left_semi").join(doc_metadata, DOC_ID)
    )
    side_counts = probes.groupBy("bucket").agg(
        F.count("*").alias("across"), F.max("count").alias("down")
    )
    joined = _meet(
        probes, materialize(postings.join(doc_metadata, DOC_ID)), side_counts
    )
    next_state = lookup_join(member_state, resolved, [DOC_ID], "left")
    next_state = materialize(
        next_state.withColumn("stray", F.expr("stray AND done IS NULL")).drop("done")
    )
    shingle_pairs = _prune_candidate_pairs(joined, "least(x.most, y.most)", rule)
    return (
        shingle_pairs.union(_generate_bucket_pairs(next_state, bucket_slice, rule)),
        next_state,
    )


def _select_docs_to_index(
    member_state: DataFrame, bags: DataFrame, pending_checks: DataFrame
) -> DataFrame | None:
    """Return the bags and anchors in unresolved buckets, or None if an index is not worth its cost."""
    [total_checks] = pending_checks.agg(F.sum(F.col("due").cast("double"))).first()
    if not total_checks:
        return None
    unresolved_buckets = materialize(
        member_state.filter("stray").select("bucket").distinct()
    )
    members = lookup_join(member_state, unresolved_buckets, ["bucket"], "left_semi")
    members = materialize(members.select(DOC_ID, "anchor", "size").distinct())
    if total_checks <= _TESTS_PER_SHINGLE * members.agg(F.sum("size")).first()[0]:
        return None
    return materialize(lookup_join(bags, members.drop("size"), [DOC_ID], "inner"))


def _generate_bucket_pairs(
    member_state: DataFrame, bucket_slice: range, rule: SimilarityConfig
) -> DataFrame:
    """Generate candidate pairs between unmatched members and a slice of their hash-ordered bucket."""
    side_counts = member_state.groupBy("bucket").agg(
        F.count_if("stray").alias("across"),
        (
            F.least(F.max("members"), F.lit(bucket_slice.stop)) - bucket_slice.start
        ).alias("down"),
    )
    position = hash_uniform(DOC_ID, seed=0) * (F.col("members") - 1)
    slice_members = member_state.filter(
        (position >= bucket_slice.start) & (position < bucket_slice.stop)
    )
    # Any overlap comes from the leader's shingles or from each document's other shared shingles.
    overlap_bound = "least(x.overlap, y.overlap) + least(x.shared - x.overlap, y.shared - y.overlap)"
    return _prune_candidate_pairs(
        _meet(member_state.filter("stray"), slice_members, side_counts),
        overlap_bound,
        rule,
    )


def _meet(strays: DataFrame, others: DataFrame, sides: DataFrame) -> DataFrame:
    """Cross join ``strays`` (aliased ``x``) with ``others`` (aliased ``y``) within each bucket.

    ``sides`` holds their row counts per bucket as ``across`` and ``down``. Both inputs are split
    into tiles of bounded size, so a large bucket is spread over many tasks.
    """
    tile_counts = {
        side: F.ceil(F.col(side) / _TILE_ROWS) for side in ("across", "down")
    }
    grid = materialize(sides.filter("across > 0").withColumns(tile_counts))
    strays = replicate_to_tiles(
        lookup_join(strays, grid, ["bucket"], "inner"), DOC_ID, "across", "down"
    )
    others = replicate_to_tiles(
        lookup_join(others, grid, ["bucket"], "inner"), DOC_ID, "down", "across"
    )
    return strays.alias("x").join(
        disable_broadcast(others).alias("y"), ["bucket", "across", "down"]
    )


def _prune_candidate_pairs(
    pairs: DataFrame, overlap_bound: str, rule: SimilarityConfig
) -> DataFrame:
    """Drop pairs that are in the same cluster or are ruled out by parity or ``overlap_bound``."""
    # A parity bit can differ only if some shingle occurs in exactly one of the two documents.
    hamming_distance = balanced_sum(
        [f"bit_count(x.parity[{n}] ^ y.parity[{n}])" for n in range(_PARITY_WORDS)]
    )
    max_overlap = F.expr(
        f"least({overlap_bound}, (x.size + y.size - {hamming_distance}) div 2)"
    )
    can_match = jaccard(max_overlap, F.col("x.size"), F.col("y.size")) >= rule.threshold
    return pairs.filter(F.expr("x.anchor <> y.anchor") & can_match).selectExpr(
        "least(x.doc_id, y.doc_id) AS a", "greatest(x.doc_id, y.doc_id) AS b"
    )


def _verify_pairs(
    pairs: DataFrame, bags: DataFrame, rule: SimilarityConfig
) -> DataFrame:
    """Compute the exact ``overlap`` and the ``similar`` flag for each distinct pair."""
    pairs = materialize(pairs.distinct())
    for side in "ab":
        side_bags = bags.select(DOC_ID, "size", "bag").toDF(
            side, f"size_{side}", f"bag_{side}"
        )
        pairs = salted_join(pairs, side_bags, [side], "inner")
    overlap = F.size(F.array_intersect("bag_a", "bag_b"))
    is_similar = jaccard(overlap, F.col("size_a"), F.col("size_b")) >= rule.threshold
    return pairs.select("a", "b", overlap.alias("overlap"), is_similar.alias("similar"))


def _sorted_shingles(texts: pa.Array, rule: SimilarityConfig) -> tuple[np.ndarray, ...]:
    """Return shingles sorted per document, document offsets, and offsets of runs of equal shingles."""
    words = split_words(texts)
    lowercased = EncodedWords(pc.utf8_lower(words.distinct), words.codes, words.bounds)
    shingles, offsets = lowercased.shingles(rule.shingle_words)
    for doc_shingles in np.split(shingles, offsets[1:-1]):
        doc_shingles.sort()
    is_run_start = np.ones(len(shingles) + 1, bool)
    is_run_start[1:-1] = shingles[1:] != shingles[:-1]
    is_run_start[offsets] = True
    return shingles, offsets, np.flatnonzero(is_run_start)


def _compute_sketches(batch: pa.RecordBatch, rule: SimilarityConfig) -> pa.RecordBatch:
    shingles, offsets, run_offsets = _sorted_shingles(batch[TEXT], rule)
    bag_indices = offsets_to_row_indices(offsets)[run_offsets[:-1]]
    elements = shingles[run_offsets[:-1]]
    signatures = compute_signatures(
        bag_indices,
        elements,
        np.diff(run_offsets),
        len(batch),
        rule.bands * rule.band_slots,
    )
    # Drop the low bits of each slot, since logarithm rounding can differ between processors.
    salted = mix64(
        (signatures >> 20) + mix64(np.arange(signatures.shape[1], dtype=np.uint64))
    )
    buckets = salted.reshape(-1, rule.band_slots).sum(axis=1).view(np.int64)
    return pa.record_batch(
        {
            DOC_ID: batch[DOC_ID],
            "fingerprint": list(
                map(xxh3_128_digest, np.split(shingles, offsets[1:-1]))
            ),
            "buckets": to_list_array(buckets, np.arange(len(batch) + 1) * rule.bands),
        }
    )


def _build_shingle_bags(
    batch: pa.RecordBatch, rule: SimilarityConfig
) -> pa.RecordBatch:
    """Build shingle bags, numbering repeats so that bag overlap reduces to set intersection.

    Each numbered shingle also flips one bit of its document's ``parity`` bitmap.
    """
    shingles, offsets, run_offsets = _sorted_shingles(batch[TEXT], rule)
    numbered = shingles.view(np.int64) + positions_in_runs(
        offsets_to_row_indices(run_offsets)
    )
    num_bits = 64 * _PARITY_WORDS
    flip_counts = np.bincount(
        offsets_to_row_indices(offsets) * num_bits + numbered % num_bits,
        minlength=len(batch) * num_bits,
    )
    parity = np.packbits(flip_counts % 2 == 1).view(np.int64)
    return pa.record_batch(
        {
            DOC_ID: batch[DOC_ID],
            "size": np.diff(offsets),
            "bag": to_list_array(numbered, offsets),
            "parity": to_list_array(parity, np.arange(len(batch) + 1) * _PARITY_WORDS),
        }
    )
