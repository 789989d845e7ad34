"""An exact inverted index of texts by their rarest shingles (prefix filtering; Xiao et al., 2008).

Each text's shingles are ranked from most to least frequent. The overlap of two texts is at most
the rank, in either text, of their rarest shared shingle. A text therefore only needs to be indexed
by its last shingles, and boilerplate shingles, which rank first, produce no postings.

Each posting list is split into four buckets to prune two kinds of candidate pairs: those within the
list's largest known class, and those in which both texts could only match a shorter text.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskpanel.llm.documents import DOC_ID
from riskpanel.operators.skew import lookup_join
from riskpanel.sources.scratch import materialize

# Bit flags for a posting. Texts that share a flag need not be compared within that posting list.
_IN_LARGEST_CLASS, _NEEDS_SHORTER = 1, 2


class RareShingleIndex(NamedTuple):
    """Rows of ``doc_id``, ``bucket`` and ``most``, the upper bound on overlap via that bucket.

    If two similar texts are in different classes, each probes a bucket that contains the other.

    Attributes:
        listed: The postings, giving the buckets each text is indexed under.
        probes: The buckets each text must search, with the ``count`` of postings in each.
    """

    listed: DataFrame
    probes: DataFrame


def jaccard(overlap: Column, size: Column, other_size: Column) -> Column:
    """Return the Jaccard similarity of two sets, or null if both are empty."""
    return F.try_divide(overlap, size + other_size - overlap)


def index_rare_shingles(texts_df: DataFrame, threshold: float) -> RareShingleIndex:
    """Index rows of ``doc_id``, ``anchor`` (the current class), ``size`` and ``bag``.

    The input should be cheap to rescan, and ``bag`` is an array of distinct shingles. A text that
    shares none of its rarest shingles with another class gets no postings or probes. Empty input
    produces an empty index.
    """
    prefix_df = materialize(_select_prefix_shingles(texts_df, threshold))
    classes_by_shingle = (
        prefix_df.groupBy("shingle", "anchor").count().groupBy("shingle")
    )
    largest_class = F.max(F.struct("count", "anchor"))["anchor"].alias("largest")
    cross_class_df = classes_by_shingle.agg(
        largest_class, F.count("*").alias("classes")
    ).filter("classes > 1")
    size = F.col("size")
    in_largest_flag = F.when(
        F.col("anchor") == F.col("largest"), _IN_LARGEST_CLASS
    ).otherwise(0)
    needs_shorter_flag = F.when(
        jaccard(F.col("most"), size, size) < threshold, _NEEDS_SHORTER
    ).otherwise(0)
    entries_df = lookup_join(
        prefix_df, materialize(cross_class_df), ["shingle"], "inner"
    )
    entries_df = materialize(
        entries_df.withColumn("traits", in_largest_flag + needs_shorter_flag)
    )

    def assign_buckets(df: DataFrame) -> DataFrame:
        return df.select(
            DOC_ID, "most", F.xxhash64("shingle", "traits").alias("bucket")
        )

    all_masks = F.sequence(F.lit(0), F.lit(_IN_LARGEST_CLASS + _NEEDS_SHORTER))
    disjoint_masks = F.filter(
        all_masks, lambda mask: mask.bitwiseAND(F.col("traits")) == 0
    )
    postings_df = assign_buckets(entries_df)
    probes_df = assign_buckets(
        entries_df.withColumn("traits", F.explode(disjoint_masks))
    )
    bucket_sizes_df = materialize(postings_df.groupBy("bucket").count())
    return RareShingleIndex(
        postings_df,
        materialize(lookup_join(probes_df, bucket_sizes_df, ["bucket"], "inner")),
    )


def _select_prefix_shingles(texts_df: DataFrame, threshold: float) -> DataFrame:
    """Rank each text's shingles and keep those that could be the rarest shared with a match."""
    shingles_df = texts_df.select(
        DOC_ID, "anchor", "size", F.explode("bag").alias("shingle")
    )
    shared_df = materialize(shingles_df.groupBy("shingle").count().filter("count > 1"))
    rank = F.row_number().over(
        Window.partitionBy(DOC_ID).orderBy(F.desc("count"), "shingle")
    )
    ranked_df = lookup_join(shingles_df, shared_df, ["shingle"], "inner").withColumn(
        "most", rank
    )
    return ranked_df.filter(F.try_divide("most", "size") >= threshold).drop("count")
