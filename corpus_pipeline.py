"""LLM corpus pipeline: filter, deduplicate, decontaminate and tokenize raw documents.

Every stage except the last filters rows and preserves the schema. Empty input produces empty
output, and texts are never truncated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskpanel.llm import (
    decontamination,
    language,
    near_duplicates,
    sentence_pieces,
    toxicity,
)
from riskpanel.llm.documents import DOC_ID, resolve_tokenizer_path
from riskpanel.sources.inputs import read_input
from riskpanel.sources.scratch import IterationCheckpoint, scratch_scope


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts that are null, contain no letters or match none of the corpus languages.

    Language profiles and similarity thresholds are trained on rows with a non-null ``lang``.
    If there are no such rows, every text containing a letter is kept. Duplicates are kept.
    """
    return language.keep_known_languages(docs, language.train_profiles(docs))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the labels and drop the texts it flags.

    Null, blank and duplicate texts are kept.
    """
    return toxicity.drop_toxic(
        docs, toxicity.train(docs, read_input(spark, sf_dir, "labels"))
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by ID and keep the lowest ID in each near-duplicate cluster.

    Null and blank texts form a single cluster.
    """
    return near_duplicates.drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that contain a benchmark item, unless the item is a short, common phrase.

    Null, blank and duplicate texts are kept.
    """
    return decontamination.drop_contaminated(
        docs, read_input(spark, sf_dir, "benchmark")
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each text with SentencePiece and flag whether the round trip is lossless.

    Null texts produce no token IDs.
    """
    encoded_df = sentence_pieces.round_trip(
        docs, resolve_tokenizer_path("piece_bpe_32k.model")
    )
    return encoded_df.select(DOC_ID, "n_tokens", "ids", "lossless")


STAGES = [
    ("language_id", keep_known_languages),
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("sentence_pieces", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, checkpointing to Parquet after each one."""
    docs = read_input(spark, sf_dir, "documents")
    checkpoint = IterationCheckpoint(spark)
    for _, stage in STAGES:
        with scratch_scope():
            docs = checkpoint.advance(stage(spark, docs, sf_dir))
    return docs
