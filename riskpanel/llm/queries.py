"""Predefined queries that run the corpus operators on the tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskpanel.llm import (
    collocations,
    decontamination,
    exact_duplicates,
    fill_in_middle,
    language,
    language_model,
    near_duplicates,
    neighbours,
    sentence_pieces,
    sharding,
    token_store,
    toxicity,
)
from riskpanel.llm.documents import DOC_ID, in_fold, resolve_tokenizer_path
from riskpanel.sources.inputs import read_input
from riskpanel.sources.scratch import create_scratch_folder


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours by inner product for every twentieth embedding."""
    embeddings_df = read_input(spark, data_dir, "embeddings")
    return neighbours.nearest_neighbours(
        embeddings_df, embeddings_df.filter("vec_id % 20 = 0")
    )


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a toxicity classifier on four of five folds and score all documents."""
    docs = read_input(spark, data_dir, "documents").withColumn(
        "held_out", in_fold(5, 0)
    )
    model = toxicity.train(
        docs.filter("NOT held_out"), read_input(spark, data_dir, "labels")
    )
    return toxicity.score_toxicity(docs, model).select(
        DOC_ID, "held_out", "score", "predicted"
    )


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents into 64 shards by id, and return them with their slot and shard."""
    assigned_df = sharding.assign_shards(
        read_input(spark, data_dir, "documents"), range(64)
    )
    return sharding.write_shards(assigned_df, f"{create_scratch_folder(spark)}/shards")


def score_with_language_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language model on six of seven folds and score all documents."""
    docs = read_input(spark, data_dir, "documents")
    held_out = in_fold(7, 2)
    model = language_model.train(docs.filter(~held_out))
    return language_model.score_texts(docs, model).select(
        DOC_ID,
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def store_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the corpus as wavelet matrices and read back each document's offset and checksum."""
    store = token_store.write_token_store(
        read_input(spark, data_dir, "documents"),
        create_scratch_folder(spark),
        resolve_tokenizer_path("word_bpe_49k.json"),
        end_id=2,
    )
    checksums_df = store.documents().withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return store.with_starts(checksums_df).select(
        DOC_ID, "start", "n_tokens", "ids_crc32"
    )


def encode_sentence_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each text as SentencePiece ids and flag whether the round trip is lossless."""
    docs = read_input(spark, data_dir, "documents")
    encoded_df = sentence_pieces.round_trip(
        docs, resolve_tokenizer_path("piece_bpe_32k.model")
    )
    return encoded_df.select(DOC_ID, "n_tokens", "ids", "lossless")


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document the id of its cluster of exact and near duplicates."""
    return near_duplicates.cluster_near_duplicates(
        read_input(spark, data_dir, "documents")
    )


def find_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each document for benchmark contamination and list the matching items."""
    docs, benchmark_df = (
        read_input(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    flagged_df = decontamination.find_contamination(docs, benchmark_df)
    return flagged_df.select(DOC_ID, "contaminated", "matches")


def predict_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train language profiles on three of four folds and predict every document's language."""
    docs = read_input(spark, data_dir, "documents").withColumn(
        "held_out", in_fold(4, 2)
    )
    profiles = language.train_profiles(docs.filter("NOT held_out"), calibrate=False)
    predictions_df = language.identify_languages(docs, profiles)
    return predictions_df.select(DOC_ID, "held_out", "lang_pred", "score")


def mine_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 2,000 two- or three-word collocations per language by association score."""
    return collocations.mine_collocations(read_input(spark, data_dir, "documents"))


def mark_exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size of each document's exact-duplicate group and which document to keep."""
    return exact_duplicates.mark_duplicates(read_input(spark, data_dir, "documents"))


def fill_in_the_middle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply fill-in-the-middle to half the texts and checksum each output and restored text."""
    transformed_df = fill_in_middle.transform(read_input(spark, data_dir, "documents"))
    restored = fill_in_middle.restore_text(F.col("output"), F.col("form"))
    return transformed_df.select(
        DOC_ID,
        "n",
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restored, 256).alias("restored_sha256"),
    )
