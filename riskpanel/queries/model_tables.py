"""Queries that build and refresh model tables, and upsert their statements and labels.

Stored wide tables are read back and unpivoted to one row per customer and feature.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskpanel.operators.joins import union_blocks
from riskpanel.operators.reshape import by_feature
from riskpanel.operators.sampling import Sample
from riskpanel.plans import feature_build, onboarding, refresh, training
from riskpanel.plans.feature_build import (
    FULL_FEATURE_SET,
    FeatureSet,
    build_model_table,
)
from riskpanel.plans.readiness import require_readiness
from riskpanel.queries.common import create_scratch_output, statements
from riskpanel.sources.inputs import (
    SPLITS,
    STATEMENT_FILES,
    TEST,
    TRAIN,
    get_input_path,
    read_spine,
)


def build_train_model_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store the training table (119 features per customer) from statements and labels."""
    return by_feature(build_model_table(data_dir, create_scratch_output(spark), TRAIN))


def build_test_model_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the scoring table from the test statements and the submission template."""
    return by_feature(build_model_table(data_dir, create_scratch_output(spark), TEST))


def build_sampled_model_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the training table on a deterministic 20% customer sample, for quick experiments."""
    return by_feature(
        build_model_table(data_dir, create_scratch_output(spark), TRAIN, Sample())
    )


def build_extended_model_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the training table with every optional feature block enabled (312 features)."""
    output = create_scratch_output(spark)
    return by_feature(
        build_model_table(
            data_dir, output, TRAIN, feature_set=FULL_FEATURE_SET, export_blocks=False
        )
    )


def build_custom_model_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the training table with custom statistics, smoothed columns and half-lives."""
    feature_set = FeatureSet(
        numeric_statistics=["median", "std", "last"],
        categorical_statistics=["last", "nunique"],
        smoothing=True,
        smoothed_columns=["p_2", "b_11", "d_48", "b_30", "s_2"],
        half_lives=[3, 6],
    )
    return by_feature(
        build_model_table(
            data_dir, create_scratch_output(spark), TRAIN, feature_set=feature_set
        )
    )


def build_imported_model_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the training table from delivered files, treating unlisted columns as measures."""
    source_path = get_input_path(data_dir, STATEMENT_FILES)
    labels = read_spine(spark, data_dir, TRAIN)
    return by_feature(
        onboarding.build_from_files(source_path, labels, create_scratch_output(spark))
    )


def preview_model_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five wide rows of the training table by customer, without writing it."""
    labels = read_spine(spark, data_dir, TRAIN)
    return feature_build.preview_model_table(statements(spark, data_dir), labels)


def upsert_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed's new, late and corrected statements into the stored training statements."""
    output = create_scratch_output(spark)
    store = refresh.open_statement_store(data_dir, output)
    refresh.apply_feed(data_dir, output, store)
    return store.read()


def refresh_model_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the training table, merge the feed, and recompute only the affected customers."""
    output = create_scratch_output(spark)
    labels = read_spine(spark, data_dir, TRAIN)
    store = refresh.open_statement_store(data_dir, output)
    table = output.model_table(TRAIN)
    refresh.refresh_model_table(table, store, labels)
    refresh.apply_feed(data_dir, output, store)
    return by_feature(refresh.refresh_model_table(table, store, labels))


def publish_model_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build both tables, rebuild the training table after the feed, and read both by path alone."""
    output = create_scratch_output(spark)
    for split in SPLITS.values():
        build_model_table(data_dir, output, split)
    store = refresh.open_statement_store(data_dir, output)
    refresh.apply_feed(data_dir, output, store)
    refresh.rebuild_model_table(output, store, read_spine(spark, data_dir, TRAIN))
    require_readiness(spark, output.model_tables)

    external_reader = spark.read.option("recursiveFileLookup", True)
    tables = {
        name: external_reader.parquet(output.model_table(SPLITS[name]).path)
        for name in SPLITS
    }
    return union_blocks(
        {name: by_feature(table) for name, table in tables.items()}, "split"
    )


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each feature's distribution drift between the labelled and the test customers."""
    output = create_scratch_output(spark)
    training.build_model_tables(data_dir, output)
    return training.write_drift_report(output)


def upsert_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert labels from later label files, marking them as inserted, confirmed or changed."""
    return refresh.apply_label_files(data_dir, create_scratch_output(spark))
