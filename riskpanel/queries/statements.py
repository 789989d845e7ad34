"""Queries that validate, profile and export statements and labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskpanel.layout import (
    CARD_STATEMENTS,
    CUSTOMER,
    STATEMENT,
    STATEMENT_KEYS,
    TARGET,
)
from riskpanel.operators import estimates, profiles
from riskpanel.operators.correlations import compute_pairwise_correlations
from riskpanel.operators.features import get_distinct_customers
from riskpanel.operators.joins import filter_by_customers, union_blocks
from riskpanel.operators.labels import parse_label_lines
from riskpanel.operators.statements import (
    clean,
    get_rejected_rows,
    with_family_sums,
    with_pair_differences,
)
from riskpanel.plans import onboarding
from riskpanel.plans.exports import SOURCE_COL, export_families
from riskpanel.plans.stores import quarantine_bad_label_lines
from riskpanel.queries.common import (
    create_scratch_output,
    statements,
    read_statements_by_source,
)
from riskpanel.sources.blocks import BlockFolder
from riskpanel.sources.inputs import (
    COHORT,
    FEED,
    LABEL_LINES,
    SPLITS,
    STATEMENT_FILES,
    STATEMENT_SOURCES,
    TRAIN,
    get_input_path,
    read_input,
    read_spine,
)
from riskpanel.sources.scratch import create_scratch_folder
from riskpanel.sources.tables import union_tables


def import_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest external statement files into one table, assigning statement IDs in file order."""
    source_path = get_input_path(data_dir, STATEMENT_FILES)
    return onboarding.import_statements(
        spark, source_path, f"{create_scratch_folder(spark)}/statements"
    )


def clean_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write valid training statements, typed and without retired columns, for downstream jobs."""
    return (
        create_scratch_output(spark)
        .table("clean_statements")
        .replace(statements(spark, data_dir))
    )


def quarantine_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine rows from any source that lack a customer ID or valid date, with the reason."""
    rejected_df = union_tables(
        get_rejected_rows(read_input(spark, data_dir, name), name)
        for name in STATEMENT_SOURCES
    )
    quarantined_df = (
        create_scratch_output(spark).quarantine("statements").replace(rejected_df)
    )
    return quarantined_df.select(SOURCE_COL, *STATEMENT_KEYS, "reason")


def load_label_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each line of the label files, write valid labels and quarantine malformed lines."""
    output = create_scratch_output(spark)
    lines = read_input(spark, data_dir, LABEL_LINES)
    labels = quarantine_bad_label_lines(lines, output.quarantine(LABEL_LINES))
    output.table("delivered_labels").replace(labels)
    return parse_label_lines(lines).select(
        "line_id", "file_name", "status", CUSTOMER, TARGET
    )


def customer_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the distinct training customers to a CSV manifest and read it back."""
    folder = BlockFolder(spark, create_scratch_folder(spark))
    folder.write_manifest(get_distinct_customers(statements(spark, data_dir)))
    return folder.manifest()


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each statement source's shape, duplicates, exact customer count and date range."""

    def profile_source(source: str) -> DataFrame:
        key_cols = ["feed_id" if source == FEED else STATEMENT]
        return profiles.profile_table(read_input(spark, data_dir, source), key_cols)

    return union_blocks(
        {source: profile_source(source) for source in STATEMENT_SOURCES}, SOURCE_COL
    )


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every raw column in both splits to find columns to drop and train/test differences."""
    profiles_by_split = {
        name: profiles.profile_columns(read_input(spark, data_dir, split.statements))
        for name, split in SPLITS.items()
    }
    return union_blocks(profiles_by_split, "split")


def column_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate all numeric columns pairwise, including retired ones, to find redundant columns."""
    layout = CARD_STATEMENTS.with_retired_as_measures()
    cleaned_df = clean(read_input(spark, data_dir, TRAIN.statements), layout)
    return compute_pairwise_correlations(cleaned_df, layout.measures)


def spine_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers whose model table row would lack features, or a label or template match."""
    mismatches_by_split = {
        name: profiles.compute_spine_coverage(
            read_input(spark, data_dir, split.statements),
            read_spine(spark, data_dir, split),
        )
        for name, split in SPLITS.items()
    }
    return union_blocks(mismatches_by_split, "split")


def approx_customer_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row counts and approximate distinct customers per source, by month and overall."""
    statements_df = read_statements_by_source(spark, data_dir, STATEMENT_SOURCES)
    return estimates.estimate_customers_by_month(statements_df, [SOURCE_COL])


def export_column_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export one narrow statement table per column family and summarise the exported columns."""
    return export_families(statements(spark, data_dir), create_scratch_output(spark))


def cohort_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full statement history of each customer in the requested cohort."""
    return filter_by_customers(
        statements(spark, data_dir), read_input(spark, data_dir, COHORT)
    )


def pair_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subtract each payment measure from the selected measures for every statement."""
    return with_pair_differences(statements(spark, data_dir)).drop(
        *CARD_STATEMENTS.values
    )


def family_row_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the measures of each column family for every statement."""
    return with_family_sums(statements(spark, data_dir)).drop(*CARD_STATEMENTS.values)
