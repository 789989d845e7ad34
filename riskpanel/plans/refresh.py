"""Apply statement and label updates, and refresh a model table incrementally."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskpanel.layout import CARD_STATEMENTS, CUSTOMER, Layout
from riskpanel.operators.calendars import date_range_from_features, recompute_recency
from riskpanel.operators.joins import filter_by_customers, join_blocks
from riskpanel.operators.skew import lookup_join
from riskpanel.operators.statements import clean, get_rejected_rows
from riskpanel.plans.feature_build import (
    HAS_STATEMENTS,
    DEFAULT_FEATURE_SET,
    FeatureSet,
    build_model_table_from,
)
from riskpanel.plans.outputs import OutputFolder
from riskpanel.plans.stores import (
    DELIVERY_ORDER_COLUMNS,
    LabelStore,
    StatementStore,
    quarantine_bad_label_lines,
)
from riskpanel.session import run_concurrently
from riskpanel.sources.inputs import FEED, LABEL_LINES, TRAIN, read_input, read_spine
from riskpanel.sources.plain import OverwriteTable
from riskpanel.sources.scratch import materialize, scratch_scope

# Metadata key under which a derived table records the store version it was computed from.
STORE_VERSION_COL = "store_version"


def open_statement_store(
    data_dir: str, output: OutputFolder, layout: Layout = CARD_STATEMENTS
) -> StatementStore:
    """Open the output folder's statement store, loading the training statements if it is new."""
    store = StatementStore(output.spark, f"{output.root}/statements")
    if not store.exists():
        store.load(clean(read_input(output.spark, data_dir, TRAIN.statements), layout))
    return store


def apply_feed(
    data_dir: str,
    output: OutputFolder,
    store: StatementStore,
    layout: Layout = CARD_STATEMENTS,
) -> None:
    """Upsert the feed's valid rows into the store and quarantine the invalid ones."""
    feed = read_input(output.spark, data_dir, FEED)
    run_concurrently(
        output.spark,
        [
            lambda: output.quarantine(FEED).add_new(
                get_rejected_rows(feed, FEED), "feed_id"
            ),
            lambda: store.merge(clean(feed, layout, keep=DELIVERY_ORDER_COLUMNS)),
        ],
    )


def apply_label_files(data_dir: str, output: OutputFolder) -> DataFrame:
    """Upsert valid label lines into the label store and return all labels with their outcomes.

    A new store is initialised from the training labels. Invalid lines are quarantined.
    """
    store = LabelStore(output.spark, f"{output.root}/labels")
    if not store.exists():
        store.load(read_spine(output.spark, data_dir, TRAIN))
    lines = read_input(output.spark, data_dir, LABEL_LINES)
    store.merge(quarantine_bad_label_lines(lines, output.quarantine(LABEL_LINES)))
    return store.read()


def rebuild_model_table(
    output: OutputFolder,
    store: StatementStore,
    spine: DataFrame,
    feature_set: FeatureSet = DEFAULT_FEATURE_SET,
) -> DataFrame:
    """Fully rebuild the training table from stored statements, which have no retired columns."""
    store_feature_set = replace(
        feature_set, layout=replace(feature_set.layout, retired=())
    )
    return build_model_table_from(
        store.read(), spine, output, TRAIN, feature_set=store_feature_set
    )


def refresh_model_table(
    model_table: OverwriteTable,
    store: StatementStore,
    spine: DataFrame,
    feature_set: FeatureSet = DEFAULT_FEATURE_SET,
) -> DataFrame:
    """Incrementally refresh the table to match a full rebuild from the store, and return it.

    The first call builds the table, bucketed by customer. Later calls recompute only customers
    whose statements or spine rows have changed, and rewrite their buckets. These customers are
    upserted, or deleted if they have no statements left and aren't in the spine. All buckets are
    rewritten if the earliest or latest date changes, because every customer's recency depends on
    those dates. An interrupted refresh leaves the previous table intact; the next one catches up.
    """
    table = model_table.keyed_by([CUSTOMER])
    metadata = {STORE_VERSION_COL: store.version()}
    last_version = table.note(STORE_VERSION_COL)
    with scratch_scope():
        if last_version is None:
            features = feature_set.compute(store.read())
            return table.replace(join_blocks([spine, features], "full"), **metadata)
        existing = table.read()
        changed_keys = store.customers_changed_since(last_version).union(
            _find_spine_changes(existing, spine)
        )
        changed_keys = materialize(changed_keys.distinct())
        if changed_keys.isEmpty():
            return existing
        features = feature_set.compute(
            materialize(filter_by_customers(store.read(), changed_keys))
        )
        updates = materialize(
            join_blocks([filter_by_customers(spine, changed_keys), features], "full")
        )
        merged = lookup_join(
            existing, changed_keys, [CUSTOMER], "left_anti"
        ).unionByName(updates)
        date_range = materialize(date_range_from_features(merged))
        if date_range.first() == date_range_from_features(existing).first():
            table.upsert(
                recompute_recency(updates, date_range), scope=changed_keys, **metadata
            )
        else:
            table.replace(recompute_recency(merged, date_range), **metadata)
    return table.read()


def _find_spine_changes(existing: DataFrame, spine: DataFrame) -> DataFrame:
    """Return customers whose stored row is missing, orphaned or labelled differently."""
    old_df = existing.selectExpr(
        *spine.columns, f"({HAS_STATEMENTS}) IS TRUE AS _described"
    )
    new_df = spine.withColumn("_listed", F.lit(True))
    joined = old_df.alias("old").join(new_df.alias("new"), CUSTOMER, "full")
    mismatch_conditions = [
        f"NOT old.{name} <=> new.{name}" for name in spine.drop(CUSTOMER).columns
    ]
    conditions = [
        "_described IS NULL",
        "NOT _described AND _listed IS NULL",
        *mismatch_conditions,
    ]
    return joined.filter(" OR ".join(conditions)).select(CUSTOMER)
