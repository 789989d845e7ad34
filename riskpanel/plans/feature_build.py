"""Main feature job: build one wide row per customer from raw statements and a spine."""

from __future__ import annotations

import logging
from collections.abc import Iterable, Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskpanel.functions.compose import quoted
from riskpanel.layout import CARD_STATEMENTS, CUSTOMER, Layout
from riskpanel.operators import features
from riskpanel.operators.calendars import (
    compute_date_features,
    compute_date_range,
    recompute_recency,
)
from riskpanel.operators.features import FeatureBlock, Statistic
from riskpanel.operators.joins import join_blocks
from riskpanel.operators.sampling import Sample, draw_exact_sample
from riskpanel.operators.smoothing import HALF_LIVES, compute_smoothed_summary
from riskpanel.operators.statements import clean, get_rejected_rows
from riskpanel.plans.assembly import load_spine, preview_rows
from riskpanel.plans.outputs import OutputFolder
from riskpanel.session import run_concurrently
from riskpanel.sources.blocks import BlockFolder
from riskpanel.sources.inputs import Split, read_input, read_spine
from riskpanel.sources.plain import StagedWrite
from riskpanel.sources.scratch import materialize, scratch_scope

log = logging.getLogger(__name__)

# The only block stored as Parquet; the others are CSV.
SMOOTHING_BLOCK = "ewm"

# Matches model table rows that have features, excluding customers found only in the spine.
HAS_STATEMENTS = "rec_len_date > 0"


@dataclass(frozen=True)
class FeatureSet:
    """Feature configuration: statement layout, statistics and a flag for each optional block.

    Attributes:
        medians: each measure's exact median.
        missing_columns: per-column null counts, in addition to the total.
        recent_values: each measure's latest value, and those on the two statements before the last.
        smoothing: summaries of ``smoothed_columns`` after cascaded smoothing with ``half_lives``.
            The columns default to the spend measures; non-measure columns are skipped.
        pair_differences: summaries of measures minus payments.
    """

    layout: Layout = CARD_STATEMENTS
    medians: bool = False
    missing_columns: bool = False
    recent_values: bool = False
    smoothing: bool = False
    pair_differences: bool = False
    smoothed_columns: Sequence[str] | None = None
    half_lives: Sequence[float] = HALF_LIVES
    numeric_statistics: Sequence[Statistic] = features.NUMERIC_STATISTICS
    categorical_statistics: Sequence[Statistic] = features.CATEGORICAL_STATISTICS

    def __post_init__(self) -> None:
        features.validate_statistics(
            [*self.numeric_statistics, *self.categorical_statistics]
        )

    def blocks(self, statements: DataFrame) -> dict[str, FeatureBlock]:
        """Build the five standard blocks and any enabled optional blocks, keyed by name."""
        layout = self.layout
        numeric = list(self.numeric_statistics)
        if self.medians and "median" not in numeric:
            numeric.append("median")
        if self.recent_values and "last" in numeric:
            numeric.remove("last")
        categorical = self.categorical_statistics
        blocks = {
            "date": FeatureBlock.of_table(compute_date_features(statements)),
            "cats": features.build_statistics_block(
                statements, layout.categoricals, categorical
            ),
            "nums": features.build_statistics_block(
                statements, layout.measures, numeric
            ),
            "sums": features.build_family_totals_block(layout),
            "nans": features.build_missing_counts_block(layout, self.missing_columns),
        }
        if self.recent_values:
            blocks["recent"] = features.build_recent_values_block(
                statements, layout.measures
            )
        if self.smoothing and (columns := self._smoothed_measures()):
            summary = compute_smoothed_summary(
                statements, columns, self.half_lives, cascade=True
            )
            blocks[SMOOTHING_BLOCK] = FeatureBlock.of_table(summary)
        if self.pair_differences:
            blocks["pairs"] = features.build_pair_difference_block(statements, layout)
        return blocks

    def compute(self, statements: DataFrame) -> DataFrame:
        """Compute all configured features for each customer in the cleaned ``statements``."""
        return features.build_customer_features(
            statements, *self.blocks(statements).values()
        )

    def _smoothed_measures(self) -> list[str]:
        if self.smoothed_columns is None:
            return self.layout.family_measures("spend")
        requested = dict.fromkeys(column.lower() for column in self.smoothed_columns)
        return [column for column in requested if column in self.layout.measures]


DEFAULT_FEATURE_SET = FeatureSet()
FULL_FEATURE_SET = FeatureSet(
    medians=True,
    missing_columns=True,
    recent_values=True,
    smoothing=True,
    pair_differences=True,
)


@dataclass(frozen=True)
class StagedBuild:
    """A staged, unpublished model table and the block folder for its run."""

    table: DataFrame
    blocks: dict[str, Sequence[str]]
    folder: BlockFolder

    def export(self, names: Iterable[str]) -> None:
        """Write the named blocks, and the manifest if missing, reading only the needed columns."""
        writes = [partial(self._export, name) for name in names]
        if not self.folder.has_manifest():
            writes.append(
                partial(self.folder.write_manifest, self.table.filter(HAS_STATEMENTS))
            )
        run_concurrently(self.folder.spark, writes)

    def _export(self, name: str) -> None:
        columns = map(quoted, self.blocks[name])
        block = self.table.filter(HAS_STATEMENTS).selectExpr(CUSTOMER, *columns)
        if name == SMOOTHING_BLOCK:
            self.folder.write_parquet_block(name, block)
        else:
            self.folder.write_csv_block(name, block)


def stage_build(
    data_dir: str,
    output: OutputFolder,
    split: Split,
    sample: Sample | None = None,
    feature_set: FeatureSet = DEFAULT_FEATURE_SET,
) -> AbstractContextManager[StagedBuild]:
    """Read a split's statements and spine from ``data_dir`` and call ``staged_build_of``."""
    raw = read_input(output.spark, data_dir, split.statements)
    spine = read_spine(output.spark, data_dir, split)
    return staged_build_of(raw, spine, output, split, sample, feature_set)


@contextmanager
def staged_build_of(
    raw: DataFrame,
    whole_spine: DataFrame,
    output: OutputFolder,
    split: Split,
    sample: Sample | None = None,
    feature_set: FeatureSet = DEFAULT_FEATURE_SET,
) -> Iterator[StagedBuild]:
    """Stage a split's model table and publish it with its blocks if the context exits cleanly.

    Each run writes to a new, empty block folder, so complete or partial output from earlier runs
    is discarded. The other split's outputs are never modified.
    """
    spark = output.spark
    table = output.model_table(split)
    statements = clean(raw, feature_set.layout)
    with scratch_scope(), output.blocks(split).publish(
        sampled=sample is not None
    ) as run:
        folder = BlockFolder(spark, run.path)
        if sample is not None:
            statements = materialize(draw_exact_sample(statements, sample))
            folder.write_manifest(features.get_distinct_customers(statements))

        def plan_features() -> tuple[dict[str, list[str]], DataFrame]:
            blocks = feature_set.blocks(statements)
            columns = {name: list(block.features) for name, block in blocks.items()}
            return columns, features.build_customer_features(
                statements, *blocks.values()
            )

        def stage_table() -> tuple[dict[str, list[str]], StagedWrite]:
            write_spine = partial(folder.write_spine, split, whole_spine)
            (columns, features_df), _ = run_concurrently(
                spark, [plan_features, write_spine]
            )
            spine = load_spine(folder, split, sampled=sample is not None)
            return columns, table.stage(
                join_blocks([spine, features_df], "full"), blocks=columns
            )

        quarantine = output.quarantine(split.statements)
        write_rejected = partial(
            quarantine.replace, get_rejected_rows(raw, split.statements)
        )
        (columns, staged), _ = run_concurrently(spark, [stage_table, write_rejected])
        build = StagedBuild(staged.rows, columns, folder)
        yield build
        build.export([])
        table.publish(staged)
    log.info("published %s, with its blocks in %s", table.path, folder.path)


def build_model_table(
    data_dir: str,
    output: OutputFolder,
    split: Split,
    sample: Sample | None = None,
    feature_set: FeatureSet = DEFAULT_FEATURE_SET,
    export_blocks: bool = True,
) -> DataFrame:
    """Build and write a split's model table, then return the stored table.

    The table has one row per customer that has a valid statement or appears in the spine, limited
    to sampled customers if ``sample`` is set. Invalid statements are quarantined. Blocks are
    exported for other tools and for ``assemble_model_table``; training doesn't need them.
    """
    raw = read_input(output.spark, data_dir, split.statements)
    spine = read_spine(output.spark, data_dir, split)
    return build_model_table_from(
        raw, spine, output, split, sample, feature_set, export_blocks
    )


def build_model_table_from(
    raw: DataFrame,
    spine: DataFrame,
    output: OutputFolder,
    split: Split,
    sample: Sample | None = None,
    feature_set: FeatureSet = DEFAULT_FEATURE_SET,
    export_blocks: bool = True,
) -> DataFrame:
    """Build a model table from statement and spine DataFrames. See ``build_model_table``."""
    with staged_build_of(raw, spine, output, split, sample, feature_set) as build:
        if export_blocks:
            build.export(build.blocks)
    return output.model_table(split).read()


def preview_model_table(
    statements: DataFrame,
    spine: DataFrame,
    feature_set: FeatureSet = DEFAULT_FEATURE_SET,
) -> DataFrame:
    """Return model table rows for the first few customers, computing features only for them."""
    all_customers = spine.select(CUSTOMER).union(statements.select(CUSTOMER)).distinct()
    in_preview = F.col(CUSTOMER).isin(
        [customer for [customer] in preview_rows(all_customers).collect()]
    )
    features_df = recompute_recency(
        feature_set.compute(statements.filter(in_preview)),
        compute_date_range(statements),
    )
    return preview_rows(join_blocks([spine.filter(in_preview), features_df], "full"))


def write_smoothing_block(
    statements: DataFrame,
    folder: BlockFolder,
    columns: Sequence[str],
    half_lives: Sequence[float] = HALF_LIVES,
    name: str = SMOOTHING_BLOCK,
) -> None:
    """Write cascaded smoothing summaries to a block folder for ``assemble_model_table`` to join."""
    summary = compute_smoothed_summary(statements, columns, half_lives, cascade=True)
    folder.write_parquet_block(name, summary)
