"""Input and output helpers shared by the queries."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from riskpanel.models.recipes import Recipe
from riskpanel.operators.joins import union_blocks
from riskpanel.operators.statements import clean
from riskpanel.plans.exports import SOURCE_COL
from riskpanel.plans.outputs import OutputFolder
from riskpanel.sources.inputs import TRAIN, read_input
from riskpanel.sources.scratch import create_scratch_folder

ROUNDS_SETTING = "spark.riskpanel.rounds"
PATIENCE_SETTING = "spark.riskpanel.patience"


def statements(
    spark: SparkSession, data_dir: str, source: str = TRAIN.statements
) -> DataFrame:
    """Read and clean a source's statements (the training statements by default)."""
    return clean(read_input(spark, data_dir, source))


def read_statements_by_source(
    spark: SparkSession, data_dir: str, sources: Iterable[str]
) -> DataFrame:
    """Union the cleaned statements of several sources, adding a ``source_table`` column."""
    return union_blocks(
        {name: statements(spark, data_dir, name) for name in sources}, SOURCE_COL
    )


def create_scratch_output(spark: SparkSession) -> OutputFolder:
    """Create an empty output folder that exists for the lifetime of the application."""
    return OutputFolder(spark, create_scratch_folder(spark))


def configure_recipe(
    spark: SparkSession, recipe: Recipe, rounds: int = 10, patience: int = 2
) -> Recipe:
    """Return the recipe with rounds and patience taken from the session config.

    The arguments are fallback values. Patience is only set if the recipe uses early stopping.
    """
    recipe = recipe.using(rounds=int(spark.conf.get(ROUNDS_SETTING, str(rounds))))
    if recipe.learner.patience is None:
        return recipe
    return recipe.using(patience=int(spark.conf.get(PATIENCE_SETTING, str(patience))))
