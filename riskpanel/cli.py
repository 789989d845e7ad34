"""Command-line interface with one subcommand per job."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import replace
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from riskpanel.layout import CARD_STATEMENTS, CUSTOMER, PREDICTION, TARGET
from riskpanel.models.monitoring import ROUNDS_PER_REPORT, FitPaused, Reporting
from riskpanel.models.recipes import RECIPES, SUBSAMPLED, Recipe
from riskpanel.operators.sampling import SEED, Sample
from riskpanel.plans import (
    assembly,
    experiments,
    importance,
    onboarding,
    refresh,
    training,
)
from riskpanel.plans.feature_build import (
    DEFAULT_FEATURE_SET,
    FeatureSet,
    build_model_table,
)
from riskpanel.plans.outputs import OutputFolder
from riskpanel.plans.readiness import check_readiness
from riskpanel.queries import (
    features,
    model_tables,
    models,
    sampling,
    scorecards,
    statements,
)
from riskpanel.session import get_session
from riskpanel.sources import swaps
from riskpanel.sources.blocks import BlockFolder
from riskpanel.sources.inputs import (
    SPLITS,
    TRAIN,
    Split,
    read_input,
    read_spine,
    read_spine_file,
)
from riskpanel.streaming.features import CustomerBlocks, DateFeatures, LatestSmoothed
from riskpanel.streaming.intake import CorrectedTotals, DailyIntake, StatementArchive
from riskpanel.streaming.scoring import CustomerScores, RunningMetric

Arguments = argparse.Namespace

OPTIONAL_BLOCKS = (
    "medians",
    "missing_columns",
    "recent_values",
    "smoothing",
    "pair_differences",
)

_MAX_DISPLAY_ROWS = 1_000

STREAM_JOBS = {
    "archive": StatementArchive,
    "daily-intake": DailyIntake,
    "corrected-totals": CorrectedTotals,
    "customer-blocks": CustomerBlocks,
    "date-features": DateFeatures,
    "latest-smoothed": LatestSmoothed,
    "running-metric": RunningMetric,
    "customer-scores": CustomerScores,
}


def collect_queries(
    *modules: ModuleType,
) -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions defined in the given query modules, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


QUERIES = collect_queries(
    statements, features, model_tables, sampling, scorecards, models
)


def main(argv: Sequence[str] | None = None) -> int:
    """Run the requested subcommand and return its exit code."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("riskpanel").setLevel(
        logging.WARNING if arguments.quiet else logging.INFO
    )
    return (
        arguments.run(SparkSession.getActiveSession() or get_session(), arguments) or 0
    )


def _import(spark: SparkSession, arguments: Arguments) -> None:
    """Make an input table of statement files that have no statement_id."""
    onboarding.import_statements(spark, arguments.source, arguments.destination)


def _build(spark: SparkSession, arguments: Arguments) -> None:
    """Build the train or test model table and its feature blocks."""
    split = SPLITS[arguments.split]
    output = OutputFolder(spark, arguments.output)
    sample = (
        None if arguments.sample is None else Sample(arguments.sample, arguments.seed)
    )
    feature_set = _resolve_feature_set(spark, arguments, split)
    build_model_table(
        arguments.data, output, split, sample, feature_set, not arguments.no_blocks
    )
    print(output.model_table(split).path)


def _build_from_files(spark: SparkSession, arguments: Arguments) -> None:
    """Build a model table from statement files, with every unlisted column as a measure."""
    split = SPLITS[arguments.split]
    output = OutputFolder(spark, arguments.output)
    spine_df = read_spine_file(spark, arguments.spine, split)
    onboarding.build_from_files(
        arguments.source, spine_df, output, split, _parse_feature_options(arguments)
    )
    print(output.model_table(split).path)


def _assemble(spark: SparkSession, arguments: Arguments) -> None:
    """Build a model table from a folder of blocks, by default that of the latest build."""
    split = SPLITS[arguments.split]
    output = OutputFolder(spark, arguments.output)
    latest_run = None if arguments.blocks else output.blocks(split).current()
    folder = BlockFolder(spark, arguments.blocks or latest_run.path)
    csv_schemas = dict(arguments.types)
    if latest_run and not folder.csv_blocks(csv_schemas):
        raise SystemExit(f"the latest {split.name} build exported no blocks")
    if arguments.spine:
        spine_df = read_spine_file(spark, arguments.spine, split).drop(PREDICTION)
    else:
        spine_df = assembly.load_spine(
            folder, split, bool(latest_run and latest_run.notes["sampled"])
        )
    assembly.assemble_model_table(
        folder, spine_df, output.model_table(split), csv_schemas
    )
    print(output.model_table(split).path)


def _export(spark: SparkSession, arguments: Arguments) -> None:
    """Copy the current rows of a model table into a new Parquet folder."""
    table = OutputFolder(spark, arguments.output).model_table(SPLITS[arguments.split])
    table.read().write.parquet(arguments.destination)


def _refresh(spark: SparkSession, arguments: Arguments) -> None:
    """Merge the statement feed, and bring the train model table up to date."""
    output = OutputFolder(spark, arguments.output)
    feature_set = _resolve_feature_set(spark, arguments)
    store = refresh.open_statement_store(arguments.data, output, feature_set.layout)
    refresh.apply_feed(arguments.data, output, store, feature_set.layout)
    if arguments.label_files:
        labels_df = refresh.apply_label_files(arguments.data, output).select(
            CUSTOMER, TARGET
        )
    else:
        labels_df = read_spine(spark, arguments.data, TRAIN)
    if arguments.afresh:
        refresh.rebuild_model_table(output, store, labels_df, feature_set)
    else:
        refresh.refresh_model_table(
            output.model_table(TRAIN), store, labels_df, feature_set
        )


def _check(spark: SparkSession, arguments: Arguments) -> int:
    """Check that both model tables are there and match; exit with 1 if not."""
    readiness = check_readiness(
        spark, OutputFolder(spark, arguments.output).model_tables
    )
    print(readiness)
    return 0 if readiness.ready else 1


def _drift(spark: SparkSession, arguments: Arguments) -> None:
    """Show how far each feature has moved from the labelled to the test customers."""
    report_df = training.write_drift_report(OutputFolder(spark, arguments.output))
    report_df.orderBy("distance", ascending=False).show(
        _MAX_DISPLAY_ROWS, truncate=False
    )


def _superseded(spark: SparkSession, arguments: Arguments) -> None:
    """List the replaced blocks, training sets, tables and buckets of an output or job folder."""
    output = OutputFolder(spark, arguments.output)
    block_paths = [
        path for split in SPLITS.values() for path in output.blocks(split).superseded()
    ]
    for path in (
        block_paths
        + output.superseded_training_sets()
        + swaps.superseded(spark, output.attic)
    ):
        print(path)


def _compact(spark: SparkSession, arguments: Arguments) -> None:
    """Rewrite the small files of an archive or a quarantine as large ones, while no job runs."""
    OutputFolder(spark, arguments.output).growing_table(arguments.table).compact()


def _train(spark: SparkSession, arguments: Arguments) -> None:
    """Cross-validate a model on the train model table, continuing from any saved rounds."""
    output = OutputFolder(spark, arguments.output)
    recipe = _build_recipe(arguments)
    training_log = training.get_training_log(output, recipe)
    reporting_config = Reporting(
        training_log, arguments.report_every, arguments.pause_after
    )
    try:
        training.cross_validate(output, recipe, arguments.hard_labels, reporting_config)
    except FitPaused as exc:
        print(exc)
        return
    if arguments.curve_every:
        curve_df = experiments.curve_of_saved_models(
            output, recipe, arguments.curve_every
        )
        curve_df.orderBy("fold", "boost_round").show(_MAX_DISPLAY_ROWS)


def _log(spark: SparkSession, arguments: Arguments) -> None:
    """Show the loss and metric reports of a model's latest fit, which may still be running."""
    recipe = replace(RECIPES[arguments.model], seed=arguments.seed)
    log_df = training.get_training_log(
        OutputFolder(spark, arguments.output), recipe
    ).read()
    log_df.orderBy("boost_round", "fold").show(_MAX_DISPLAY_ROWS)


def _importance(spark: SparkSession, arguments: Arguments) -> None:
    """Show which features the saved fold models rely on; give the settings that trained them."""
    output = OutputFolder(spark, arguments.output)
    report_df = importance.compute_permutation_importance(
        output, _build_recipe(arguments)
    )
    report_df.orderBy("importance", ascending=False).show(
        _MAX_DISPLAY_ROWS, truncate=False
    )


def _score(spark: SparkSession, arguments: Arguments) -> None:
    """Score the test model table with saved fold models."""
    recipe = replace(RECIPES[arguments.model], seed=arguments.seed)
    output = OutputFolder(spark, arguments.output)
    training.score_test_table(output, recipe, hard_labels=arguments.hard_labels)


def _blend(spark: SparkSession, arguments: Arguments) -> None:
    """Average the written predictions of several models into one submission."""
    recipes = [replace(RECIPES[name], seed=arguments.seed) for name in arguments.models]
    training.blend_predictions(OutputFolder(spark, arguments.output), recipes)


def _submit(spark: SparkSession, arguments: Arguments) -> None:
    """Go from the raw tables to a submission file."""
    output = OutputFolder(spark, arguments.output)
    feature_set = _resolve_feature_set(spark, arguments)
    training.make_submission(
        arguments.data, output, _build_recipe(arguments), feature_set
    )


def _stream(spark: SparkSession, arguments: Arguments) -> None:
    """Run a streaming job on the files of an inbox, resuming from its checkpoint."""
    job_cls = STREAM_JOBS[arguments.job]
    if job_cls is CustomerScores:
        training_output = OutputFolder(
            spark, _get_required_argument(arguments, "trained")
        )
        recipe = replace(RECIPES[arguments.model], seed=arguments.seed)
        job = job_cls(
            spark,
            arguments.folder,
            training.get_model_store(training_output).load(recipe),
        )
    else:
        job = job_cls(spark, arguments.folder)
    if job_cls is CorrectedTotals and not job.totals.exists():
        job.load(
            read_input(
                spark, _get_required_argument(arguments, "data"), TRAIN.statements
            )
        )
    trigger_args = arguments.files_per_batch, arguments.every
    job.start(arguments.inbox, *trigger_args, arguments.partitions).awaitTermination()


def _query(spark: SparkSession, arguments: Arguments) -> None:
    """Run a ready-made query, and show or save its result."""
    result_df = QUERIES[arguments.name](spark, arguments.data)
    if arguments.save:
        result_df.write.parquet(arguments.save)
    else:
        result_df.show()


def _resolve_feature_set(
    spark: SparkSession, arguments: Arguments, split: Split = TRAIN
) -> FeatureSet:
    layout = CARD_STATEMENTS
    if arguments.all_measures:
        raw_df = read_input(spark, arguments.data, split.statements)
        layout = layout.with_measures_from(raw_df.columns)
    return replace(_parse_feature_options(arguments), layout=layout)


def _parse_feature_options(arguments: Arguments) -> FeatureSet:
    list_options = (
        "numeric_statistics",
        "categorical_statistics",
        "smoothed_columns",
        "half_lives",
    )
    overrides = {
        name: getattr(arguments, name)
        for name in list_options
        if getattr(arguments, name)
    }
    block_flags = {"smoothing": bool(arguments.smoothed_columns)} | dict.fromkeys(
        arguments.add, True
    )
    return replace(DEFAULT_FEATURE_SET, **block_flags, **overrides)


def _build_recipe(arguments: Arguments) -> Recipe:
    overrides = {
        name: getattr(arguments, name)
        for name in ("rounds", "patience", "rows_per_task")
    }
    recipe = replace(RECIPES[arguments.model], seed=arguments.seed)
    return recipe.using(
        **{name: value for name, value in overrides.items() if value is not None}
    )


def _get_required_argument(arguments: Arguments, name: str) -> str:
    if getattr(arguments, name) is None:
        raise SystemExit(f"the {arguments.job} job needs --{name}")
    return getattr(arguments, name)


_ARGUMENTS = {
    "data": {"help": "folder of input tables"},
    "output": {"help": "folder for tables, models and predictions"},
    "source": {"help": "Parquet file or folder"},
    "spine": {"help": "labels or submission template, as CSV or Parquet"},
    "destination": {"help": "new table, such as DATA/train_statements.parquet"},
    "table": {
        "help": "path within the folder, such as archive or quarantine/statement_feed"
    },
    "models": {"nargs": "+", "choices": RECIPES},
    "job": {"choices": STREAM_JOBS},
    "inbox": {"help": "folder in which Parquet files arrive"},
    "folder": {"help": "folder for the job's tables and checkpoint"},
    "name": {"choices": QUERIES, "metavar": "name", "help": "one of %(choices)s"},
    "--split": {"choices": SPLITS, "default": TRAIN.name},
    "--sample": {
        "type": float,
        "nargs": "?",
        "const": Sample.ratio,
        "help": "share of customers",
    },
    "--seed": {"type": int, "default": SEED},
    "--add": {
        "nargs": "+",
        "choices": OPTIONAL_BLOCKS,
        "default": [],
        "help": "optional blocks",
    },
    "--numeric-statistics": {"nargs": "+", "help": "instead of min max mean"},
    "--categorical-statistics": {
        "nargs": "+",
        "help": "instead of count first nunique",
    },
    "--smoothed-columns": {
        "nargs": "+",
        "help": "smooth these instead of the spend measures",
    },
    "--half-lives": {"nargs": "+", "type": float, "help": "instead of 2 4"},
    "--blocks": {"help": "any folder with df_*.csv and *.parquet blocks"},
    "--spine": {"help": "labels or template, instead of those in the block folder"},
    "--types": {
        "nargs": 2,
        "action": "append",
        "default": [],
        "metavar": ("BLOCK", "TYPES"),
        "help": "column types of a CSV block, such as: codes 'code string, n bigint'",
    },
    "--rows-per-task": {"type": int, "help": "training rows per partition"},
    "--report-every": {
        "type": int,
        "default": ROUNDS_PER_REPORT,
        "help": "rounds between reports",
    },
    "--pause-after": {
        "type": int,
        "help": "stop after this report; a new start continues",
    },
    "--curve-every": {
        "type": int,
        "help": "afterwards, give loss and metric every so many rounds",
    },
    "--afresh": {
        "action": "store_true",
        "help": "run the whole build on the merged statements",
    },
    "--all-measures": {
        "action": "store_true",
        "help": "treat every unlisted column as a measure",
    },
    "--no-blocks": {"action": "store_true", "help": "don't export the feature blocks"},
    "--label-files": {
        "action": "store_true",
        "help": "merge the later label files too",
    },
    "--partitions": {
        "type": int,
        "help": "partitions of the state, fixed by the first start",
    },
    "--model": {"choices": RECIPES, "default": SUBSAMPLED.name},
    "--rounds": {
        "type": int,
        "help": "boosting rounds, instead of the model's full number",
    },
    "--patience": {
        "type": int,
        "help": "stop after this many rounds without a lower loss",
    },
    "--hard-labels": {
        "action": "store_true",
        "help": "write 0/1 labels, not probabilities",
    },
    "--every": {
        "help": "keep running, with a batch every such interval, such as '1 minute'"
    },
    "--files-per-batch": {"type": int},
    "--data": {"help": "folder with the statements that corrected-totals starts from"},
    "--trained": {"help": "output folder with the models that customer-scores applies"},
    "--save": {"help": "new folder for the result as Parquet"},
}

_FEATURE_OPTIONS = "--add --numeric-statistics --categorical-statistics --smoothed-columns --half-lives"
_RECIPE_OPTIONS = "--model --rounds --patience --rows-per-task --seed"

_COMMANDS = {
    "import": (_import, "source destination"),
    "build": (
        _build,
        f"data output --split --sample --seed {_FEATURE_OPTIONS} --all-measures --no-blocks",
    ),
    "build-from-files": (
        _build_from_files,
        f"source spine output --split {_FEATURE_OPTIONS}",
    ),
    "assemble": (_assemble, "output --split --blocks --spine --types"),
    "export": (_export, "output destination --split"),
    "refresh": (
        _refresh,
        f"data output --label-files --afresh {_FEATURE_OPTIONS} --all-measures",
    ),
    "check": (_check, "output"),
    "drift": (_drift, "output"),
    "superseded": (_superseded, "output"),
    "compact": (_compact, "output table"),
    "train": (
        _train,
        f"output {_RECIPE_OPTIONS} --hard-labels --report-every --pause-after --curve-every",
    ),
    "log": (_log, "output --model --seed"),
    "importance": (_importance, f"output {_RECIPE_OPTIONS}"),
    "score": (_score, "output --model --seed --hard-labels"),
    "blend": (_blend, "output models --seed"),
    "submit": (
        _submit,
        f"data output {_RECIPE_OPTIONS} {_FEATURE_OPTIONS} --all-measures",
    ),
    "stream": (
        _stream,
        "job inbox folder --every --files-per-batch --partitions --data --trained --model --seed",
    ),
    "query": (_query, "name data --save"),
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="riskpanel")
    parser.add_argument(
        "--quiet", action="store_true", help="skip previews and reports in the log"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (handler, argument_names) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for argument in argument_names.split():
            subparser.add_argument(argument, **_ARGUMENTS[argument])
    return parser
