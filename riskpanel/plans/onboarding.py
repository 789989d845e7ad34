"""Ingest statement files that rely on row order instead of a record ID."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from riskpanel.functions.compose import to_select_exprs, quoted
from riskpanel.layout import (
    CARD_STATEMENTS,
    CUSTOMER,
    DATE,
    STATEMENT,
    Layout,
    require_columns,
)
from riskpanel.operators.ordering import ROW_NUMBER, with_window_aggregates
from riskpanel.plans.feature_build import (
    DEFAULT_FEATURE_SET,
    FeatureSet,
    build_model_table_from,
)
from riskpanel.plans.outputs import OutputFolder
from riskpanel.sources.inputs import TRAIN, Split

FILE_NAME_COL = "file_name"
ROW_NO_COL = "row_no"


def read_numbered_statements(
    spark: SparkSession, source: str, layout: Layout = CARD_STATEMENTS
) -> DataFrame:
    """Read the source files and assign each row a sequential, zero-based ``statement_id``.

    Rows are ordered by ``file_name``, then ``row_no``, taken from Parquet file metadata if the
    table lacks those columns. All other columns are kept, with lowercase names and NaN replaced by
    null. Invalid and duplicate rows are also kept. A timestamp in the date column is cast to date,
    and categoricals are cast to their declared types. The customer and date columns are required.
    """
    raw = spark.read.parquet(source)
    require_columns(raw, [CUSTOMER, DATE])
    dtypes = {name.lower(): dtype for name, dtype in raw.dtypes}
    if STATEMENT in dtypes:
        raise ValueError(f"{source} already has a {STATEMENT}")
    if {FILE_NAME_COL, ROW_NO_COL} <= dtypes.keys():
        sort_exprs = {FILE_NAME_COL: FILE_NAME_COL, ROW_NO_COL: ROW_NO_COL}
    else:
        meta_fields = {
            FILE_NAME_COL: "file_name",
            "_folder": "file_path",
            ROW_NO_COL: "row_index",
        }
        sort_exprs = {name: f"_metadata.{field}" for name, field in meta_fields.items()}
    family_cols = (
        name for family in layout.families for name in sorted(family.among(dtypes))
    )
    ordered_cols = dict.fromkeys([*layout.raw_types, *family_cols, *dtypes])
    data_cols = [
        name for name in ordered_cols if name in dtypes and name not in sort_exprs
    ]
    data_exprs = {
        name: _import_column_expr(name, dtypes[name], layout) for name in data_cols
    }
    projected = raw.selectExpr(*to_select_exprs(sort_exprs | data_exprs))
    numbered = with_window_aggregates(
        projected, [], list(sort_exprs), {STATEMENT: ROW_NUMBER}
    )
    return numbered.selectExpr(
        f"{STATEMENT} - 1 AS {STATEMENT}", FILE_NAME_COL, *map(quoted, data_cols)
    )


def import_statements(
    spark: SparkSession, source: str, destination: str, layout: Layout = CARD_STATEMENTS
) -> DataFrame:
    """Write the result of ``read_numbered_statements`` as a new input table and read it back."""
    read_numbered_statements(spark, source, layout).write.parquet(destination)
    return spark.read.parquet(destination)


def build_from_files(
    source: str,
    spine: DataFrame,
    output: OutputFolder,
    split: Split = TRAIN,
    feature_set: FeatureSet = DEFAULT_FEATURE_SET,
) -> DataFrame:
    """Ingest statement files, build a model table from them and return the stored table.

    All columns other than keys, categoricals and retired columns are treated as measures.
    """
    layout = feature_set.layout
    numbered = read_numbered_statements(output.spark, source, layout)
    require_columns(numbered, layout.categoricals + layout.retired)
    raw = output.table(f"imported/{split.statements}").replace(numbered)
    inferred = replace(
        feature_set, layout=layout.with_measures_from(raw.drop(FILE_NAME_COL).columns)
    )
    return build_model_table_from(
        raw, spine, output, split, feature_set=inferred, export_blocks=False
    )


def _import_column_expr(name: str, dtype: str, layout: Layout) -> str:
    expr = quoted(name)
    if name == DATE and dtype.startswith("timestamp"):
        return f"date({expr})"
    if dtype in ("float", "double"):
        expr = f"if(isnan({expr}), NULL, {expr})"
    return (
        f"cast({expr} AS {layout.raw_types[name]})"
        if name in layout.categoricals
        else expr
    )
