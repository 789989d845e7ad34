"""I/O for CSV with headers: lossless round trips for our files, type inference for external ones."""

from __future__ import annotations

import uuid
from enum import IntFlag, auto

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, NumericType, StructType

from riskpanel.functions.compose import to_select_exprs
from riskpanel.sources.files import Folder
from riskpanel.sources.scratch import materialize

SCHEMA_FILE = "_schema.json"

# Escape quotes by doubling them, as other tools expect. Without the last option, NUL bytes are lost.
_DIALECT = {"header": True, "escape": '"', "charToEscapeQuoteEscaping": '"'}

_GZIP = {"compression": "gzip", "zlib.compress.level": "FOUR"}

_QUOTED_FIELD = r'(?<![^,])"(?:[^"]++|"")*+"(?![^,])'

# Canonical numeric literals: no padding, plus sign, leading zero or type suffix.
_WHOLE = r"\A(0|-?[1-9][0-9]*)\z"
_REAL = r"\A-?((0|[1-9][0-9]*)(\.[0-9]+)?|\.[0-9]+)([eE][-+]?[0-9]+)?\z"
_NOT_FINITE = r"(?i)\A(-?inf(inity)?|nan)\z"

# The JVM would parse a string such as 1d or 2f as a number.
_TYPE_SUFFIX = r"[0-9.][dDfF]\s*\z"


class _CellType(IntFlag):
    """Bit flags for the value types observed in a column."""

    WHOLE = auto()
    BEYOND_DOUBLE = auto()
    REAL = auto()
    TEXT = auto()


def write_csv(rows: DataFrame, path: str, compressed: bool = False) -> None:
    """Write a new CSV folder with a sidecar schema file.

    Nulls are written as empty fields and empty strings as a pair of quotes. With ``compressed``,
    the part files are ``.csv.gz``, which Spark, pandas and DuckDB can read directly.
    """
    rows.write.options(**_DIALECT, **(_GZIP if compressed else {})).csv(
        path, ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False
    )
    Folder(rows.sparkSession, path).write_json(SCHEMA_FILE, rows.schema.jsonValue())


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    multiline: bool = True,
) -> DataFrame:
    """Read CSV with an explicit schema, defaulting to the sidecar written by ``write_csv``.

    Types are never inferred. A header mismatch or a malformed row fails the read. Disable
    ``multiline`` if no field contains a line break, so that Spark can split large files.
    """
    if schema is None:
        folder = Folder(spark, path)
        if not folder.has(SCHEMA_FILE):
            raise ValueError(f"no schema is declared for {path}")
        schema = StructType.fromJson(folder.read_json(SCHEMA_FILE))
    # Spark reads an unquoted empty field as nullValue. With the default (an empty string), quoted
    # empty fields would become null too, so use a random sentinel that won't appear in the data.
    return spark.read.options(**_DIALECT).csv(
        path,
        schema=schema,
        nullValue=uuid.uuid4().hex,
        multiLine=multiline,
        enforceSchema=False,
        mode="FAILFAST",
    )


def read_external_csv(spark: SparkSession, path: str, types: str) -> DataFrame:
    """Read an external CSV, taking column names from its header. The data is parsed only once.

    ``types`` is a DDL schema for any subset of columns, in any order. A value that doesn't match
    its declared type raises an error. Other columns are inferred as ``bigint`` or ``double`` if
    all their values are canonical numeric literals that fit the type, and otherwise remain
    unmodified strings. For example, ``007`` and ``1d`` force a string column, while ``inf`` and
    ``nan`` are numeric. Empty fields are null, quoted or not.
    """
    declared_types = {
        field.name.lower(): field.dataType for field in StructType.fromDDL(types)
    }
    raw_df = _read_as_strings(spark, path)
    names_by_alias = {
        f"cell_{index}": name for index, name in enumerate(raw_df.columns)
    }
    aliased_df = materialize(raw_df.toDF(*names_by_alias))
    flag_exprs = (
        f"bit_or({_cell_type_expr(alias, declared_types.get(name.lower()))})"
        for alias, name in names_by_alias.items()
    )
    cast_exprs = {}
    for (alias, name), type_flags in zip(
        names_by_alias.items(), aliased_df.selectExpr(*flag_exprs).first(), strict=True
    ):
        type_flags = _CellType(type_flags or 0)
        declared_type = declared_types.get(name.lower())
        if declared_type and _CellType.TEXT in type_flags:
            raise ValueError(
                f"{name} in {path} holds values that are no {declared_type.simpleString()}"
            )
        cast_exprs[name] = (
            f"cast({alias} AS {declared_type.simpleString() if declared_type else _infer_column_type(type_flags)})"
        )
    return aliased_df.selectExpr(*to_select_exprs(cast_exprs))


def _read_as_strings(spark: SparkSession, path: str) -> DataFrame:
    """Read all columns as strings. Files remain splittable unless multiline parsing is needed."""
    header_schema = spark.read.options(**_DIALECT).csv(path, multiLine=True).schema
    if not header_schema:
        raise ValueError(f"{path} has no header")
    has_unclosed_quote = F.regexp_replace("value", _QUOTED_FIELD, "").contains('"')
    # Without multiLine, Spark would skip a row whose only field is whitespace.
    multiline = (
        len(header_schema) == 1
        or not spark.read.text(path).where(has_unclosed_quote).isEmpty()
    )
    reader = spark.read.options(**_DIALECT).schema(header_schema)
    return reader.csv(path, multiLine=multiline, enforceSchema=False, mode="FAILFAST")


def _cell_type_expr(column: str, declared_type: DataType | None) -> str:
    """Build a SQL expression that returns each value's ``_CellType`` flag, or null.

    With a declared type, only values that are invalid for that type are flagged.
    """
    if declared_type is not None:
        invalid_expr = f"try_cast({column} AS {declared_type.simpleString()}) IS NULL"
        if isinstance(declared_type, NumericType):
            invalid_expr += f" OR {column} RLIKE r'{_TYPE_SUFFIX}'"
        return f"if({column} IS NOT NULL AND ({invalid_expr}), {_CellType.TEXT}, NULL)"
    return f"""CASE
        WHEN {column} RLIKE r'{_WHOLE}' THEN CASE
            WHEN try_cast({column} AS bigint) IS NULL THEN {_CellType.TEXT}
            WHEN try_cast({column} AS bigint) BETWEEN {-(2**53)} AND {2**53} THEN {_CellType.WHOLE}
            ELSE {_CellType.BEYOND_DOUBLE} END
        WHEN {column} RLIKE r'{_REAL}' AND abs(try_cast({column} AS double)) < double('inf')
            OR {column} RLIKE r'{_NOT_FINITE}' THEN {_CellType.REAL}
        WHEN {column} IS NOT NULL THEN {_CellType.TEXT}
    END"""


def _infer_column_type(type_flags: _CellType) -> str:
    if (
        _CellType.TEXT in type_flags
        or (_CellType.REAL | _CellType.BEYOND_DOUBLE) in type_flags
    ):
        return "string"
    return "bigint" if type_flags and _CellType.REAL not in type_flags else "double"
