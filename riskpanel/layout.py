"""Names and roles of the columns in a statement table."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

CUSTOMER = "customer_id"
DATE = "s_2"
STATEMENT = "statement_id"
TARGET = "target"
PREDICTION = "prediction"

STATEMENT_KEYS = (STATEMENT, CUSTOMER, DATE)

# Spark does not guarantee row order, so sort each history by date, breaking ties by statement ID.
HISTORY_ORDER = (DATE, STATEMENT)

# Distinguishes "not enough history to compute this value" from a missing value.
SHORT_HISTORY_SENTINEL = -127


@dataclass(frozen=True)
class Family:
    """A group of columns that share a name prefix, and the feature name for their sum."""

    name: str
    prefix: str
    total: str

    def among(self, columns: Iterable[str]) -> list[str]:
        """Return the columns that match this family's prefix."""
        return [column for column in columns if column.startswith(self.prefix)]


@dataclass(frozen=True)
class Layout:
    """The role of every value column. Names are plain lowercase identifiers.

    Attributes:
        measures: numeric columns to aggregate.
        categoricals: categorical columns; strings if in ``text_categoricals``, otherwise integers.
        retired: deprecated columns that are still in the source but are dropped at ingestion.
        families: groups of columns by name prefix.
        pair_measures: measures from which each of ``pair_payments`` is subtracted.
    """

    measures: tuple[str, ...]
    categoricals: tuple[str, ...] = ()
    text_categoricals: tuple[str, ...] = ()
    retired: tuple[str, ...] = ()
    families: tuple[Family, ...] = ()
    pair_measures: tuple[str, ...] = ()
    pair_payments: tuple[str, ...] = ()

    @property
    def values(self) -> tuple[str, ...]:
        """The measure and categorical column names."""
        return self.measures + self.categoricals

    @property
    def raw_types(self) -> dict[str, str]:
        """The raw statement schema, as a mapping from column name to SQL type."""
        return {
            STATEMENT: "bigint",
            CUSTOMER: "string",
            DATE: "string",
            **dict.fromkeys(self.measures, "float"),
            **{
                c: "string" if c in self.text_categoricals else "int"
                for c in self.categoricals
            },
            **dict.fromkeys(self.retired, "float"),
        }

    def role(self, column: str) -> str:
        """Return a value column's role: ``measure``, ``categorical`` or ``retired``."""
        if column in self.retired:
            return "retired"
        return "categorical" if column in self.categoricals else "measure"

    def family_measures(self, name: str) -> list[str]:
        """Return the measure columns in the named family."""
        return {family.name: family for family in self.families}[name].among(
            self.measures
        )

    def with_retired_as_measures(self) -> Layout:
        """Return a copy that treats the retired columns as measures, for analysis."""
        measures = tuple(dict.fromkeys(self.measures + self.retired))
        return replace(self, measures=measures, retired=())

    def with_measures_from(self, columns: Iterable[str]) -> Layout:
        """Return a copy whose measures are the given columns that have no other role."""
        non_measures = {*STATEMENT_KEYS, *self.categoricals, *self.retired}
        names = (column.lower() for column in columns)
        return replace(
            self, measures=tuple(name for name in names if name not in non_measures)
        )


# Column layout of the monthly card statement tables.
CARD_STATEMENTS = Layout(
    measures=tuple(
        "p_2 p_3 p_4 b_2 b_3 b_11 b_14 b_17 d_39 d_41 d_42 d_48 d_131 "
        "s_3 s_5 s_16 s_23 r_1 r_2 r_3".split()
    ),
    categoricals=tuple(
        "b_30 b_38 d_63 d_64 d_66 d_68 d_114 d_116 d_117 d_120 d_126".split()
    ),
    text_categoricals=("d_63", "d_64"),
    retired=tuple("d_88 d_110 b_39 d_73 b_42 d_77 d_139 d_141 d_143 b_1".split()),
    families=(
        Family("balance", "b_", "balance_sum"),
        Family("delinquency", "d_", "delinquent_sum"),
        Family("spend", "s_", "spend_sum"),
        Family("payment", "p_", "payment_sum"),
        Family("risk", "r_", "risk_sum"),
    ),
    pair_measures=("b_11", "b_14", "b_17", "d_39", "d_131", "s_16", "s_23"),
    pair_payments=("p_2", "p_3"),
)


def require_columns(df: DataFrame, columns: Iterable[str]) -> None:
    """Raise a ``ValueError`` listing any required columns that are missing from ``df``."""
    existing_columns = {column.lower() for column in df.columns}
    missing_columns = [
        column
        for column in dict.fromkeys(columns)
        if column.lower() not in existing_columns
    ]
    if missing_columns:
        raise ValueError(f"absent columns: {', '.join(missing_columns)}")
