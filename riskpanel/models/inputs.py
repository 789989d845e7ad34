"""Encode a model table as numeric features for training and scoring."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskpanel.functions.compose import label_at, quoted, text_literal
from riskpanel.layout import CUSTOMER, TARGET, require_columns
from riskpanel.operators.ordering import ROW_NUMBER, with_window_aggregates
from riskpanel.operators.reshape import get_feature_types
from riskpanel.operators.sampling import with_stratified_folds
from riskpanel.operators.skew import lookup_join, disable_broadcast
from riskpanel.session import run_concurrently
from riskpanel.sources.files import Folder
from riskpanel.sources.scratch import materialize

INPUTS_COL = "inputs"
FOLD_COL = "fold"

# MLlib trees don't support missing values. A sentinel below all real values lets a split isolate them.
MISSING_SENTINEL = -1e300

# Categories are indexed from 1 by ascending frequency, so unseen values sort next to rare ones.
UNSEEN_CODE = 0

_CODES_SCHEMA = "feature string, text string, code double"


def to_sized_vector(values: Column, size: int, name: str = INPUTS_COL) -> Column:
    """Convert an array to a vector with size metadata, so MLlib needs no job to infer the size."""
    return array_to_vector(values).alias(
        name, metadata={"ml_attr": {"num_attrs": size}}
    )


@dataclass(frozen=True)
class FeatureEncoder:
    """Numeric and string feature names, with an ordinal code for each category seen in training.

    The codes are stored in a DataFrame rather than a ``StringIndexer``: the cardinality of
    free-text values grows with the data, so they cannot be collected to the driver.
    """

    numbers: list[str]
    texts: list[str]
    codes: DataFrame

    @property
    def features(self) -> list[str]:
        """All feature names, in feature vector order."""
        return self.numbers + self.texts

    @classmethod
    def fit(cls, df: DataFrame) -> FeatureEncoder:
        """Treat all columns except customer and label as features, and index the string values."""
        feature_types = get_feature_types(df)
        string_cols = [
            name for name, dtype in feature_types.items() if dtype == "string"
        ]
        map_args = ", ".join(
            f"{text_literal(name)}, {quoted(name)}" for name in string_cols
        )
        unpivot_sql = (
            f"explode(cast(map({map_args}) AS map<string, string>)) AS (feature, text)"
        )
        counts_df = (
            df.selectExpr(unpivot_sql).dropna().groupBy("feature", "text").count()
        )
        indexed_df = with_window_aggregates(
            counts_df, ["feature"], ["count", "text"], {"code": ROW_NUMBER}
        )
        codes_df = materialize(
            indexed_df.selectExpr("feature", "text", "double(code) AS code")
        )
        return cls(
            [name for name in feature_types if name not in string_cols],
            string_cols,
            codes_df,
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> FeatureEncoder:
        """Load an encoder written by ``save``."""
        feature_names = Folder(spark, path).read_json("features.json")
        return cls(
            **feature_names,
            codes=spark.read.schema(_CODES_SCHEMA).parquet(f"{path}/text_codes"),
        )

    def save(self, path: str) -> None:
        """Write the feature names and category codes to a directory."""
        self.codes.write.parquet(f"{path}/text_codes")
        feature_names = {"numbers": self.numbers, "texts": self.texts}
        Folder(self.codes.sparkSession, path).write_json("features.json", feature_names)

    def arrays(self, df: DataFrame, keep_cols: Sequence[str] = ()) -> DataFrame:
        """Return the customer, ``keep_cols`` and ``inputs`` as an array, which suffices for scoring."""
        return self._arrays(df, keep_cols, missing=str(MISSING_SENTINEL))

    def vectors(self, df: DataFrame, keep_cols: Sequence[str] = ()) -> DataFrame:
        """Return the customer, ``keep_cols`` and ``inputs`` as an MLlib vector."""
        arrays_df = self.arrays(df, keep_cols)
        return arrays_df.select(
            CUSTOMER, *keep_cols, to_sized_vector(F.col(INPUTS_COL), len(self.features))
        )

    def by_feature(self, df: DataFrame, keep_cols: Sequence[str] = ()) -> DataFrame:
        """Unpivot the inputs for inspection to one row per customer and feature, preserving nulls."""
        exploded_df = self._arrays(df, keep_cols, missing="NULL").selectExpr(
            CUSTOMER, *keep_cols, f"posexplode({INPUTS_COL}) AS (_place, _value)"
        )
        return exploded_df.selectExpr(
            CUSTOMER,
            f"{label_at(self.features, '_place')} AS feature_name",
            *keep_cols,
            "_place + 1 AS feature_no",
            f"if(_place < {len(self.numbers)}, _value, NULL) AS number_value",
            f"if(_place < {len(self.numbers)}, NULL, _value) AS text_code",
        )

    def _arrays(
        self, df: DataFrame, keep_cols: Sequence[str], missing: str
    ) -> DataFrame:
        require_columns(df, self.features)
        numeric_sql = ", ".join(
            f"coalesce(nanvl(double({quoted(name)}), NULL), {missing})"
            for name in self.numbers
        )
        string_exprs = [
            f"{quoted(name)} AS _text_{i}" for i, name in enumerate(self.texts)
        ]
        encoded_df = df.selectExpr(
            CUSTOMER, *keep_cols, *string_exprs, f"array({numeric_sql}) AS {INPUTS_COL}"
        )
        for i, name in enumerate(self.texts):
            feature_codes_df = self.codes.filter(F.col("feature") == name)
            lookup_df = feature_codes_df.selectExpr(
                f"text AS _text_{i}", f"code AS _code_{i}"
            )
            encoded_df = lookup_join(encoded_df, lookup_df, [f"_text_{i}"], "left")
        codes_sql = ", ".join(
            f"if(_text_{i} IS NULL, {missing}, coalesce(_code_{i}, {UNSEEN_CODE}))"
            for i in range(len(string_exprs))
        )
        return encoded_df.selectExpr(
            CUSTOMER,
            *keep_cols,
            f"concat({INPUTS_COL}, array({codes_sql})) AS {INPUTS_COL}",
        )


@dataclass(frozen=True)
class TrainingSet:
    """Training rows (customer, target, ``fold`` and ``inputs``) with a content fingerprint."""

    rows: DataFrame
    encoder: FeatureEncoder
    row_count: int
    positives: int
    fingerprint: int

    def fitted_on(self, fold: int) -> DataFrame:
        """Return the training split for a fold."""
        return self.rows.filter(F.col(FOLD_COL) != fold)

    def held_out(self, fold: int) -> DataFrame:
        """Return the validation split for a fold."""
        return self.rows.filter(F.col(FOLD_COL) == fold)


def filter_labelled(df: DataFrame) -> DataFrame:
    """Return the rows with a non-null label."""
    return df.filter(F.col(TARGET).isNotNull())


def build_training_set(
    df: DataFrame,
    folds: int,
    seed: int,
    persist_fn: Callable[[DataFrame], DataFrame] = materialize,
) -> TrainingSet:
    """Encode the labelled rows, assign stratified folds and materialize the result for reuse."""
    spark, df = df.sparkSession, filter_labelled(df)
    row_count, positives = df.selectExpr("count(1)", f"count_if({TARGET} = 1)").first()
    if not 2 <= folds <= row_count:
        raise ValueError(f"cannot make {folds} folds of {row_count} labelled customers")
    labels_df = df.select(CUSTOMER, TARGET)
    encoder, folds_df = run_concurrently(
        spark,
        [
            lambda: FeatureEncoder.fit(df),
            lambda: with_stratified_folds(labels_df, {FOLD_COL: folds}, seed),
        ],
    )
    training_df = persist_fn(
        disable_broadcast(folds_df).join(encoder.vectors(df), CUSTOMER)
    )
    fingerprint = training_df.select(
        F.bit_xor(F.xxhash64(*training_df.columns))
    ).first()[0]
    return TrainingSet(training_df, encoder, row_count, positives, fingerprint)
