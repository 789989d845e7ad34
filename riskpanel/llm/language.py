"""Language identification by rank-order profiles (Cavnar and Trenkle, 1994).

A profile lists the most frequent n-grams of one to three characters by descending frequency, with
ties broken alphabetically. N-grams come from the lower-cased runs of letters, each padded with a
space on both sides. A text is assigned the language whose profile has the smallest out-of-place
distance to its own.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass, field
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskpanel.functions.compose import unique_column_name
from riskpanel.llm.documents import TEXT
from riskpanel.llm.tasks import apply_text_udf, map_slices
from riskpanel.llm.texts import as_list
from riskpanel.operators.ordering import top_n_per_group

log = logging.getLogger(__name__)

UNDETERMINED = "und"

# A column with more labels cannot be a language column. Also bounds the collect and broadcast size.
MAX_LANGUAGES = 2_000

# A language's score threshold is a low quantile of its held-out scores, multiplied by the margin.
# The quantile ignores noisy labelled documents, and the margin keeps unusual but clean texts.
_WEAKEST_SHARE, _MARGIN = 0.05, 0.5
# Threshold multiplier for mixed-language texts, since two profiles match more n-grams by chance.
_MIXED_LANGUAGE_FACTOR = 1.5
_HOLDOUT_MODULUS = 4
# Without held-out documents, only texts in another script can safely be rejected.
_UNCALIBRATED_SCORE = 0.1

_BLOCK_CHARS = 2**18
_CHAR_BITS = 21
_SPACE = ord(" ")


@dataclass(frozen=True)
class LanguageProfiles:
    """The profiles of all languages, as one entry per language and n-gram, sorted by n-gram.

    ``min_scores`` maps each language to the minimum score required to accept a text as that language.
    """

    languages: list[str]
    size: int
    grams: np.ndarray
    language: np.ndarray
    rank: np.ndarray
    min_scores: dict[str, float] = field(default_factory=dict)

    def closest(self, text: str) -> tuple[str, float]:
        """Return the nearest language and its score, ``1 - distance / maximum possible distance``."""
        ngrams, counts = count_ngrams(text)
        if not len(ngrams) or not self.languages:
            return UNDETERMINED, 0.0
        language_ids, _, similarities = self._earnings(ngrams, counts)
        totals = np.bincount(language_ids, similarities, len(self.languages))
        best = totals.argmax()
        return self.languages[best], totals[best] / (
            self.size * min(len(ngrams), self.size)
        )

    def min_score(self, language: str) -> float:
        """Return a language's threshold, or the lowest known one if it has no held-out documents."""
        fallback = min(self.min_scores.values(), default=_UNCALIBRATED_SCORE)
        return self.min_scores.get(language, fallback)

    def knows(self, text: str, min_score: float | None = None) -> bool:
        """Check that a text is in one or two trained languages, or reaches ``min_score`` if given."""
        if not self.languages:
            return len(count_ngrams(text)[0]) > 0
        language, score = self.closest(text)
        if language == UNDETERMINED:
            return False
        if min_score is not None:
            return score >= min_score
        threshold = self.min_score(language)
        return (
            score >= threshold
            or self._mixed_score(text) >= _MIXED_LANGUAGE_FACTOR * threshold
        )

    def _mixed_score(self, text: str) -> float:
        """Score a text by each n-gram's better match in the nearest or the best second language."""
        ngrams, counts = count_ngrams(text)
        language_ids, text_ranks, similarities = self._earnings(ngrams, counts)
        scores = np.zeros((len(self.languages), min(len(ngrams), self.size)))
        scores[language_ids, text_ranks] = similarities / self.size
        return (
            np.maximum(scores, scores[scores.sum(axis=1).argmax()]).mean(axis=1).max()
        )

    def _earnings(
        self, ngrams: np.ndarray, counts: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the language index, rank in the text and similarity per matching profile entry."""
        text_ranks = np.empty(len(ngrams), np.int64)
        text_ranks[np.argsort(-counts, kind="stable")] = np.arange(len(ngrams))
        is_top_ranked = text_ranks < self.size
        ngrams = ngrams[is_top_ranked]
        text_ranks = text_ranks[is_top_ranked]

        starts = self.grams.searchsorted(ngrams)
        match_counts = self.grams.searchsorted(ngrams, "right") - starts
        entries = np.repeat(
            starts - match_counts.cumsum() + match_counts, match_counts
        ) + np.arange(match_counts.sum())
        # An n-gram missing from a profile has the maximum distance, ``size``, so it contributes 0.
        similarities = self.size - np.abs(
            self.rank[entries] - text_ranks.repeat(match_counts)
        )
        return self.language[entries], text_ranks.repeat(match_counts), similarities


def train_profiles(
    docs: DataFrame, label_col: str = "lang", size: int = 600, calibrate: bool = True
) -> LanguageProfiles:
    """Count the n-grams of all labelled documents and keep the top ``size`` per language.

    Rows with a null label or no letters are ignored, and duplicate rows each count. Counts are
    pre-aggregated within tasks and shuffled by language and n-gram, so a dominant language does not
    become a hot key. ``calibrate`` also fits the score thresholds, which only
    ``keep_known_languages`` needs.
    """
    labelled = docs.select(F.col(label_col).cast("string").alias("lang"), TEXT).dropna(
        subset="lang"
    )
    partial_counts = map_slices(
        labelled, _count_by_language, "lang string, gram long, n long"
    )
    totals = partial_counts.groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    top_ngrams = top_n_per_group(totals, ["lang"], [F.desc("n"), "gram"], size, "place")
    entries = top_ngrams.limit(MAX_LANGUAGES * size + 1).toArrow().sort_by("gram")
    languages, language_ids = np.unique(entries["lang"].to_numpy(), return_inverse=True)
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"{label_col} holds more than {MAX_LANGUAGES} languages")
    ngrams = entries["gram"].to_numpy()
    ranks = entries["place"].to_numpy() - 1
    min_scores = _calibrate_min_scores(labelled, size) if calibrate else {}
    return LanguageProfiles(
        languages.tolist(), size, ngrams, language_ids, ranks, min_scores
    )


def identify_languages(docs: DataFrame, profiles: LanguageProfiles) -> DataFrame:
    """Add ``lang_pred`` and a ``score`` from 0 to 1, replacing existing columns with these names.

    Texts are never truncated. A text that is null or has no letters gets ``und`` with score 0, as
    does every text if there are no profiles. Ties go to the alphabetically first language.
    Duplicate rows are preserved, and empty input gives empty output. No shuffle is required.
    """
    prediction_col = unique_column_name(docs, "found")
    columns = {name: F.col(prediction_col)[name] for name in ("lang_pred", "score")}
    predictions = docs.withColumn(
        prediction_col, _nearest_language_column(docs.sparkSession, profiles)
    )
    return predictions.withColumns(columns).drop(prediction_col)


def keep_known_languages(
    docs: DataFrame, profiles: LanguageProfiles, min_score: float | None = None
) -> DataFrame:
    """Drop rows that are ``und`` or match no profile, leaving all columns unchanged.

    A text must reach the threshold of its nearest language, unless it mixes two trained languages.
    If ``min_score`` is given, it overrides both rules. If there are no profiles to compare against,
    a warning is logged and every text containing a letter is kept.
    """
    if not profiles.languages:
        log.warning(
            "no language was learned, so only texts without a letter are dropped"
        )
    is_known_col = unique_column_name(docs, "found")
    spark = docs.sparkSession
    broadcast_profiles = spark.sparkContext.broadcast(profiles)

    def is_known_language(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                bool(broadcast_profiles.value.knows(text, min_score))
                for text in as_list(texts)
            ]
        )

    return (
        docs.withColumn(
            is_known_col, apply_text_udf(spark, is_known_language, "boolean")
        )
        .filter(is_known_col)
        .drop(is_known_col)
    )


def count_ngrams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return a text's distinct n-grams, as integers that sort alphabetically, and their counts."""
    padded = f" {text.lower()} "
    ngrams, counts = _count_block_ngrams(padded[: _BLOCK_CHARS + 2])
    for start in range(_BLOCK_CHARS, len(padded) - 2, _BLOCK_CHARS):
        block_ngrams, block_counts = _count_block_ngrams(
            padded[start : start + _BLOCK_CHARS + 2]
        )
        ngrams, inverse = np.unique(
            np.concatenate([ngrams, block_ngrams]), return_inverse=True
        )
        counts = np.bincount(inverse, np.concatenate([counts, block_counts])).astype(
            np.int64
        )
    return ngrams, counts


def _count_block_ngrams(block: str) -> tuple[np.ndarray, np.ndarray]:
    """Count the n-grams around each letter; the first and last character are only context."""
    code_points = _letter_lookup_table().take(
        np.frombuffer(block.encode("utf-32-le"), np.uint32)
    )
    positions = np.flatnonzero(code_points[1:-1] != _SPACE)
    before = code_points[positions]
    letter = code_points[positions + 1]
    after = code_points[positions + 2]
    unigrams = letter << 2 * _CHAR_BITS
    bigrams = before << 2 * _CHAR_BITS | letter << _CHAR_BITS
    word_end_bigrams = unigrams[after == _SPACE] | _SPACE << _CHAR_BITS
    return np.unique(
        np.concatenate([unigrams, bigrams, word_end_bigrams, bigrams | after]),
        return_counts=True,
    )


@cache
def _letter_lookup_table() -> np.ndarray:
    code_points = np.arange(0x110000, dtype=np.uint32)
    return np.where(
        np.char.isalpha(code_points.view("U1")), code_points, _SPACE
    ).astype(np.int64)


def _count_by_language(batch: pa.RecordBatch) -> pa.RecordBatch:
    count_batches = []
    for language in batch["lang"].unique():
        texts = batch[TEXT].filter(pc.equal(batch["lang"], language))
        ngrams, counts = count_ngrams(" ".join(as_list(texts)))
        columns = {
            "lang": pa.repeat(language, len(ngrams)),
            "gram": ngrams,
            "n": counts,
        }
        count_batches.append(pa.record_batch(columns))
    return pa.concat_batches(count_batches)


def _calibrate_min_scores(labelled: DataFrame, size: int) -> dict[str, float]:
    """Fit each language's threshold by scoring held-out texts against profiles trained on the rest.

    The split is by text hash, so duplicates cannot leak between the training and held-out sets.
    """
    is_held_out = F.pmod(F.xxhash64(TEXT), F.lit(_HOLDOUT_MODULUS)) == 0
    profiles = train_profiles(labelled.filter(~is_held_out), size=size, calibrate=False)
    correct_predictions = identify_languages(
        labelled.filter(is_held_out), profiles
    ).filter("lang = lang_pred")
    # Rounding limits the collected histogram to about a hundred bins per language.
    rounded = correct_predictions.filter("score > 0").select(
        "lang", F.round("score", 2).alias("score")
    )
    histogram_agg = F.sort_array(F.collect_list(F.struct("score", "count")))
    histograms = (
        rounded.groupBy("lang", "score")
        .count()
        .groupBy("lang")
        .agg(histogram_agg)
        .collect()
    )
    return {
        language: _MARGIN * _low_quantile_score(*zip(*bins))
        for language, bins in histograms
    }


def _low_quantile_score(scores: tuple[float, ...], counts: tuple[int, ...]) -> float:
    """Return the ``_WEAKEST_SHARE`` quantile, rounding the rank up so one outlier cannot set it."""
    rank = np.ceil(_WEAKEST_SHARE * (sum(counts) - 1))
    return scores[np.cumsum(counts).searchsorted(rank, "right")]


def _nearest_language_column(spark: SparkSession, profiles: LanguageProfiles) -> Column:
    broadcast_profiles = spark.sparkContext.broadcast(profiles)

    def predict_languages(texts: pa.Array) -> pa.Array:
        languages, scores = zip(*map(broadcast_profiles.value.closest, as_list(texts)))
        return pa.StructArray.from_arrays([languages, scores], ["lang_pred", "score"])

    return apply_text_udf(spark, predict_languages, "lang_pred string, score double")
