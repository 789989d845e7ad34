"""Collocation mining: find phrases whose parts occur together far more often than apart.

A phrase that occurs ``a`` times can be split in two at any word boundary. If the parts occur ``l``
and ``r`` times, the split scores a² / (l × r), which is 1 if neither part ever occurs without the
other. A phrase's score is the minimum over its splits.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskpanel.functions.compose import to_aliased_columns
from riskpanel.llm.phrase_counts import PhraseCounts, ShardingConfig, count_phrases
from riskpanel.operators.ordering import top_n_per_group
from riskpanel.operators.skew import disable_broadcast, salted_join
from riskpanel.sources.scratch import materialize, create_scratch_folder, scratch_scope

SCORE_SCALE = 1_000_000

_LANGUAGE_EXPR = "substring_index(path, ' ', 1)"


@dataclass(frozen=True)
class CollocationConfig:
    """Criteria for selecting collocations.

    Candidates have 2 to ``max_words`` words and occur at least ``min_count`` times. A candidate is
    dropped if a longer one contains it and accounts for at least ``nested_percent`` percent of its
    occurrences. Of the rest, the ``top`` highest-scoring phrases per language are returned.
    """

    max_words: int = 3
    min_count: int = 10
    nested_percent: int = 50
    top: int = 2_000

    def __post_init__(self) -> None:
        if self.max_words < 2 or self.min_count < 1:
            raise ValueError(
                "a collocation has at least two words and occurs at least once"
            )


def mine_collocations(
    docs: DataFrame,
    rule: CollocationConfig = CollocationConfig(),
    sharding: ShardingConfig = ShardingConfig(),
) -> DataFrame:
    """Return the top-scoring collocations for each language.

    The output columns are ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` and ``score``.
    ``n`` is the language's word count, and ``score`` is in millionths, rounded down exactly. Ties
    between splits go to the first. Tied phrases are ordered by descending count, then UTF-8 bytes.

    ASCII letters are lower-cased, words are split on spaces and tabs, and no phrase spans a line
    break or any of ``.,;:!?``. Texts are never truncated, and rows are not deduplicated. A null
    text is treated as empty, and a null language as ``und``. Other columns are ignored; empty
    input returns no rows.
    """
    spark = docs.sparkSession
    output_path = f"{create_scratch_folder(spark)}/collocations"
    with scratch_scope():
        counts = count_phrases(docs, rule.max_words, rule.min_count, sharding)
        phrases = materialize(counts.phrases())
        scored = _score_candidates(phrases.filter("words > 1"), counts, rule)
        # Spark only pushes a window limit below the shuffle for small limits, so rank in stages.
        for num_buckets in [counts.ranges, *sharding.strides(counts.ranges)]:
            bucketed = scored.withColumn(
                "heat", F.pmod(F.xxhash64("path"), F.lit(num_buckets))
            )
            order = [F.desc("score"), F.desc("a"), "path"]
            scored = top_n_per_group(
                bucketed, ["lang", "heat"], order, rule.top, "rank"
            )
        totals = phrases.filter("words = 0").selectExpr("path AS lang", "count AS n")
        scored.join(disable_broadcast(totals), "lang").selectExpr(
            "string(unhex(lang)) AS lang",
            "bigint(rank) AS rank",
            "substring(path, length(lang) + 2) AS phrase",
            *"a l r n score".split(),
        ).write.parquet(output_path)
    return spark.read.parquet(output_path)


def split_score_expr(count: str, left: str, right: str) -> str:
    """Build the SQL for a split's score. Decimals keep it exact for counts of up to 16 digits."""
    count, left, right = (
        f"cast({operand} AS decimal(19, 0))" for operand in (count, left, right)
    )
    return f"({SCORE_SCALE} * {count} * {count}) div ({left} * {right})"


def _score_candidates(
    candidates: DataFrame, counts: PhraseCounts, rule: CollocationConfig
) -> DataFrame:
    """Drop nested candidates and return the rest, each with its lowest-scoring split.

    Any longer phrase containing a candidate also contains a one-word extension of it that is at
    least as frequent. The most frequent enclosing phrase is therefore among those that have the
    candidate as the left or right part of a split.
    """
    splits = range(1, rule.max_words)
    part_exprs = {"own": "path"}
    for split in splits:
        part_exprs[f"l_{split}"] = (
            f"if(words > {split}, substring_index(path, ' ', {split + 1}), NULL)"
        )
        suffix_expr = f"concat({_LANGUAGE_EXPR}, ' ', substring_index(path, ' ', {split} - words))"
        part_exprs[f"r_{split}"] = f"if(words > {split}, {suffix_expr}, NULL)"
    explode_expr = (
        f"posexplode(array({', '.join(part_exprs.values())})) AS (slot, part)"
    )
    parts = candidates.selectExpr("path", "count AS a", explode_expr).dropna(
        subset="part"
    )
    lookup_keys = (
        parts.groupBy("part")
        .agg(F.expr("max(if(slot > 0, a, 0))"))
        .toDF("path", "around")
    )
    part_counts = materialize(counts.look_up(lookup_keys)).withColumnRenamed(
        "path", "part"
    )

    agg_exprs = {
        name: f"max(if(slot = {slot}, count, NULL))"
        for slot, name in enumerate(part_exprs)
    }
    agg_exprs["around"] = "max(if(slot = 0, around, NULL))"
    grouped = salted_join(parts, part_counts, ["part"], "inner").groupBy("path", "a")
    score_exprs = (
        f"if(l_{split} IS NULL, NULL, struct({split_score_expr('a', f'l_{split}', f'r_{split}')} AS score, "
        f"{split} AS cut, l_{split} AS l, r_{split} AS r))"
        for split in splits
    )
    return (
        grouped.agg(*to_aliased_columns(agg_exprs))
        .filter(f"around = 0 OR 100 * around < {rule.nested_percent} * a")
        .selectExpr(
            "path", "a", f"array_min(array({', '.join(score_exprs)})) AS weakest"
        )
        .selectExpr(
            f"{_LANGUAGE_EXPR} AS lang",
            "path",
            "a",
            "weakest.l",
            "weakest.r",
            "weakest.score",
        )
    )
