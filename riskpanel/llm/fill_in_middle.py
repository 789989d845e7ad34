"""The fill-in-the-middle (FIM) transformation (Bavarian et al., 2022) and its exact inverse.

A text is split at token boundaries into a prefix, a middle and a suffix, and the middle is moved to
the end. A left-to-right model trained on the result learns infilling. All random choices are derived
from the seed and the document id, so reruns and task retries produce the same output.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import permutations, product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskpanel.functions.compose import unique_column_name
from riskpanel.llm.chunk_memo import ChunkedTexts, ChunkCache
from riskpanel.llm.documents import DOC_ID, text_or_empty
from riskpanel.llm.tasks import prepare_session, slice_by_bytes

# Output formats: unchanged, prefix-suffix-middle and suffix-prefix-middle.
PLAIN, PSM, SPM = "plain", "psm", "spm"

_SPLIT_FIELDS = ("n", "prefix_chars", "middle_chars")


@dataclass(frozen=True)
class FimConfig:
    """Sampling and formatting settings for the FIM transformation.

    Attributes:
        percent: the percentage of texts to transform.
        suffix_first_percent: the percentage of transformed texts that use the ``spm`` format.
        markers: the sentinels that precede the prefix, suffix and middle. They must not overlap
            each other or themselves, or adjacent text could be mistaken for the start of a marker.
        memo_bytes: the chunk cache size per task. It does not affect results.
    """

    seed: int = 42
    percent: int = 50
    suffix_first_percent: int = 80
    markers: tuple[str, str, str] = ("<P>", "<S>", "<M>")
    memo_bytes: int = 64 * 2**20

    def __post_init__(self) -> None:
        nested = any(inner in outer for inner, outer in permutations(self.markers, 2))
        pairs = product(self.markers, repeat=2)
        if nested or any(
            b.startswith(a[i:]) for a, b in pairs for i in range(1, len(a))
        ):
            raise ValueError(f"the markers {self.markers} overlap")


def transform(docs: DataFrame, settings: FimConfig = FimConfig()) -> DataFrame:
    """Add the token count ``n``, ``form``, ``prefix_chars``, ``middle_chars`` and ``output``.

    Existing columns with these names are replaced. Both split points are sampled uniformly from the
    ``n + 1`` token boundaries; if they coincide, the middle is empty. Lengths are in code points.
    For the ``plain`` format they are null, and the output is the original text. Null text is
    treated as empty. Empty texts, texts containing a marker and rows with a null id stay plain.

    Texts are never truncated, duplicate rows are preserved and get identical results, and empty
    input gives empty output. No shuffle is required.
    """
    prepare_session(docs.sparkSession)
    text = text_or_empty()
    markers = [F.lit(marker) for marker in settings.markers]
    draws_col, splits_col, form_col = (
        unique_column_name(docs, name) for name in ("_draws", "_cuts", "_form")
    )
    first_draw, second_draw, sample_draw, form_draw = (
        F.col(draws_col)[i] for i in range(4)
    )
    has_marker = (
        text.contains(markers[0])
        | text.contains(markers[1])
        | text.contains(markers[2])
    )
    is_sampled = (text != "") & ~has_marker & (sample_draw % 100 < settings.percent)
    fim_form = F.when(form_draw % 100 < settings.suffix_first_percent, SPM).otherwise(
        PSM
    )
    with_splits = docs.withColumn(
        draws_col, _seeded_random_ints(settings.seed)
    ).withColumns(
        {
            splits_col: _cuts(text, first_draw, second_draw, settings.memo_bytes),
            form_col: F.when(is_sampled, fim_form).otherwise(PLAIN),
        }
    )

    token_count, prefix_chars, middle_chars = (
        F.col(splits_col)[name] for name in _SPLIT_FIELDS
    )
    prefix = markers[0], F.left(text, prefix_chars)
    suffix = markers[1], F.substr(text, prefix_chars + middle_chars + 1)
    middle = markers[2], F.substr(text, prefix_chars + 1, middle_chars)
    output = F.when(F.col(form_col) == PSM, F.concat(*prefix, *suffix, *middle))
    output = output.when(
        F.col(form_col) == SPM, F.concat(*suffix, *prefix, *middle)
    ).otherwise(text)
    new_columns = {
        "n": token_count,
        "form": F.col(form_col),
        "prefix_chars": F.when(F.col(form_col) != PLAIN, prefix_chars),
        "middle_chars": F.when(F.col(form_col) != PLAIN, middle_chars),
        "output": output,
    }
    return with_splits.withColumns(new_columns).drop(draws_col, splits_col, form_col)


def restore_text(
    output: Column, form: Column, settings: FimConfig = FimConfig()
) -> Column:
    """Reconstruct the exact original text from a FIM output and its format."""
    prefix_marker, suffix_marker, middle_marker = settings.markers

    def between(opening: str, closing: str) -> Column:
        return F.substring_index(F.substring_index(output, closing, 1), opening, -1)

    middle = F.substring_index(output, middle_marker, -1)
    return (
        F.when(
            form == PSM,
            F.concat(
                between(prefix_marker, suffix_marker),
                middle,
                between(suffix_marker, middle_marker),
            ),
        )
        .when(
            form == SPM,
            F.concat(
                between(prefix_marker, middle_marker),
                middle,
                between(suffix_marker, prefix_marker),
            ),
        )
        .otherwise(output)
    )


def _seeded_random_ints(seed: int) -> Column:
    """Hash the seed and id into four unsigned 32-bit integers, reproducible with any SHA-256 tool."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col(DOC_ID).cast("string")), 256)
    return F.array(
        *(F.conv(digest.substr(8 * i + 1, 8), 16, 10).cast("long") for i in range(4))
    )


def _cuts(
    text: Column, first_draw: Column, second_draw: Column, cache_bytes: int
) -> Column:
    """Return a text's token count and its prefix and middle lengths for two random draws."""

    def find_splits(
        batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        cache = ChunkCache(cache_bytes)
        for texts, *draws in batches:
            for row_slice in slice_by_bytes(texts):
                chunked = ChunkedTexts(texts[row_slice], cache)
                counts = chunked.token_counts()
                split_points = np.sort(
                    [draw[row_slice].to_numpy() % (counts + 1) for draw in draws],
                    axis=0,
                )
                start, end = map(chunked.chars_of_first, split_points)
                yield pa.StructArray.from_arrays(
                    [counts, start, end - start], _SPLIT_FIELDS
                )

    schema = ", ".join(f"{name} long" for name in _SPLIT_FIELDS)
    # Marked nondeterministic so the optimizer does not copy the UDF into a filter and run it twice.
    split_udf = F.arrow_udf(find_splits, schema).asNondeterministic()
    return split_udf(
        text, F.coalesce(first_draw, F.lit(0)), F.coalesce(second_draw, F.lit(0))
    )
