"""Incremental token counts that are updated after edits without re-encoding whole documents.

``index_documents`` builds a segment tree per document. Its leaves are short chunks of whole
pre-tokens, and each node stores the character and token counts of its subtree. ``apply_edits``
finds the affected leaves by character offset, re-encodes only those, and propagates the changes up
to the root. The result is itself an index that can be persisted and edited again.

Counts use byte-level BPE with a tiktoken rank file; special tokens are treated as ordinary text.
Both functions preserve all rows, including duplicates, and all columns they do not overwrite.
Neither triggers a shuffle, and empty input produces empty output.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Callable, Iterator
from itertools import batched
from operator import add

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskpanel.functions.compose import unique_column_name
from riskpanel.llm.arrays import lengths_to_offsets, ragged_indices
from riskpanel.llm.documents import TEXT, text_or_empty
from riskpanel.llm.tasks import (
    apply_text_udf,
    broadcast_cached_loader,
    prepare_session,
    slice_by_bytes,
)
from riskpanel.llm.texts import WordCache, as_list, split_pretokens

# Byte-level BPE pre-tokens: contractions, words, numbers, other symbols and whitespace.
PRETOKEN_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

LEAF_PRETOKENS = 16

# tiktoken's regex engine overflows its stack on a million consecutive whitespace characters.
_SAFE_CHARS = 100_000

# The start of whitespace is always a pre-token boundary, regardless of the surrounding text.
_BOUNDARY = re.compile(r"(?<=\S)(?=[ \t\r\n])")

_TREE_SCHEMA = "struct<chars: array<int>, tokens: array<int>>"


class TokenCounter:
    """Counts tokens using the merge ranks from a tiktoken file."""

    def __init__(self, rank_file: bytes):
        lines = map(bytes.split, rank_file.splitlines())
        ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        self._splitting, self._merging = (
            tiktoken.Encoding(
                "ranks", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
            )
            for pattern in (PRETOKEN_PATTERN, r"(?s).+")
        )
        self.count_distinct = WordCache(lambda words: map(self.count, words))

    def count(self, text: str) -> int:
        """Return the number of tokens in ``text``."""
        if len(text) <= _SAFE_CHARS:
            return len(self._splitting.encode_ordinary(text))
        pretokens = regex.findall(PRETOKEN_PATTERN, text)
        return sum(
            len(self._merging.encode_ordinary(pretoken)) for pretoken in pretokens
        )


class SegmentTree:
    """Character and token sums in heap order, with the root at 1 and leaves in the second half."""

    def __init__(self, chars: list[int], tokens: list[int]):
        self.chars = chars
        self.tokens = tokens

    @classmethod
    def over(cls, chars: list[int], tokens: list[int]) -> SegmentTree:
        """Build a tree from per-leaf counts, padded with empty leaves to a power of two."""
        return cls(_build_sum_tree(chars), _build_sum_tree(tokens))

    def locate(self, offset: int) -> tuple[int, int]:
        """Return the index and start of the leaf containing ``offset``, or of the last leaf."""
        chars, node, start = self.chars, 1, 0
        while 2 * node < len(chars):
            node *= 2
            if offset >= start + chars[node] and chars[node + 1]:
                start += chars[node]
                node += 1
        return node, start

    def edit(
        self,
        text: str,
        start: int,
        end: int,
        replacement: str,
        count_fn: Callable[[str], int],
    ) -> int:
        """Update counts for replacing ``text[start:end]``; return the re-encoded character count."""
        # Include one unchanged character on each side to keep the outer leaf boundaries valid.
        first_leaf, first_start = self.locate(start - 1)
        last_leaf, last_start = self.locate(end)
        region = (
            text[first_start:start]
            + replacement
            + text[end : last_start + self.chars[last_leaf]]
        )
        pretokens = _BOUNDARY.split(region)
        n_leaves = last_leaf - first_leaf + 1
        leaf_size = -(-len(pretokens) // n_leaves)
        if leaf_size > 2 * LEAF_PRETOKENS:
            leaf_size = LEAF_PRETOKENS
        leaves = ["".join(chunk) for chunk in batched(pretokens, leaf_size)]
        leaves += [""] * (n_leaves - len(leaves))
        _replace_leaves(self.chars, first_leaf, last_leaf, list(map(len, leaves)))
        _replace_leaves(self.tokens, first_leaf, last_leaf, list(map(count_fn, leaves)))
        return len(region)


def _build_sum_tree(leaves: list[int]) -> list[int]:
    width = 1 << max(len(leaves) - 1, 0).bit_length()
    nodes = level = leaves + [0] * (width - len(leaves))
    while len(level) > 1:
        level = list(map(add, level[::2], level[1::2]))
        nodes = level + nodes
    return [0, *nodes]


def _replace_leaves(
    nodes: list[int], first_leaf: int, last_leaf: int, leaves: list[int]
) -> None:
    """Replace a range of leaves in place, rebuilding the tree only if the new ones do not fit."""
    if len(leaves) > last_leaf - first_leaf + 1:
        nodes[:] = _build_sum_tree(
            nodes[len(nodes) // 2 : first_leaf] + leaves + nodes[last_leaf + 1 :]
        )
        return
    for node, value in enumerate(leaves, first_leaf):
        delta = value - nodes[node]
        while delta and node:
            nodes[node] += delta
            node //= 2


def index_documents(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Add ``tree`` and ``n_tokens`` for each full text. Null or empty texts have zero tokens."""
    get_counter = broadcast_cached_loader(docs.sparkSession, TokenCounter, ranks_path)
    tree = apply_text_udf(
        docs.sparkSession,
        lambda texts: _build_trees(texts, get_counter()),
        _TREE_SCHEMA,
    )
    return _add_token_count(docs.withColumn("tree", tree))


def apply_edits(
    index_df: DataFrame, ranks_path: str, edits_col: str = "edits"
) -> DataFrame:
    """Apply each row's edits, updating ``text``, ``tree`` and ``n_tokens``.

    ``edits_col`` names an array of ``(start, length, replacement)`` structs. Edits are applied in
    order, each using zero-based character offsets into the result of the previous edit. Ranges are
    clamped to the text. A null array, edit or start is a no-op; a null length, replacement or text
    is treated as empty. The added ``chars_encoded`` column counts the re-encoded characters. Rows
    whose tree is null or does not match the text length are reindexed first.
    """
    prepare_session(index_df.sparkSession)
    get_counter = broadcast_cached_loader(
        index_df.sparkSession, TokenCounter, ranks_path
    )

    @F.arrow_udf(f"text string, tree {_TREE_SCHEMA}, chars_encoded long")
    def edit_udf(
        batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for texts, trees, edits in batches:
            for chunk in slice_by_bytes(texts):
                yield _apply_row_edits(
                    texts[chunk], trees[chunk], edits[chunk], get_counter()
                )

    tmp_col = unique_column_name(index_df, "edited")
    df = index_df.withColumn(
        tmp_col, edit_udf.asNondeterministic()(text_or_empty(), "tree", edits_col)
    )
    fields = {field: F.col(tmp_col)[field] for field in (TEXT, "tree", "chars_encoded")}
    return _add_token_count(df.withColumns(fields).drop(tmp_col))


def _add_token_count(df: DataFrame) -> DataFrame:
    return df.withColumn("n_tokens", F.col("tree")["tokens"][1].cast("long"))


def _build_trees(texts: pa.Array, counter: TokenCounter) -> pa.Array:
    words = split_pretokens(texts)
    n_leaves = -(-np.diff(words.bounds) // LEAF_PRETOKENS)
    text_idx, leaf_idx = ragged_indices(n_leaves)
    leaf_starts = words.bounds[text_idx] + LEAF_PRETOKENS * leaf_idx
    chars, tokens = (
        np.add.reduceat(np.asarray(counts, np.int64)[words.codes], leaf_starts).tolist()
        for counts in (
            pc.utf8_length(words.distinct),
            counter.count_distinct(words.distinct),
        )
    )
    offsets = lengths_to_offsets(n_leaves).tolist()
    return _pack(
        [
            SegmentTree.over(chars[a:b], tokens[a:b])
            for a, b in zip(offsets, offsets[1:])
        ]
    )


def _apply_row_edits(
    texts: pa.Array, trees: pa.Array, edits: pa.Array, counter: TokenCounter
) -> pa.Array:
    new_texts, new_trees, chars_encoded = [], [], []
    for text, packed_tree, row_edits in zip(as_list(texts), trees, edits.to_pylist()):
        tree, n_encoded = _unpack_tree(packed_tree), 0
        if tree is None or tree.chars[1] != len(text):
            tree = _unpack_tree(_build_trees(pa.array([text]), counter)[0])
            n_encoded = len(text)
        for edit in row_edits or ():
            if edit is None or edit["start"] is None:
                continue
            start = min(max(edit["start"], 0), len(text))
            end = min(max(edit["start"] + (edit["length"] or 0), start), len(text))
            replacement = edit["replacement"] or ""
            n_encoded += tree.edit(text, start, end, replacement, counter.count)
            text = text[:start] + replacement + text[end:]
        new_texts.append(text)
        new_trees.append(tree)
        chars_encoded.append(n_encoded)
    columns = [new_texts, _pack(new_trees), chars_encoded]
    return pa.StructArray.from_arrays(columns, [TEXT, "tree", "chars_encoded"])


def _pack(trees: list[SegmentTree]) -> pa.Array:
    nodes_type = pa.list_(pa.int32())
    return pa.array(
        map(vars, trees), pa.struct({"chars": nodes_type, "tokens": nodes_type})
    )


def _unpack_tree(packed_tree: pa.StructScalar) -> SegmentTree | None:
    if not packed_tree.is_valid:
        return None
    return SegmentTree(
        *(nodes.values.to_numpy().tolist() for nodes in packed_tree.values())
    )
