"""Batch Viterbi segmentation that reuses computation across words with common prefixes.

The best path to a position depends only on the preceding characters. Visiting words in sorted
order is a depth-first traversal of their trie, so a stack indexed by depth holds the forward scores
of the current branch, and every trie node is scored exactly once.

A unigram vocabulary allows any transition between pieces, and the highest-scoring path is selected.
A BPE vocabulary allows a transition only if merging the characters of both pieces yields exactly
those two pieces. Only one path then reaches each position, and it matches the result of applying
BPE merges to the whole word.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from itertools import pairwise

_MAX_CACHED_TRANSITIONS = 2**19
_UNREACHABLE_SCORE = -math.inf


class Lattice:
    """A lattice of scored pieces. Unknown characters fall back to single-character pieces."""

    def __init__(self, scores: Mapping[str, float], by_merges: bool):
        self._scores = dict(scores)
        self._by_merges = by_merges
        self._unknown_score = min(scores.values(), default=0.0) - 10
        # Intern the pieces so that cached transitions do not hold duplicate strings.
        self._pieces = {piece: piece for piece in scores}
        self._prefixes = {
            piece[:end] for piece in scores for end in range(1, len(piece) + 1)
        }
        self._may_follow: dict[str, dict[str, bool]] = defaultdict(dict)
        self._transitions = 0

    def segment(self, words: Sequence[str]) -> Iterator[tuple[str, list[str]]]:
        """Yield each word, in sorted order, with its pieces."""
        pieces = self._pieces
        prefixes = self._prefixes
        scores = self._scores
        by_merges = self._by_merges
        transition_cache = self._may_follow
        unknown_score = self._unknown_score
        # One entry per depth: the forward score, the last piece on its path, and the earliest
        # start position of a piece that could extend beyond this depth.
        stack = [(0.0, "", 0)]
        prev_word = ""
        for word in sorted(words):
            prefix_len = 0
            for char, prev_char in zip(word, prev_word):
                if char != prev_char:
                    break
                prefix_len += 1
            del stack[prefix_len + 1 :]
            min_start = stack[prefix_len][2]
            for end in range(prefix_len + 1, len(word) + 1):
                while min_start < end - 1 and word[min_start:end] not in prefixes:
                    min_start += 1
                best_score = _UNREACHABLE_SCORE
                best_piece = word[end - 1]
                for start in range(min_start, end):
                    piece = (
                        pieces.get(word[start:end]) if start < end - 1 else word[start]
                    )
                    if piece is None:
                        continue
                    forward_score, prev_piece, _ = stack[start]
                    allowed = not by_merges or transition_cache[prev_piece].get(piece)
                    if allowed is None:
                        allowed = self._remember_transition(prev_piece, piece)
                    if not allowed:
                        continue
                    forward_score += scores.get(piece, unknown_score)
                    if forward_score > best_score:
                        best_score, best_piece = forward_score, piece
                    if by_merges:
                        break
                stack.append((best_score, best_piece, min_start))
            path, end = [], len(word)
            while end:
                path.append(stack[end][1])
                end -= len(path[-1])
            yield word, path[::-1]
            prev_word = word

    def _remember_transition(self, left: str, right: str) -> bool:
        self._transitions += 1
        if self._transitions % _MAX_CACHED_TRANSITIONS == 0:
            self._may_follow.clear()
        allowed = self._may_follow[left][right] = self._survive_merging(left, right)
        return allowed

    def _survive_merging(self, left: str, right: str) -> bool:
        """Return whether BPE merges (best score first, leftmost on ties) yield these two pieces."""
        get_score = self._scores.get
        symbols = list(left + right)
        merge_scores = [
            get_score(first + second, _UNREACHABLE_SCORE)
            for first, second in pairwise(symbols)
        ]
        while merge_scores and (best_score := max(merge_scores)) > _UNREACHABLE_SCORE:
            idx = merge_scores.index(best_score)
            symbols[idx] += symbols.pop(idx + 1)
            del merge_scores[idx]
            if idx:
                merge_scores[idx - 1] = get_score(
                    symbols[idx - 1] + symbols[idx], _UNREACHABLE_SCORE
                )
            if idx < len(merge_scores):
                merge_scores[idx] = get_score(
                    symbols[idx] + symbols[idx + 1], _UNREACHABLE_SCORE
                )
        return symbols == ([left, right] if left else [right])
