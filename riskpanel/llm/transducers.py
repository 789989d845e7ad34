"""Acyclic finite-state transducers mapping symbol sequences to counts: build, union and compose.

Construction from sorted sequences follows Daciuk, Mihov, Watson and Watson (2000). Each sequence
adds states only after its common prefix with the previous sequence, and completed states are
deduplicated through a register so that identical suffixes are stored once. All operations are
vectorized over the states at each depth, so they need only a few array operations per depth.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from riskpanel.llm.arrays import lengths_to_offsets, ragged_indices
from riskpanel.llm.texts import as_list, to_binary_array, to_ragged_bytes

# Padding value for paths. It sorts before every label, so a prefix precedes its extensions.
END_LABEL = -1

_LOW_32_MASK = 2**32 - 1
_CODEC = "zstd"


def encode_sorted_symbols(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Dictionary-encode texts, returning the sorted dictionary and each text's index (label)."""
    encoded = texts.dictionary_encode()
    order = pc.sort_indices(encoded.dictionary).to_numpy()
    labels = np.empty(len(order), np.int32)
    labels[order] = np.arange(len(order))
    return encoded.dictionary.take(order), labels[encoded.indices.to_numpy()]


@dataclass(frozen=True)
class WeightedSequences:
    """Distinct, non-empty sequences in ascending order, with positive weights.

    ``paths`` has one row per depth and one column per sequence, and holds indices into ``symbols``.
    """

    symbols: pa.Array
    paths: np.ndarray
    weights: np.ndarray

    @classmethod
    def of(
        cls, symbols: pa.Array, paths: np.ndarray, weights: np.ndarray
    ) -> WeightedSequences:
        """Create an instance by sorting distinct sequences."""
        order = _argsort_paths(paths)
        return cls(symbols, paths.take(order, axis=1), weights[order])

    @classmethod
    def of_prefixes(cls, symbols: pa.Array, paths: np.ndarray) -> WeightedSequences:
        """Return all distinct prefixes, weighted by the number of sequences starting with each."""
        paths = paths.take(_argsort_paths(paths), axis=1)
        lcp = _common_prefix_lengths(paths)
        lengths = _lengths(paths)
        new_prefix_counts = np.maximum(lengths - lcp, 0)
        offsets = lengths_to_offsets(new_prefix_counts)
        prefixes = np.repeat(paths, new_prefix_counts, axis=1)
        weights = np.empty(offsets[-1], np.int64)
        for depth in range(1, len(paths) + 1):
            run_starts = np.flatnonzero(lcp < depth)
            run_lengths = np.diff(run_starts, append=len(lcp))
            reaches_depth = lengths[run_starts] >= depth
            indices = (offsets[run_starts] + depth - 1 - lcp[run_starts])[reaches_depth]
            weights[indices], prefixes[depth:, indices] = (
                run_lengths[reaches_depth],
                END_LABEL,
            )
        return cls(symbols, prefixes, weights)

    def __len__(self) -> int:
        return len(self.weights)

    def __getitem__(self, part: slice) -> WeightedSequences:
        return WeightedSequences(self.symbols, self.paths[:, part], self.weights[part])

    def lengths(self) -> np.ndarray:
        """Return the number of symbols in each sequence."""
        return _lengths(self.paths)

    def spelled(self) -> pa.Array:
        """Decode each sequence to bytes by concatenating its symbols."""
        padded = pa.concat_arrays([pa.array([b""]), self.symbols])
        return pc.binary_join_element_wise(
            *(padded.take(row + 1) for row in self.paths), b""
        )

    def places_of(self, keys: Sequence[bytes]) -> list[int]:
        """Count the decoded sequences that sort before each key. Symbols must be prefix-free."""
        padded = [*as_list(self.symbols), b""]

        def decode_sequence(index: int) -> bytes:
            return b"".join([padded[label] for label in self.paths[:, index].tolist()])

        return [bisect_left(range(len(self)), key, key=decode_sequence) for key in keys]


@dataclass(frozen=True)
class Transducer:
    """A deterministic automaton that maps a sequence to the final weight of its end state.

    The last state is the start state. Each state has ``degrees`` contiguous arcs, sorted by their
    ``labels``, which are indices into ``symbols``. A final weight of 0 marks a non-accepting state.
    """

    symbols: pa.Array
    finals: np.ndarray
    degrees: np.ndarray
    labels: np.ndarray
    targets: np.ndarray

    @classmethod
    def build(cls, entries: WeightedSequences) -> Transducer:
        """Build a transducer from weighted sequences, merging equivalent states at each depth."""
        paths = entries.paths
        lcp = _common_prefix_lengths(paths)
        lengths = _lengths(paths)
        registers, num_states = [], 0
        children = arcs = np.zeros(0, np.int64)
        for depth in range(len(paths), 0, -1):
            run_starts = np.flatnonzero((lcp < depth) & (lengths >= depth))
            finals = entries.weights[run_starts] * (lengths[run_starts] == depth)
            register = _state_signatures(
                finals, arcs, children.searchsorted(run_starts)
            ).dictionary_encode()
            values = num_states + register.indices.to_numpy()
            children = run_starts
            arcs = paths[depth - 1, run_starts].astype(np.int64) << 32 | values
            registers.append(register.dictionary)
            num_states += len(register.dictionary)
        start_signature = _state_signatures(
            np.zeros(1, np.int64), arcs, np.zeros(1, np.int64)
        )

        data, offsets = to_ragged_bytes(pa.concat_arrays([*registers, start_signature]))
        values = data.view(np.int64)
        offsets = offsets // 8
        arcs = np.delete(values, offsets[:-1])
        used_labels, labels = np.unique(arcs >> 32, return_inverse=True)
        finals = values[offsets[:-1]]
        degrees = np.diff(offsets) - 1
        return cls(
            entries.symbols.take(used_labels),
            finals,
            degrees,
            labels,
            arcs & _LOW_32_MASK,
        )

    @classmethod
    def from_bytes(cls, payload: bytes) -> Transducer:
        """Deserialize the output of ``to_bytes``."""
        shapes = np.frombuffer(payload, "<i8", 12).reshape(-1, 2)
        offsets = lengths_to_offsets(shapes.prod(axis=1)).tolist()
        data = pa.decompress(payload[shapes.nbytes :], offsets[-1], _CODEC)
        symbol_bytes, *int_arrays = (
            np.frombuffer(data, f"<u{width}", count, start)
            for (width, count), start in zip(shapes.tolist(), offsets)
        )
        symbol_lengths, *rest = (array.astype(np.int64) for array in int_arrays)
        return cls(
            to_binary_array(symbol_bytes, lengths_to_offsets(symbol_lengths)), *rest
        )

    def to_bytes(self) -> bytes:
        """Serialize to compressed bytes, downcasting each array to the smallest dtype that fits."""
        symbol_bytes, offsets = to_ragged_bytes(self.symbols)
        raw_arrays = (
            symbol_bytes,
            np.diff(offsets),
            self.finals,
            self.degrees,
            self.labels,
            self.targets,
        )
        widths = (
            np.min_scalar_type(array.max(initial=0)).itemsize for array in raw_arrays
        )
        arrays = [
            array.astype(f"<u{width}") for array, width in zip(raw_arrays, widths)
        ]
        shapes = np.array([(array.itemsize, len(array)) for array in arrays], "<i8")
        return shapes.tobytes() + pa.compress(b"".join(arrays), _CODEC, asbytes=True)

    def entries(self) -> WeightedSequences:
        """Return the accepted sequences with their weights."""
        return union([self])

    def compose(self, other: Transducer) -> WeightedSequences:
        """Return the sequences accepted by both transducers, with their weights multiplied.

        State pairs are traversed along this transducer's arcs, so it should be the smaller one.
        """
        label_map = (
            pc.index_in(self.symbols, other.symbols).fill_null(END_LABEL).to_numpy()
        )
        sources, _ = ragged_indices(other.degrees)
        other_keys = np.append(sources << 32 | other.labels, np.iinfo(np.int64).max)
        states = np.array([len(self.finals) - 1])
        other_states = np.array([len(other.finals) - 1])
        paths, by_depth = np.zeros((0, 1), np.int32), []
        while len(states):
            pair_indices, arcs = self._arcs_from(states)
            probe_keys = other_states[pair_indices] << 32 | label_map[self.labels[arcs]]
            other_arcs = other_keys.searchsorted(probe_keys)
            is_match = other_keys[other_arcs] == probe_keys
            states = self.targets[arcs[is_match]]
            other_states = other.targets[other_arcs[is_match]]
            paths = np.vstack(
                [paths[:, pair_indices[is_match]], self.labels[arcs[is_match]]]
            )
            weights = self.finals[states] * other.finals[other_states]
            by_depth.append((paths[:, weights > 0], weights[weights > 0]))
        return _collect_entries(self.symbols, by_depth)

    def _arcs_from(self, states: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each outgoing arc's source (as an index into ``states``) and its arc index."""
        source_indices, local_indices = ragged_indices(self.degrees[states])
        return (
            source_indices,
            lengths_to_offsets(self.degrees)[states][source_indices] + local_indices,
        )


def union(parts: Sequence[Transducer], min_weight: int = 1) -> WeightedSequences:
    """Sum sequence weights across transducers, keeping totals of at least ``min_weight``.

    Uses the subset construction: the states that a sequence reaches in all parts advance together.
    A sequence's weight must not exceed that of any accepted prefix, as holds for counts, because
    the traversal is pruned at accepted prefixes below the threshold.
    """
    symbols, labels = encode_sorted_symbols(
        pa.concat_arrays([part.symbols for part in parts])
    )
    symbol_offsets = lengths_to_offsets([len(part.symbols) for part in parts])
    state_offsets = lengths_to_offsets([len(part.finals) for part in parts])
    combined = Transducer(
        symbols,
        np.concatenate([part.finals for part in parts]),
        np.concatenate([part.degrees for part in parts]),
        labels[
            np.concatenate(
                [part.labels + offset for part, offset in zip(parts, symbol_offsets)]
            )
        ],
        np.concatenate(
            [part.targets + offset for part, offset in zip(parts, state_offsets)]
        ),
    )
    states = state_offsets[1:] - 1
    subsets = np.zeros(len(parts), np.int64)
    paths, by_depth = np.zeros((0, 1), np.int32), []
    while len(states):
        source_indices, arcs = combined._arcs_from(states)
        transitions = subsets[source_indices] << 32 | combined.labels[arcs]
        transitions, subsets = np.unique(transitions, return_inverse=True)
        paths = np.vstack([paths[:, transitions >> 32], transitions.astype(np.int32)])
        states = combined.targets[arcs]
        weights = np.zeros(len(transitions), np.int64)
        np.add.at(weights, subsets, combined.finals[states])
        meets_threshold = weights >= min_weight
        by_depth.append((paths[:, meets_threshold], weights[meets_threshold]))
        should_expand = (meets_threshold | (weights == 0))[subsets]
        states = states[should_expand]
        subsets = subsets[should_expand]
    return _collect_entries(symbols, by_depth)


def _collect_entries(
    symbols: pa.Array, by_depth: list[tuple[np.ndarray, np.ndarray]]
) -> WeightedSequences:
    padded = [
        np.pad(
            paths, ((0, len(by_depth) - len(paths)), (0, 0)), constant_values=END_LABEL
        )
        for paths, _ in by_depth
    ]
    weights = np.concatenate([weights for _, weights in by_depth])
    return WeightedSequences.of(symbols, np.hstack(padded, dtype=np.int32), weights)


def _state_signatures(
    finals: np.ndarray, arcs: np.ndarray, arc_offsets: np.ndarray
) -> pa.Array:
    """Encode each state's final weight and arcs as bytes; equivalent states encode identically."""
    values = np.insert(arcs, arc_offsets, finals)
    return to_binary_array(
        values, np.append(arc_offsets + np.arange(len(finals)), len(values))
    )


def _argsort_paths(paths: np.ndarray) -> np.ndarray:
    """Return lexicographic sort indices, using a single sort if the packed keys fit in 63 bits."""
    keys = np.zeros(paths.shape[1], np.int64)
    key_bound = 1
    for row in paths + 1:
        ranks = np.cumsum(np.bincount(row, minlength=1) > 0)
        radix = int(ranks[-1]) + 1
        if key_bound * radix >= 2**63:
            keys, key_bound = np.unique(keys, return_inverse=True)[1], len(keys)
        keys = keys * radix + ranks[row]
        key_bound = key_bound * radix
    return np.argsort(keys)


def _lengths(paths: np.ndarray) -> np.ndarray:
    return (paths != END_LABEL).sum(axis=0, dtype=np.int32)


def _common_prefix_lengths(paths: np.ndarray) -> np.ndarray:
    """Return the longest common prefix (LCP) length of each sequence and its predecessor."""
    lcp = np.zeros(paths.shape[1], np.int32)
    prefix_matches = True
    for row in paths:
        prefix_matches &= row[1:] == row[:-1]
        lcp[1:] += prefix_matches
    return lcp
