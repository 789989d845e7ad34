"""BagMinHash (Ertl, 2018), vectorized across bags.

Each element has one unit-rate Poisson process per possible unit of weight, and every point is
assigned to a random signature slot. A bag uses the processes up to its weight for that element,
and each slot stores the minimum arrival time. The probability that two bags match in a slot is
then exactly their weighted Jaccard similarity.

The processes form a binary tree in which each node is the superposition of its children. One child
inherits the node's first point, and the other samples a new arrival after it. Nodes whose first
point is past the time horizon are pruned, so large weights cost little more than small ones.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

from riskpanel.llm.arrays import mix64

# Upper bound on the integer weights; no shingle can occur more often than this in one text.
MAX_WEIGHT = 2**31


@dataclass(frozen=True)
class _PoissonProcesses:
    """Poisson processes for the weight levels in ``(low, high]``, with their next arrival times."""

    bag: np.ndarray
    weight: np.ndarray
    low: np.ndarray
    high: np.ndarray
    time: np.ndarray
    state: np.ndarray


def compute_signatures(
    bag_ids: np.ndarray,
    elements: np.ndarray,
    weights: np.ndarray,
    num_bags: int,
    num_slots: int,
) -> np.ndarray:
    """Compute a signature of length ``num_slots`` per bag from its unique element hashes and weights.

    An empty bag's signature values match only those of another empty bag.
    """
    min_times = np.full((num_bags, num_slots), np.inf)
    total_weights = np.bincount(bag_ids, weights, num_bags)
    # About 95% of bags fill every slot within this horizon. The rest retry with it doubled.
    horizon = num_slots * (math.log(num_slots) + 3) / np.maximum(total_weights, 1)
    while len(bag_ids):
        _update_signature_minima(
            min_times,
            horizon,
            *_find_leaves_before_horizon(bag_ids, elements, weights, horizon),
        )
        needs_retry = np.isinf(min_times).any(axis=1)[bag_ids]
        bag_ids = bag_ids[needs_retry]
        elements = elements[needs_retry]
        weights = weights[needs_retry]
        horizon *= 2
    return min_times.view(np.uint64)


def _find_leaves_before_horizon(
    bag_ids: np.ndarray, elements: np.ndarray, weights: np.ndarray, horizon: np.ndarray
) -> list[np.ndarray]:
    """Find the leaf processes, up to each element's weight, with a first arrival within the horizon."""
    state = mix64(elements)
    low = np.zeros_like(weights)
    high = np.full_like(weights, MAX_WEIGHT)
    nodes = _PoissonProcesses(
        bag_ids, weights, low, high, _sample_exponential(state) / MAX_WEIGHT, state
    )
    leaves = []
    while len(nodes.bag):
        # Most weights are small, so use an unbalanced tree that splits at 1, 2, 4 and so on.
        split = np.minimum(np.maximum(2 * nodes.low, 1), (nodes.low + nodes.high) >> 1)
        random_bits = mix64(nodes.state)
        point_in_left = (
            _sample_uniform(random_bits) * (nodes.high - nodes.low) <= split - nodes.low
        )
        right_parents = np.flatnonzero(nodes.weight > split)
        parents = np.concatenate([np.arange(len(split)), right_parents])
        low = np.concatenate([nodes.low, split[right_parents]])
        high = np.concatenate([split, nodes.high[right_parents]])
        state = mix64(np.concatenate([random_bits, ~random_bits[right_parents]]))
        needs_new_point = np.concatenate([~point_in_left, point_in_left[right_parents]])
        time = nodes.time[parents] + needs_new_point * _sample_exponential(state) / (
            high - low
        )
        bag_ids = nodes.bag[parents]
        in_horizon = time <= horizon[bag_ids]
        is_leaf = high - low == 1
        leaf_idx = np.flatnonzero(in_horizon & is_leaf)
        inner_idx = np.flatnonzero(in_horizon & ~is_leaf)
        leaves.append((bag_ids[leaf_idx], time[leaf_idx], state[leaf_idx]))
        weight = nodes.weight[parents[inner_idx]]
        nodes = _PoissonProcesses(
            bag_ids[inner_idx],
            weight,
            low[inner_idx],
            high[inner_idx],
            time[inner_idx],
            state[inner_idx],
        )
    return [np.concatenate(column) for column in zip(*leaves)]


def _update_signature_minima(
    min_times: np.ndarray,
    horizon: np.ndarray,
    bag_ids: np.ndarray,
    time: np.ndarray,
    state: np.ndarray,
) -> None:
    num_slots = min_times.shape[1]
    while len(bag_ids):
        state = mix64(state)
        slot_idx = ((state >> 32) * num_slots >> 32).view(np.int64)
        np.minimum.at(min_times.ravel(), bag_ids * num_slots + slot_idx, time)
        state = mix64(state)
        time = time + _sample_exponential(state)
        active_idx = np.flatnonzero(time <= horizon[bag_ids])
        bag_ids = bag_ids[active_idx]
        time = time[active_idx]
        state = state[active_idx]


def _sample_uniform(state: np.ndarray) -> np.ndarray:
    return ((state >> 11).view(np.int64) + 1) * 2.0**-53


def _sample_exponential(state: np.ndarray) -> np.ndarray:
    return -np.log(_sample_uniform(state))
