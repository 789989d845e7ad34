"""Vectorized exponentially weighted moving averages (EWMA), computed on executors.

Spark has no window function for a recurrence. Aggregating over an expanding window takes quadratic
time, and a running sum of rescaled values overflows after about a thousand half-lives.

The smoothing *state* is (running mean, total weight). A NaN mean indicates no observations yet.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

ROW = "_row"
PRIOR_STATE = "_prior"


class SmoothedSeries(NamedTuple):
    """A source column to smooth and its half-life, measured in statements."""

    source: str
    half_life: float

    @property
    def name(self) -> str:
        """The output column name, such as ``p_2ewm4``."""
        return f"{self.source}ewm{self.half_life:g}".replace(".", "_")

    @property
    def ratio(self) -> float:
        """The decay factor applied to a value's weight at each statement."""
        return 0.5 ** (1 / self.half_life)


def exponential_smooth(
    values: np.ndarray,
    is_start: np.ndarray,
    prior_states: np.ndarray,
    decay_factor: float,
) -> np.ndarray:
    """Compute the EWMA state after each row, for multiple contiguous groups at once.

    ``is_start`` flags each group's first row, and ``prior_states`` holds each group's initial state.
    """
    has_value = ~np.isnan(values)
    sums = np.stack([np.where(has_value, values, 0.0), has_value])
    prior_mean, prior_weight = np.nan_to_num(prior_states).T
    sums[:, is_start] += decay_factor * np.stack(
        [prior_mean * prior_weight, prior_weight]
    )

    # Segmented prefix scan: each pass doubles the lookback; zero decay stops it at group boundaries.
    decay = np.where(is_start, 0.0, decay_factor)
    stride = 1
    while decay[stride:].any():
        sums[:, stride:] += decay[stride:] * sums[:, :-stride]
        decay[stride:] = decay[stride:] * decay[:-stride]
        stride *= 2

    # Forward-fill the mean over missing values, even if the weight has decayed to zero.
    mean = np.empty(len(values))
    mean[is_start] = prior_states[:, 0]
    mean[has_value] = sums[0, has_value] / sums[1, has_value]
    fill_indices = np.maximum.accumulate(
        np.where(has_value | is_start, np.arange(len(values)), 0)
    )
    return np.stack([mean[fill_indices], sums[1]], axis=1)


def smooth_batches(
    series: Sequence[SmoothedSeries],
    keep: Sequence[str],
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield the ``keep`` columns and the smoothed series for each batch of a sorted partition.

    ``ROW`` is the 1-based row number within a group. ``PRIOR_STATE`` holds the initial state of
    every series and is set only on a group's first row. A series may use an earlier one as its
    source.
    """
    last_states = np.full((len(series), 2), np.nan)
    for batch in filter(len, batches):
        columns = dict(zip(batch.schema.names, batch.columns))
        is_start = columns[ROW].to_numpy() == 1
        prior_states = (
            columns[PRIOR_STATE]
            .flatten()
            .to_numpy(zero_copy_only=False)
            .reshape(-1, len(series), 2)
        )
        if not is_start[0]:
            is_start[0] = True
            prior_states = np.concatenate([last_states[None], prior_states])
        for series_idx, spec in enumerate(series):
            values = columns[spec.source].to_numpy(zero_copy_only=False)
            states = exponential_smooth(
                values, is_start, prior_states[:, series_idx], spec.ratio
            )
            columns[spec.name] = pa.array(states[:, 0], from_pandas=True)
            last_states[series_idx] = states[-1]
        names = [*keep, *(spec.name for spec in series)]
        yield pa.record_batch([columns[name] for name in names], names=names)


def add_prior_states(
    series: Sequence[SmoothedSeries], summaries: pd.DataFrame
) -> pd.DataFrame:
    """Add the initial state (``PRIOR_STATE``) and row ``offset`` to consecutive chunk summaries."""
    prior_states = np.empty((len(summaries), len(series), 2))
    for series_idx, spec in enumerate(series):
        mean, weight = np.nan, 0.0
        chunks = summaries[
            ["steps", spec.name, f"{spec.name}_weight", f"{spec.name}_idle"]
        ]
        for chunk_idx, (
            num_rows,
            chunk_mean,
            chunk_weight,
            trailing_nulls,
        ) in enumerate(chunks.to_numpy(float)):
            prior_states[chunk_idx, series_idx] = mean, weight
            if np.isnan(chunk_mean):
                weight *= spec.ratio**num_rows
                continue
            decayed_weight = weight * spec.ratio ** (num_rows - trailing_nulls)
            mean = (
                np.nan_to_num(mean) * decayed_weight + chunk_mean * chunk_weight
            ) / (decayed_weight + chunk_weight)
            weight = (decayed_weight + chunk_weight) * spec.ratio**trailing_nulls
    offset = summaries["steps"].cumsum() - summaries["steps"]
    return summaries.assign(
        **{
            PRIOR_STATE: list(prior_states.reshape(len(summaries), -1)),
            "offset": offset,
        }
    )
