"""Recurrences that Spark SQL can't express because each step depends on the previous result.

Each function runs inside a task, on one block of a series or on its per-block summaries.
"""

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def compute_ewma(values: np.ndarray, alpha: float, initial_state: float) -> np.ndarray:
    """Return `initial_state`, then the state after each `state += alpha * (value - state)` step."""
    series = pd.Series(np.concatenate([[initial_state], values]))
    return series.ewm(alpha=alpha, adjust=False).mean().to_numpy()


def decayed_sums(
    values: np.ndarray, decays: np.ndarray, initial_state: np.ndarray
) -> np.ndarray:
    """Return the state vector before each step of `state = decay * state + value`.

    The recurrence is linear, so it runs as a vectorized prefix scan with strides of 1, 2, 4, ...
    """
    shape = (len(values), len(initial_state))
    states = np.vstack([initial_state, np.broadcast_to(values.T, shape[::-1]).T])[:-1]
    factors = np.vstack([np.zeros_like(initial_state), np.broadcast_to(decays, shape)])[
        :-1
    ]
    for stride in 1 << np.arange(max(len(values) - 1, 0).bit_length()):
        states[stride:] += factors[stride:] * states[:-stride]
        factors[stride:] = factors[stride:] * factors[:-stride]
    return states


def range_statistics(
    prices: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the mean (NaN if empty) and sample standard deviation of each `prices[start:end]`.

    Each range is merged from power-of-two segments, one per set bit in its length. Prefix sums
    would be faster, but a single outlier would destroy the precision of all later ranges.
    """
    lengths = ends - starts
    flat_lengths = lengths.ravel()
    flat_starts = starts.ravel()
    mean = np.zeros(lengths.size)
    m2 = np.zeros(lengths.size)
    segment_mean = prices
    segment_m2 = np.zeros_like(prices)
    for size in 1 << np.arange(int(lengths.max(initial=0)).bit_length()):
        range_indices = np.flatnonzero((flat_lengths & size) != 0)
        merged_counts = flat_lengths[range_indices] & (size - 1)
        segment_starts = flat_starts[range_indices] + merged_counts
        delta = segment_mean[segment_starts] - mean[range_indices]
        mean_shift = delta * (size / (merged_counts + size))
        mean[range_indices] += mean_shift
        m2[range_indices] += (
            segment_m2[segment_starts] + merged_counts * delta * mean_shift
        )

        half_delta = (segment_mean[size:] - segment_mean[:-size]) / 2
        segment_mean = segment_mean[:-size] + half_delta
        segment_m2 = segment_m2[:-size] + segment_m2[size:] + 2 * size * half_delta**2
    mean[flat_lengths == 0] = np.nan
    stddev = np.sqrt(m2 / np.maximum(flat_lengths - 1, 1))
    return mean.reshape(lengths.shape), stddev.reshape(lengths.shape)
