"""NumPy kernels that run inside Spark tasks on already partitioned batches."""

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def as_matrix(list_array: pa.Array, width: int) -> np.ndarray:
    """Convert an Arrow array of equal-length lists to a matrix, with NaN for null elements."""
    return (
        list_array.flatten()
        .to_numpy(zero_copy_only=False)
        .reshape(len(list_array), width)
    )


def pool_adjacent_violators(
    row_counts: np.ndarray, failure_counts: np.ndarray, is_boundary: np.ndarray
) -> np.ndarray:
    """Return the start index of each pool in the isotonic fit to ``failure_counts / row_counts``.

    Indices flagged in ``is_boundary`` always start a new pool. Decreasing runs are merged in
    vectorized passes until little reduction remains. The remaining pools are compared using
    Python integers, which is exact for any count.
    """
    starts = np.arange(len(row_counts))
    while True:
        sizes = np.add.reduceat(row_counts, starts)
        positives = np.add.reduceat(failure_counts, starts)
        rates = positives / sizes
        should_merge = (
            (rates[1:] < rates[:-1])
            | (positives[1:] == 0)
            | (positives[:-1] == sizes[:-1])
        )
        keep_mask = np.append(True, ~should_merge) | is_boundary[starts]
        if keep_mask.mean() > 0.9:
            break
        starts = starts[keep_mask]

    pools: list[tuple[int, int, int]] = []
    for start, size, num_pos in zip(
        starts.tolist(), sizes.tolist(), positives.tolist()
    ):
        while (
            pools
            and not is_boundary[start]
            and pools[-1][2] * size >= num_pos * pools[-1][1]
        ):
            start, prev_size, prev_num_pos = pools.pop()
            size = size + prev_size
            num_pos = num_pos + prev_num_pos
        pools.append((start, size, num_pos))
    return np.array([start for start, _, _ in pools])


def fit_weibull(
    durations: np.ndarray, event_counts: np.ndarray, censored_counts: np.ndarray
) -> tuple[float, float]:
    """Fit maximum-likelihood Weibull shape and scale from event and censored counts per duration.

    The derivative of the profile log-likelihood decreases monotonically in the shape, so
    bisection finds its root. Durations are normalized by their maximum to prevent overflow.
    """
    log_durations = np.log(durations / durations.max())
    total_counts = event_counts + censored_counts
    mean_log = event_counts @ log_durations / event_counts.sum()
    low, high = 1e-6, 1e18
    for _ in range(64):
        shape = np.sqrt(low * high)
        exposure = total_counts * np.exp(shape * log_durations)
        is_increasing = 1 / shape + mean_log > exposure @ log_durations / exposure.sum()
        low, high = (shape, high) if is_increasing else (low, shape)
    return shape, durations.max() * (exposure.sum() / event_counts.sum()) ** (1 / shape)
