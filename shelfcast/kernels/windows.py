"""Rolling means over a batch of time series stored as arrays.

Spark has no cumulative sum over an array, and its window functions would first sort every
daily row. With prefix sums, a 365-day mean costs the same as a 28-day mean.
"""

from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SERIES_PER_STEP = 64


class WindowRanges(NamedTuple):
    """Half-open offset ranges (rows) that define the window for each output day (column)."""

    starts: np.ndarray
    stops: np.ndarray
    min_values: int


def window_means(
    histories: pa.Array, first_offsets: pa.Array, windows: Mapping[str, WindowRanges]
) -> Iterator[pa.StructArray]:
    """Yield one array of means per entry in `windows`, processing the series in chunks.

    Nulls and values before a series' first offset are treated as missing.
    """
    width = max(1, *(int(window.stops.max()) for window in windows.values()))
    for start in range(0, len(histories), SERIES_PER_STEP):
        chunk = slice(start, start + SERIES_PER_STEP)
        values = pad_histories(histories[chunk], width)
        is_valid = ~np.isnan(values) & (
            np.arange(width) >= first_offsets[chunk].to_numpy()[:, None]
        )
        totals, counts = _prefix_sums(np.where(is_valid, values, 0.0)), _prefix_sums(
            is_valid
        )
        means = [_window_means(totals, counts, window) for window in windows.values()]
        yield pa.StructArray.from_arrays(means, list(windows))


def pad_histories(histories: pa.Array, width: int) -> np.ndarray:
    """Pad or truncate each history to a row of `width` values, using NaN for nulls and padding."""
    lengths = pc.list_value_length(histories).fill_null(0).to_numpy()
    values = np.full((len(histories), max(width, lengths.max())), np.nan)
    values[np.arange(values.shape[1]) < lengths[:, None]] = pc.list_flatten(histories)
    return values[:, :width]


def _prefix_sums(values: np.ndarray) -> np.ndarray:
    """Compute prefix sums, where row i contains the sum of the first i values of each series."""
    totals = np.zeros((values.shape[1] + 1, len(values)))
    np.cumsum(values.T, axis=0, out=totals[1:])
    return totals


def _window_means(
    totals: np.ndarray, counts: np.ndarray, window: WindowRanges
) -> pa.ListArray:
    ranges = list(zip(window.starts, window.stops))
    total = sum(totals[stops] - totals[starts] for starts, stops in ranges).T.ravel()
    count = sum(counts[stops] - counts[starts] for starts, stops in ranges).T.ravel()
    means = pa.array(total / np.maximum(count, 1), mask=count < window.min_values)
    offsets = np.arange(0, len(means) + 1, window.stops.shape[1], dtype=np.int32)
    return pa.ListArray.from_arrays(offsets, means)
