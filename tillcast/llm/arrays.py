"""Vectorized operations on ragged arrays, stored as a flat array of values plus row offsets."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# SplitMix64 multipliers and increment. The increment is also the rolling hash base.
_MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))
_HASH_BASE = 0x9E3779B97F4A7C15


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of every element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def row_indices_at(positions: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the row indices of the elements at ``positions``."""
    return np.searchsorted(offsets, positions, side="right") - 1


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def window_starts(offsets: np.ndarray, window_size: int) -> np.ndarray:
    """Return the start position of every sliding window that fits within a single row."""
    return concat_ranges(
        offsets[:-1], np.maximum(np.diff(offsets) - window_size + 1, 0)
    )


def count_per_row(mask: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.diff(np.searchsorted(np.flatnonzero(mask), offsets))


def spans_to_mask(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a mask of the elements covered by at least one ``[start, end)`` span."""
    coverage_deltas = np.zeros(size + 1, np.int32)
    np.add.at(coverage_deltas, starts, np.int32(1))
    np.subtract.at(coverage_deltas, ends, np.int32(1))
    return np.cumsum(coverage_deltas[:-1], dtype=np.int32) > 0


def find_runs(mask: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and ends of maximal runs of true values, split at row boundaries."""
    continues_run = np.zeros(len(mask) + 1, bool)
    np.logical_and(mask[1:], mask[:-1], out=continues_run[1:-1])
    continues_run[offsets] = False
    return (
        np.flatnonzero(mask & ~continues_run[:-1]),
        np.flatnonzero(mask & ~continues_run[1:]) + 1,
    )


def batch_slices(row_sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield row slices of total size at most ``max_size``. An oversized row gets its own batch."""
    offsets, start = lengths_to_offsets(row_sizes), 0
    while start < len(row_sizes):
        stop = max(start + 1, int(row_indices_at(offsets[start] + max_size, offsets)))
        yield slice(start, stop)
        start = stop


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash integers to 64-bit values with the bijective SplitMix64 mixing function."""
    mixed = values.astype(np.uint64)
    mixed += np.uint64(_HASH_BASE)
    for shift, multiplier in zip((30, 27), _MIX_MULTIPLIERS):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= multiplier
    mixed ^= mixed >> np.uint64(31)
    return mixed


def rolling_hashes(values: np.ndarray, window_size: int) -> np.ndarray:
    """Compute the Rabin-Karp hash, modulo 2**64, of every window of ``window_size`` values.

    Each hash is the difference of two polynomial prefix sums, normalized to start at exponent zero.
    """
    num_windows = len(values) - window_size + 1
    if num_windows <= 0:
        return np.zeros(0, np.uint64)
    prefix_sums = np.zeros(len(values) + 1, np.uint64)
    np.multiply(values, _powers(_HASH_BASE, len(values)), out=prefix_sums[1:])
    np.cumsum(prefix_sums, out=prefix_sums)
    hashes = prefix_sums[window_size:] - prefix_sums[:num_windows]
    hashes *= _powers(pow(_HASH_BASE, -1, 1 << 64), num_windows)
    return hashes


def _powers(base: int, count: int) -> np.ndarray:
    powers = np.full(count, base, np.uint64)
    return np.cumprod(powers, out=powers)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def flatten_list_array(list_array: pa.ListArray) -> tuple[pa.Array, np.ndarray]:
    """Return the flattened elements and their row indices. Null lists are treated as empty."""
    lengths = list_array.value_lengths().fill_null(0).to_numpy()
    return list_array.flatten(), np.repeat(np.arange(len(list_array)), lengths)


def to_span_array(
    starts: np.ndarray, ends: np.ndarray, offsets: np.ndarray
) -> pa.ListArray:
    """Convert sorted flat-array ranges to per-row lists of row-relative ``(start, end)`` spans."""
    row_starts = offsets[row_indices_at(starts, offsets)]
    spans = pa.StructArray.from_arrays(
        [starts - row_starts, ends - row_starts], ["start", "end"]
    )
    return to_list_array(spans, np.searchsorted(starts, offsets))


def flatten_span_array(
    spans: pa.ListArray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Convert per-row spans to flat-array starts and ends. Inverse of :func:`to_span_array`."""
    flat_spans, span_rows = flatten_list_array(spans)
    starts, ends = (
        field.to_numpy() + offsets[span_rows] for field in flat_spans.flatten()
    )
    return starts, ends
