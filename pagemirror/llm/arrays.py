"""NumPy helpers for ragged arrays, stored as a flat array of values plus row `offsets`."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# The increment, shifts and multipliers of the SplitMix64 generator.
_GOLDEN_RATIO_64 = 0x9E3779B97F4A7C15
_MIX_STEPS = ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges `[start, start + length)` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def windows_per_row(offsets: np.ndarray, width: int) -> np.ndarray:
    """Count the sliding windows of `width` elements in each row."""
    return np.maximum(np.diff(offsets) - width + 1, 0)


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first value and each value that differs from the previous one."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


def slices_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices with total weight at most `limit`, or a single oversized element."""
    offsets, start = lengths_to_offsets(weights), 0
    while start < len(weights):
        end = max(
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
            start + 1,
        )
        yield slice(start, end)
        start = end


def list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def mix_hash64(values: np.ndarray) -> np.ndarray:
    """Hash each integer with SplitMix64, so every output bit depends on every input bit."""
    mixed = values.astype(np.uint64)
    mixed += np.uint64(_GOLDEN_RATIO_64)
    for shift, multiplier in _MIX_STEPS:
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(multiplier)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def rolling_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """Return a 64-bit polynomial hash of each window of `width` values, computed by doubling."""
    if len(values) < width:
        return np.empty(0, np.uint64)
    values = hashes = values.astype(np.uint64)
    span = 1
    for bit in f"{width:b}"[1:]:
        hashes = (
            hashes[:-span] * np.uint64(pow(_GOLDEN_RATIO_64, span, 2**64))
            + hashes[span:]
        )
        span *= 2
        if bit == "1":
            hashes = hashes[:-1] * np.uint64(_GOLDEN_RATIO_64) + values[span:]
            span += 1
    return mix_hash64(hashes)


def sliding_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the index in `hashes` of each window's first minimum, comparing the high 32 bits."""
    if len(hashes) < width:
        return np.empty(0, np.int64)
    low_mask = np.uint64(2**32 - 1)
    minima = hashes & ~low_mask | np.arange(len(hashes), dtype=np.uint64)
    span = 1
    while span < width:
        step = min(span, width - span)
        minima = np.minimum(minima[:-step], minima[step:])
        span += step
    return (minima & low_mask).view(np.int64)
