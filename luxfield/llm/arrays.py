"""NumPy helpers for ragged arrays: variable-length segments concatenated into one flat array."""

from __future__ import annotations

import numpy as np

# SplitMix64 constants: odd multipliers with evenly distributed bits.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective 64-bit mixing function in which every output bit depends on every input bit."""
    mixed = values.astype(np.uint64)
    for multiplier in MIX_MULTIPLIERS:
        mixed ^= mixed >> 31
        mixed *= multiplier
    mixed ^= mixed >> 31
    return mixed


def rolling_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash every sliding window of ``width`` hashes by repeatedly doubling the window width."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        left = hashes[:-step] * GOLDEN_GAMMA
        left ^= left >> 29
        left *= MIX_MULTIPLIERS[0]
        hashes = left + hashes[step:]
        current_width = current_width + step
    return hashes


def bucketize_hashes(hashes: np.ndarray, num_buckets: int | np.ndarray) -> np.ndarray:
    """Map each hash to one of ``num_buckets`` equal-width buckets, using only its upper 32 bits."""
    return ((hashes >> 32) * np.asarray(num_buckets, np.uint64) >> 32).astype(np.int64)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def counts_to_segment_ids(counts: np.ndarray) -> np.ndarray:
    """Return the index of the segment that each element belongs to."""
    return np.repeat(np.arange(len(counts)), counts)


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate the ranges of ``counts[i]`` consecutive integers starting at ``starts[i]``."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def sum_segments(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the integers in each segment. Empty segments sum to 0."""
    return np.diff(counts_to_offsets(values)[offsets])


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the first row and every row that differs from the previous one in any column."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return is_run_start


def find_runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of equal rows."""
    starts = np.flatnonzero(run_start_mask(*columns))
    return starts, np.diff(starts, append=len(columns[0]))
