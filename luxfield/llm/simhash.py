"""SimHash fingerprints of sliding windows, and an index for finding all fingerprints within a Hamming radius."""

from __future__ import annotations

from collections.abc import Collection, Iterator
from typing import NamedTuple

import numpy as np

from luxfield.llm.arrays import counts_to_offsets, concat_ranges

BLOCKS, BLOCK_VALUES = 4, 1 << 16

# Windows processed per tile, sized so that their counters (64 per window) fit in the CPU cache.
TILE_SIZE = 1 << 13


def window_fingerprints(
    features: np.ndarray, widths: Collection[int]
) -> Iterator[tuple[int, int, np.ndarray]]:
    """Yield ``(width, start, fingerprints)`` for each tile and window width, covering all sliding windows.

    Each fingerprint is the bitwise majority of the feature hashes in its window. Bits are counted with prefix sums
    shared by all widths. Overflow in the prefix sums is safe, because the counts within one window fit the dtype.
    """
    max_width = max(widths)
    for start in range(0, len(features), TILE_SIZE):
        bits = np.unpackbits(
            features[start : start + TILE_SIZE + max_width - 1].view(np.uint8)
        ).reshape(-1, 64)
        prefix_sums = np.zeros((len(bits) + 1, 64), np.min_scalar_type(max_width))
        np.cumsum(bits, axis=0, dtype=prefix_sums.dtype, out=prefix_sums[1:])
        for width in widths:
            if (num_windows := min(TILE_SIZE, len(prefix_sums) - width)) > 0:
                majority = (
                    prefix_sums[width : width + num_windows] - prefix_sums[:num_windows]
                    > width // 2
                )
                yield width, start, np.packbits(majority).view(np.uint64)


class HammingIndex(NamedTuple):
    """Multi-index hashing, based on Norouzi, Punjani and Fleet, "Fast Search in Hamming Space" (2012).

    Fingerprints within ``radius`` of each other are within ``radius // 4`` in at least one of their four 16-bit blocks.
    Each block is indexed under every value within that distance, so four lookups are guaranteed to find all matches.
    """

    fingerprints: np.ndarray
    radius: int
    tables: list[tuple[np.ndarray, np.ndarray, np.ndarray]]

    @classmethod
    def of(cls, fingerprints: np.ndarray, radius: int) -> HammingIndex:
        """Index the given fingerprints."""
        values = np.arange(BLOCK_VALUES, dtype=np.uint16)
        masks = values[np.bitwise_count(values) <= radius // BLOCKS]
        tables = []
        for block in fingerprints.view(np.uint16).reshape(-1, BLOCKS).T:
            keys = (block[:, None] ^ masks).ravel()
            counts = np.bincount(keys, minlength=BLOCK_VALUES)
            entries = np.argsort(keys, kind="stable") // len(masks)
            tables.append(
                (
                    counts > 0,
                    counts_to_offsets(counts).astype(np.int32),
                    entries.astype(np.int32),
                )
            )
        return cls(fingerprints, radius, tables)

    def search(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the query and fingerprint indices of all pairs within the radius. Each may appear up to four times."""
        pairs = []
        for block, (has_entries, offsets, entries) in zip(
            queries.view(np.uint16).reshape(-1, BLOCKS).T, self.tables
        ):
            block = block.astype(np.intp)
            query_idx = np.flatnonzero(has_entries.take(block))
            keys = block.take(query_idx)
            starts = offsets.take(keys)
            counts = offsets.take(keys + 1) - starts
            query_idx = np.repeat(query_idx, counts)
            entry_idx = entries.take(concat_ranges(starts, counts))
            matches = np.flatnonzero(
                np.bitwise_count(
                    queries.take(query_idx) ^ self.fingerprints.take(entry_idx)
                )
                <= self.radius
            )
            pairs.append((query_idx[matches], entry_idx[matches]))
        return tuple(np.concatenate(indices) for indices in zip(*pairs))
