"""Multikey quicksort (Bentley and Sedgewick, 1997) for the rows of a byte matrix.

Each step does a three-way partition on one key, and only rows equal to the pivot advance to the
next key. A key is eight bytes, and all unsorted ranges at the same recursion depth are partitioned
in a single vectorized step.
"""

from __future__ import annotations

import numpy as np

from streamwatch.llm.arrays import lengths_to_offsets

_KEY_BYTES = 8


def multikey_quicksort(rows: np.ndarray) -> np.ndarray:
    """Return the indices that sort the rows in lexicographic byte order. The sort is stable."""
    keys = np.pad(rows, ((0, 0), (0, -rows.shape[1] % _KEY_BYTES))).view(">u8")
    order = np.arange(len(rows))
    if not keys.size:
        return order
    rng = np.random.default_rng(0)
    # State of the unsorted ranges: their positions in ``order``, sizes and current key indices.
    positions = order.copy()
    sizes = np.array([len(rows)])
    depths = np.array([0])
    while len(sizes):
        row_indices = order[positions]
        key = keys[row_indices, np.repeat(depths, sizes)].astype(np.uint64)
        pivot = np.repeat(
            key[lengths_to_offsets(sizes)[:-1] + rng.integers(sizes)], sizes
        )
        partition_ids = (
            np.repeat(3 * np.arange(len(sizes)), sizes) + (key >= pivot) + (key > pivot)
        )
        order[positions] = np.sort(partition_ids << 32 | row_indices) & 0xFFFFFFFF
        depths = (depths[:, None] + (0, 1, 0)).ravel()
        sizes = np.bincount(partition_ids, minlength=len(depths))
        is_unsorted = (sizes > 1) & (depths < keys.shape[1])
        positions = positions[np.repeat(is_unsorted, sizes)]
        sizes = sizes[is_unsorted]
        depths = depths[is_unsorted]
    return order


def common_prefix_lengths(rows: np.ndarray) -> np.ndarray:
    """Return the longest common prefix (LCP) length, in bytes, of each row and the previous row.

    The first entry is zero, and an extra zero is appended at the end.
    """
    prefix_lengths = np.zeros(len(rows) + 1, np.int32)
    if rows.size:
        mismatches = rows[1:] != rows[:-1]
        prefix_lengths[1:-1] = np.where(
            mismatches.any(axis=1), mismatches.argmax(axis=1), rows.shape[1]
        )
    return prefix_lengths
