"""HyperMinHash sketches (Yu and Weber, "HyperMinHash: MinHash in LogLog space", 2020).

The high bits of an element's hash select one of 256 buckets. Each bucket stores the minimum of the
remaining bits as a 16-bit float: the leading-zero count followed by ten mantissa bits. Zero marks
an empty bucket. A sketch takes 512 bytes regardless of set size.
"""

from __future__ import annotations

from functools import cache

import numpy as np

from streamwatch.llm import arrays

BUCKETS = 256

_REMAINDER_BITS = 56
_MANTISSA_BITS = 10
_FLOAT_BITS = 53
_SIMILARITY_MARGIN = 0.05


def sketch(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Build one row of registers per set from its unsigned 64-bit hashes, sorted ascending."""
    flat_indices = arrays.segment_ids(offsets) * BUCKETS + (
        hashes >> _REMAINDER_BITS
    ).astype(np.int64)
    min_positions = arrays.run_offsets(flat_indices)[:-1]
    remainders = hashes[min_positions] << (64 - _REMAINDER_BITS) >> (64 - _FLOAT_BITS)
    fractions, exponents = np.frexp(np.maximum(remainders, 1))
    leading_zeros = _FLOAT_BITS - exponents
    mantissas = ((2 * fractions - 1) * (1 << _MANTISSA_BITS)).astype(np.int32)
    registers = np.zeros((len(offsets) - 1, BUCKETS), np.uint16)
    registers.flat[flat_indices[min_positions]] = (
        leading_zeros + 1
    ) << _MANTISSA_BITS | mantissas
    return registers


def rows_per_band(threshold: float, max_miss_rate: float) -> int:
    """Return the largest LSH band width that meets ``max_miss_rate`` for pairs at ``threshold``.

    In small sets, a few elements are masked by others in the same bucket, which affects all bands
    at once. The width is therefore chosen for a slightly lower similarity.
    """
    widths = range(1, BUCKETS + 1)
    adjusted = max(threshold - _SIMILARITY_MARGIN, 0)
    valid_widths = (
        rows
        for rows in widths
        if (1 - adjusted**rows) ** (BUCKETS // rows) <= max_miss_rate
    )
    return max(valid_widths, default=1)


def band_keys(registers: np.ndarray, band_width: int) -> np.ndarray:
    """Return one signed 64-bit key per LSH band for each sketch. Sets must be non-empty."""
    n_bands = BUCKETS // band_width
    banded = _densify(registers)[:, : n_bands * band_width].reshape(
        len(registers), n_bands, band_width
    )
    band_ids = np.broadcast_to(np.arange(1, n_bands + 1), banded.shape[:2])
    return arrays.hash_columns([band_ids, *banded.transpose(2, 0, 1)]).view(np.int64)


def estimate_jaccard(
    left: np.ndarray, right: np.ndarray, left_sizes: np.ndarray, right_sizes: np.ndarray
) -> np.ndarray:
    """Return the fraction of occupied buckets that match, corrected for expected collisions."""
    n_matching, n_occupied = _compare_registers(left, right)
    return (
        np.maximum(n_matching - expected_collisions(left_sizes, right_sizes), 0)
        / n_occupied
    )


def expected_collisions(left_sizes: np.ndarray, right_sizes: np.ndarray) -> np.ndarray:
    """Return the expected number of matching registers for two disjoint sets of the given sizes.

    A bucket's minimum is approximately exponentially distributed. Two minima with the same
    leading-zero count collide if they fall into the same equal-width mantissa interval.
    """
    left_rate, right_rate = (
        np.asarray(sizes)[..., None] / BUCKETS for sizes in (left_sizes, right_sizes)
    )
    lower = 0.5 ** np.arange(1, 33)
    total_rate = np.maximum(left_rate + right_rate, 1 / BUCKETS)
    densities = (
        left_rate
        * right_rate
        / total_rate
        * (np.exp(-total_rate * lower) - np.exp(-2 * total_rate * lower))
    )
    return BUCKETS * (densities * lower).sum(axis=-1) / (1 << _MANTISSA_BITS)


def may_reach_similarity(
    threshold: float,
    left: np.ndarray,
    right: np.ndarray,
    left_sizes: np.ndarray,
    right_sizes: np.ndarray,
) -> np.ndarray:
    """Return whether each pair's estimate is at least ``threshold`` minus five standard errors."""
    left, right = np.broadcast_arrays(left, right)
    left_sizes, right_sizes = np.broadcast_arrays(left_sizes, right_sizes)
    n_matching, n_occupied = _compare_registers(left, right)
    # Finite population correction: occupied buckets sample the union without replacement, so small
    # sets are almost fully observed.
    correction = np.maximum(
        1 - n_occupied * (1 + threshold) / (left_sizes + right_sizes), 0
    )
    cutoff = (
        threshold
        - 5 * np.sqrt(threshold * (1 - threshold) * correction / n_occupied)
        - 1 / n_occupied
    )
    candidates = np.flatnonzero(n_matching >= cutoff * n_occupied)
    pairs = (values[candidates] for values in (left, right, left_sizes, right_sizes))
    may_match = np.zeros(len(left), bool)
    may_match[candidates] = estimate_jaccard(*pairs) >= cutoff[candidates]
    return may_match


def _compare_registers(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    n_occupied = ((left | right) != 0).sum(axis=-1, dtype=np.int16)
    return n_occupied - (left != right).sum(axis=-1, dtype=np.int16), np.maximum(
        n_occupied, 1
    )


def _densify(registers: np.ndarray) -> np.ndarray:
    """Fill each empty bucket from the first occupied bucket in its own fixed random probe order.

    Otherwise all small sets would collide on their empty bands (Shrivastava, "Optimal Densification
    for Fast and Accurate Minwise Hashing", 2017).
    """
    densified = registers.astype(np.uint32)
    rows, buckets = np.nonzero(registers == 0)
    for probes in _densification_probe_orders():
        probed_values = registers[rows, probes[buckets]]
        is_hit = probed_values != 0
        densified[rows[is_hit], buckets[is_hit]] = (
            probes[buckets[is_hit]] << 16 | probed_values[is_hit]
        )
        rows, buckets = rows[~is_hit], buckets[~is_hit]
        if not len(rows):
            break
    return densified


@cache
def _densification_probe_orders() -> np.ndarray:
    return np.argsort(
        arrays.mix64(np.arange(BUCKETS**2)).reshape(BUCKETS, BUCKETS), axis=0
    )
