"""Compact suffix encoding for cheap shuffles, and range partitioning of the encoded suffixes.

Finding repeats of ``window`` bytes needs only the first ``window`` bytes of each suffix, but
shuffling even those would multiply the corpus size by the window size. Each suffix is therefore
keyed by its *anchor* (minimizer): the substring of up to 32 bytes with the lowest hash in its
window. Equal windows have equal anchors, and adjacent suffixes usually share the same anchor
position. They are shuffled as one *bundle* that stores their shared bytes once, which takes about
3.3 bytes per byte of text at a window of 200.

Suffixes are sorted by anchor, distance to the anchor, window content and finally a position hash.
The hash breaks ties, so the splitters (range boundaries) produce balanced buckets even when one
passage makes up a third of the corpus.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from functools import cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from zstandard import ZstdCompressor, ZstdDecompressor

from streamwatch.llm import arrays

_BUNDLE_DTYPE = np.dtype(
    [
        ("doc", "i8"),
        (
            "digest",
            "i8",
        ),  # Hash of the text, to distinguish documents that share an id.
        ("start", "i8"),  # Offset of the first suffix in its document.
        ("count", "i8"),  # Number of suffixes, which start at consecutive byte offsets.
        ("lead", "i8"),  # Distance from the first suffix to the anchor.
        ("repeated", "i8"),  # Number of leading bytes already known to be repeats.
        ("at", "i8"),  # Offset of the first suffix in the shared data buffer.
    ]
)
_SERIALIZED_FIELDS = _BUNDLE_DTYPE.names[:-1]

_MAX_ANCHOR_BYTES = 32
_SUFFIXES_PER_SECTION = 1 << 16
_SUFFIXES_PER_CHUNK = 1 << 21
_ROWS_PER_BATCH = 1 << 15

_HASH_MULTIPLIERS = arrays.mix64(np.arange(6)).astype(np.uint32) | np.uint32(1)


def get_anchor_size(window: int) -> int:
    """Return the anchor size in bytes: a power of two that is small relative to the window."""
    return min(1 << max(window.bit_length() - 3, 0), _MAX_ANCHOR_BYTES)


@dataclass(frozen=True)
class Bundles:
    """Suffix bundles and their data buffer, which extends two windows past them on each side."""

    window: int
    rows: np.ndarray
    data: np.ndarray

    @property
    def anchors(self) -> np.ndarray:
        """Offset of each bundle's anchor in the data buffer."""
        return self.rows["at"] + self.rows["lead"]

    def read(self, offsets: np.ndarray, size: int) -> np.ndarray:
        """Read ``size`` bytes at each buffer offset into a matrix with one row per offset."""
        return sliding_window_view(self.data, size)[offsets]

    def sort_keys(
        self, bundle_indices: np.ndarray, suffix_indices: np.ndarray
    ) -> np.ndarray:
        """Build a binary sort key for suffix ``suffix_indices[i]`` of bundle ``bundle_indices[i]``."""
        rows = self.rows[bundle_indices]
        position_hashes = arrays.mix64(
            _hash_doc_keys(rows) + rows["start"] + suffix_indices
        )
        key_parts = [
            self.read(rows["at"] + rows["lead"], get_anchor_size(self.window)),
            (rows["lead"] - suffix_indices).astype(">u4")[:, None].view(np.uint8),
            self.read(rows["at"] + suffix_indices, self.window),
            position_hashes[:, None].view(np.uint8),
        ]
        return _to_byte_strings(np.hstack(key_parts))

    def sample(self, fraction: float) -> np.ndarray:
        """Return sort keys for about ``fraction`` of the suffixes, sampled by position hash."""
        n_distances = self.window - get_anchor_size(self.window) + 1
        anchor_positions = self.rows["start"] + self.rows["lead"]
        hashes = arrays.mix64(_hash_doc_keys(self.rows) ^ anchor_positions)
        suffix_indices = (hashes % n_distances).astype(np.int64)
        sampled = np.flatnonzero(
            (hashes / 2.0**64 < fraction * n_distances)
            & (suffix_indices < self.rows["count"])
        )
        return self.sort_keys(sampled, suffix_indices[sampled])


def get_sort_key_dtype(window: int) -> np.dtype:
    """Return the dtype of the keys built by ``Bundles.sort_keys``."""
    return np.dtype(f"S{get_anchor_size(window) + 4 + window + 8}")


def bundle_suffixes(
    doc_ids: np.ndarray, digests: np.ndarray, texts: pa.Array, window: int
) -> Iterator[Bundles]:
    """Bundle all suffixes of at least ``window`` bytes, in bounded chunks for any text length."""
    data, offsets = arrays.to_flat_bytes(texts)
    n_suffixes = np.maximum(np.diff(offsets) - window + 1, 0)
    n_sections = -(-n_suffixes // _SUFFIXES_PER_SECTION)
    doc_indices = arrays.segment_ids(arrays.lengths_to_offsets(n_sections))
    sections = np.zeros(len(doc_indices), _BUNDLE_DTYPE)
    sections["doc"], sections["digest"] = doc_ids[doc_indices], digests[doc_indices]
    sections["start"] = (
        arrays.concat_ranges(np.zeros_like(n_sections), n_sections)
        * _SUFFIXES_PER_SECTION
    )
    sections["count"] = np.minimum(
        n_suffixes[doc_indices] - sections["start"], _SUFFIXES_PER_SECTION
    )
    sections["at"] = offsets[doc_indices] + sections["start"]
    for start, end in pairwise(
        arrays.run_offsets(sections["at"] // _SUFFIXES_PER_CHUNK)
    ):
        chunk = sections[start:end].copy()
        chunk_data = data[
            chunk["at"][0] : chunk["at"][-1] + chunk["count"][-1] + window - 1
        ]
        chunk["at"] -= chunk["at"][0]
        rows = _split_at_anchors(chunk, _find_anchor_positions(chunk_data, window))
        rows["at"] += 2 * window
        yield _deduplicate_periodic_bundles(
            Bundles(window, rows, np.pad(chunk_data, 2 * window))
        )


def choose_splitters(sample: np.ndarray, n_buckets: int) -> np.ndarray:
    """Select up to ``n_buckets - 1`` evenly spaced keys from a sample as range boundaries."""
    if not len(sample):
        return sample
    return np.unique(
        np.sort(sample)[np.arange(1, n_buckets) * len(sample) // n_buckets]
    )


def partition_bundles(
    bundles: Bundles, splitters: np.ndarray
) -> Iterator[tuple[int, Bundles]]:
    """Range-partition the suffixes and yield ``(bucket, bundles)`` batches.

    A suffix's bucket is the number of splitters below it. Each splitter is itself a corpus suffix
    and is emitted both as the last suffix of one bucket and as the first of the next, so adjacent
    suffixes are still compared across bucket boundaries.
    """
    size = get_anchor_size(bundles.window)
    anchors = _to_byte_strings(bundles.read(bundles.anchors, size))
    splitter_anchors = splitters.astype(anchors.dtype)
    buckets = np.searchsorted(splitter_anchors, anchors)
    on_boundary = buckets != np.searchsorted(splitter_anchors, anchors, "right")
    split_rows, split_buckets = _split_at_bucket_boundaries(
        replace(bundles, rows=bundles.rows[on_boundary]),
        buckets[on_boundary],
        splitters,
    )
    rows = np.concatenate([bundles.rows[~on_boundary], split_rows])
    buckets = np.concatenate([buckets[~on_boundary], split_buckets])
    order = np.argsort(buckets, kind="stable")
    batch_offsets = arrays.run_offsets(
        buckets[order], np.arange(len(order)) // _ROWS_PER_BATCH
    )
    for start, end in pairwise(batch_offsets):
        yield int(buckets[order[start]]), replace(bundles, rows=rows[order[start:end]])


def serialize_bundles(bundles: Bundles) -> bytes:
    """Serialize bundles into a compressed block, including only the text bytes they reference."""
    rows = bundles.rows
    max_length = 2 * bundles.window
    compress = _get_compressor().compress
    lengths = (rows["count"] + bundles.window - 1).astype(np.int32)
    text = bundles.read(rows["at"], max_length)[
        np.arange(max_length, dtype=np.int32) < lengths[:, None]
    ]
    fields = compress(
        np.concatenate([rows[name] for name in _SERIALIZED_FIELDS]).tobytes()
    )
    return len(fields).to_bytes(4) + fields + compress(text)


def deserialize_bundles(blocks: Iterable[bytes], window: int) -> Bundles:
    """Deserialize and concatenate one or more blocks written by ``serialize_bundles``."""
    decompress = ZstdDecompressor().decompress
    padding, fields, texts = bytes(2 * window), [], []
    for block in blocks:
        text_start = 4 + int.from_bytes(block[:4])
        field_values = np.frombuffer(decompress(block[4:text_start]), np.int64)
        fields.append(field_values.reshape(len(_SERIALIZED_FIELDS), -1))
        texts.append(decompress(block[text_start:]))
    columns = np.hstack(fields)
    rows = np.zeros(columns.shape[1], _BUNDLE_DTYPE)
    for name, column in zip(_SERIALIZED_FIELDS, columns):
        rows[name] = column
    rows["at"] = (
        len(padding) + arrays.lengths_to_offsets(rows["count"] + window - 1)[:-1]
    )
    return Bundles(
        window, rows, np.frombuffer(b"".join([padding, *texts, padding]), np.uint8)
    )


@cache
def _get_compressor() -> ZstdCompressor:
    return ZstdCompressor(level=1)


def _hash_doc_keys(rows: np.ndarray) -> np.ndarray:
    return arrays.mix64(rows["doc"]).view(np.int64) ^ rows["digest"]


def _find_anchor_positions(data: np.ndarray, window: int) -> np.ndarray:
    """Return the offset in ``data`` of each window's leftmost minimum-hash substring."""
    size = get_anchor_size(window)
    n_candidates = window - size + 1
    positions = np.empty(len(data) - window + 1, np.uint32)
    for start in range(0, len(positions), _SUFFIXES_PER_SECTION):
        hashes = (
            data[start : start + _SUFFIXES_PER_SECTION + window - 1]
            * _HASH_MULTIPLIERS[-1]
        )
        for level in range(size.bit_length() - 1):
            hashes = (
                hashes[: -(1 << level)] * _HASH_MULTIPLIERS[level]
                + hashes[1 << level :]
            )
        rolling_min = hashes.astype(np.int64) << 32 | np.arange(
            start, start + len(hashes)
        )
        span = 1
        while span < n_candidates:
            shift = min(span, n_candidates - span)
            rolling_min = np.minimum(rolling_min[:-shift], rolling_min[shift:])
            span += shift
        positions[start : start + len(rolling_min)] = rolling_min & 0xFFFFFFFF
    return positions


def _split_at_anchors(sections: np.ndarray, anchor_positions: np.ndarray) -> np.ndarray:
    """Split each section into one bundle per run of consecutive suffixes that share an anchor."""
    section_ends = sections["at"] + sections["count"]
    boundaries = np.sort(
        np.concatenate(
            [arrays.run_offsets(anchor_positions), sections["at"], section_ends]
        )
    )
    starts = boundaries[:-1]
    counts = np.diff(boundaries)
    section_indices = np.searchsorted(sections["at"], starts, "right") - 1
    is_valid = (counts > 0) & (starts < section_ends[section_indices])
    rows = sections[section_indices[is_valid]]
    starts = starts[is_valid]
    rows["start"] += starts - rows["at"]
    rows["at"], rows["count"], rows["lead"] = (
        starts,
        counts[is_valid],
        anchor_positions[starts] - starts,
    )
    return rows


def _deduplicate_periodic_bundles(bundles: Bundles) -> Bundles:
    """Keep the first of each run of identical bundles from periodic text, marked as repeated."""
    rows = bundles.rows
    max_length = 2 * bundles.window
    lengths = rows["count"] + bundles.window - 1
    is_duplicate = (rows["start"] % _SUFFIXES_PER_SECTION > 0) & (
        lengths == np.roll(lengths, 1)
    )
    candidates = np.flatnonzero(is_duplicate)
    for start in range(0, len(candidates), _ROWS_PER_BATCH):
        batch = candidates[start : start + _ROWS_PER_BATCH]
        current, previous = (
            bundles.read(rows["at"][batch - lag], max_length) for lag in (0, 1)
        )
        is_duplicate[batch] = (
            (current == previous) | (np.arange(max_length) >= lengths[batch, None])
        ).all(axis=1)
    first_indices = np.flatnonzero(~is_duplicate)
    last_indices = np.append(first_indices[1:], len(rows)) - 1
    deduped = rows[first_indices]
    deduped["repeated"] = np.where(
        last_indices > first_indices,
        rows["at"][last_indices] + lengths[last_indices] - deduped["at"],
        0,
    )
    return replace(bundles, rows=deduped)


def _split_at_bucket_boundaries(
    bundles: Bundles, anchor_ranks: np.ndarray, splitters: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Split bundles that share an anchor with a splitter, returning the new rows and their buckets.

    ``anchor_ranks`` counts the splitters with a smaller anchor and is used in place of the anchor.
    Full sort keys are built only for the few suffixes that also match a splitter's anchor distance.
    """
    rows = bundles.rows
    size = get_anchor_size(bundles.window)
    bundle_indices = arrays.segment_ids(arrays.lengths_to_offsets(rows["count"]))
    suffix_indices = arrays.concat_ranges(np.zeros(len(rows), np.int64), rows["count"])
    fields = splitters.view(f"S{size}, >u4, S{splitters.itemsize - size - 4}")
    splitter_prefixes = (
        np.searchsorted(fields["f0"], fields["f0"]) * bundles.window + fields["f1"]
    )
    key_prefixes = (anchor_ranks * bundles.window + rows["lead"])[
        bundle_indices
    ] - suffix_indices
    buckets = np.searchsorted(splitter_prefixes, key_prefixes)
    tied_indices = np.flatnonzero(
        buckets != np.searchsorted(splitter_prefixes, key_prefixes, "right")
    )
    is_splitter = np.zeros(len(bundle_indices), bool)
    for start in range(0, len(tied_indices), _ROWS_PER_BATCH):
        batch = tied_indices[start : start + _ROWS_PER_BATCH]
        keys = bundles.sort_keys(bundle_indices[batch], suffix_indices[batch])
        buckets[batch] = np.searchsorted(splitters, keys)
        is_splitter[batch] = buckets[batch] != np.searchsorted(splitters, keys, "right")
    run_offsets = arrays.run_offsets(bundle_indices, buckets)
    splitter_indices = np.flatnonzero(is_splitter)
    starts = np.concatenate([run_offsets[:-1], splitter_indices])
    split_rows = rows[bundle_indices[starts]]
    n_skipped = suffix_indices[starts]
    split_rows["count"] = np.concatenate(
        [np.diff(run_offsets), np.ones_like(splitter_indices)]
    )
    split_rows["start"] += n_skipped
    split_rows["at"] += n_skipped
    split_rows["lead"] -= n_skipped
    split_rows["repeated"] *= n_skipped == 0
    return split_rows, np.concatenate(
        [buckets[run_offsets[:-1]], buckets[splitter_indices] + 1]
    )


def _to_byte_strings(matrix: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(matrix).view(f"S{matrix.shape[1]}")[:, 0]
