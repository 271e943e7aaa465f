"""Jaccard similarity of word shingles, computed from sketches or full sets within a single task."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_128_digest

from streamwatch.llm import arrays, hyperminhash
from streamwatch.llm.group_links import Matches
from streamwatch.llm.words import hash_words, split_words


@dataclass(frozen=True)
class JaccardSimilarity:
    """Links two texts if the Jaccard similarity of their shingle sets is at least ``percent``.

    Texts are split on ASCII whitespace, and only A to Z are lowercased. A text with fewer than
    ``shingle_words`` words forms a single shingle. Shingles are compared as 64-bit hashes. LSH
    banding misses a pair exactly at the threshold with probability at most ``miss_chance``, and
    misses more similar pairs far less often.
    """

    shingle_words: int = 5
    percent: int = 80
    miss_chance: float = 1e-5

    def shingle(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's sorted, distinct shingle hashes as a flat array and its offsets."""
        words = split_words(pc.ascii_lower(texts))
        size = self.shingle_words
        n_words = np.diff(words.bounds)
        # Zero-pad each text so that a short text still fills one shingle.
        pad_positions = np.repeat(words.bounds[1:], size)
        padded = np.insert(hash_words(words.vocabulary)[words.codes], pad_positions, 0)
        window_hashes = arrays.hash_columns(
            padded[i : len(padded) - size + i] for i in range(size)
        )
        n_shingles = np.maximum(n_words - size + 1, n_words > 0)
        starts = words.bounds[:-1] + size * np.arange(len(texts))
        hashes = arrays.mix64(window_hashes[arrays.concat_ranges(starts, n_shingles)])
        offsets = arrays.lengths_to_offsets(n_shingles)
        for start, end in pairwise(offsets.tolist()):
            hashes[start:end].sort()
        distinct_indices = arrays.run_offsets(arrays.segment_ids(offsets), hashes)[:-1]
        return hashes[distinct_indices], np.searchsorted(distinct_indices, offsets)

    def full_sets(self, texts: pa.Array) -> pa.Array:
        """Return each text's shingle hashes as a list."""
        hashes, offsets = self.shingle(texts)
        return arrays.to_list_array(hashes.view(np.int64), offsets)

    def summarize(self, texts: pa.Array) -> pa.Array:
        """Return the size, 128-bit fingerprint and sketch of each text's shingle set."""
        hashes, offsets = self.shingle(texts)
        registers = hyperminhash.sketch(hashes, offsets)
        fingerprints = [
            xxh3_128_digest(hashes[start:end])
            for start, end in pairwise(offsets.tolist())
        ]
        return arrays.to_struct_array(
            size=np.diff(offsets),
            fingerprint=pa.array(fingerprints, pa.binary()),
            payload=arrays.to_binary_array(
                registers, np.arange(len(offsets)) * hyperminhash.BUCKETS
            ),
        )

    def bands(self, sketches: pa.Array) -> pa.Array:
        """Return the LSH bucket keys of each sketch."""
        rows_per_band = hyperminhash.rows_per_band(self.percent / 100, self.miss_chance)
        keys = hyperminhash.band_keys(_decode_registers(sketches), rows_per_band)
        return arrays.to_list_array(
            keys.ravel(), np.arange(len(keys) + 1) * keys.shape[1]
        )

    def seem_close(
        self,
        left: pa.Array,
        right: pa.Array,
        left_sizes: pa.Array,
        right_sizes: pa.Array,
    ) -> pa.Array:
        """Return whether each pair of sketches may reach the similarity threshold."""
        pair_args = (
            _decode_registers(left),
            _decode_registers(right),
            left_sizes.to_numpy(),
            right_sizes.to_numpy(),
        )
        return pa.array(
            hyperminhash.may_reach_similarity(self.percent / 100, *pair_args)
        )

    def match_sketches(self, sketches: pa.Array, sizes: np.ndarray) -> Matches:
        """Build a matcher that applies the approximate ``seem_close`` check within a tile."""
        registers = _decode_registers(sketches)
        return lambda row, others: hyperminhash.may_reach_similarity(
            self.percent / 100,
            registers[row],
            registers[others],
            sizes[row],
            sizes[others],
        )

    def match_sets(self, shingle_sets: pa.Array, sizes: np.ndarray) -> Matches:
        """Build an exact Jaccard matcher for a tile. Shingles unique to one set are not probed."""
        hashes = shingle_sets.flatten().to_numpy()
        _, codes, doc_freqs = np.unique(hashes, return_inverse=True, return_counts=True)
        is_shared = doc_freqs[codes] > 1
        n_shared = arrays.segment_sums(
            is_shared.astype(np.int64), arrays.lengths_to_offsets(sizes)
        )
        codes, offsets = codes[is_shared], arrays.lengths_to_offsets(n_shared)
        last_probe = np.full(len(doc_freqs), -1, np.int32)

        def meets_threshold(
            n_common: np.ndarray, total_sizes: np.ndarray
        ) -> np.ndarray:
            return 100 * n_common >= self.percent * (total_sizes - n_common)

        def match_row(row: int, others: np.ndarray) -> np.ndarray:
            total_sizes = sizes[row] + sizes[others]
            is_match = meets_threshold(
                np.minimum(n_shared[row], n_shared[others]), total_sizes
            )
            if is_match.any():
                candidates = others[is_match]
                last_probe[codes[offsets[row] : offsets[row + 1]]] = row
                candidate_codes = codes[
                    arrays.concat_ranges(offsets[candidates], n_shared[candidates])
                ]
                hits = (last_probe[candidate_codes] == row).astype(np.int64)
                n_common = arrays.segment_sums(
                    hits, arrays.lengths_to_offsets(n_shared[candidates])
                )
                is_match[is_match] = meets_threshold(n_common, total_sizes[is_match])
            return is_match

        return match_row


def _decode_registers(sketches: pa.Array) -> np.ndarray:
    return (
        arrays.to_flat_bytes(sketches)[0]
        .view(np.uint16)
        .reshape(-1, hyperminhash.BUCKETS)
    )
