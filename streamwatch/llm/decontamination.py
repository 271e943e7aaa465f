"""Detect benchmark contamination in training text, allowing for word substitutions.

A spaced seed hashes only the words at a mask's 1 positions, so it tolerates substitutions at the 0
positions (Ma, Tromp and Li, "PatternHunter", 2002). The corpus and benchmark are joined on seeds,
and each candidate alignment is verified word by word. The masks are validated to guarantee a seed
hit for every qualifying overlap, so the result equals that of an exhaustive comparison.

A size-limited Bloom filter avoids shuffling the full corpus: only excerpts around seeds that may be
in the benchmark are stored and joined. An oversized benchmark raises the false positive rate but
does not affect the result. ``seed_join`` handles skew from phrases shared by many items.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    coalesce,
    col,
    collect_list,
    greatest,
    inline,
    least,
    lit,
    size,
    sort_array,
    struct,
    xxhash64,
)

from streamwatch.llm import arrays
from streamwatch.llm.batches import (
    Batches,
    map_batches,
    iter_chunk_slices,
    sanitize_text,
)
from streamwatch.llm.identity import DOC_KEY, select_keyed_texts, text_digest
from streamwatch.llm.seed_join import HOT_SEED_THRESHOLD, SeedJoin
from streamwatch.llm.words import hash_words, normalize_words, split_words
from streamwatch.workspace import materialize, scratch

MAX_FILTER_BITS = 1 << 29

_FILTER_BITS_PER_SEED = 64
_FILTER_PROBES = 6
_WORDS_SCHEMA = "words array<struct<hash long, start long, end long>>"
_SEEDS_SCHEMA = "seeds array<struct<seed long, place long>>"


def _set_bit_positions(mask: str) -> list[int]:
    return [pos for pos, digit in enumerate(mask) if digit == "1"]


@dataclass(frozen=True)
class OverlapRule:
    """Defines an overlap as ``window`` aligned words with at most ``substitutions`` mismatches.

    Items shorter than the window must match exactly and in full. Items with fewer than
    ``shortest_item`` words are ignored because they would match by chance. Word comparison
    ignores case and non-alphanumeric characters.
    """

    window: int = 13
    substitutions: int = 3
    shortest_item: int = 8
    masks: tuple[str, ...] = (
        "1111011",
        "11001111",
        "1110100011",
        "11010001011",
        "101000010111",
    )

    def __post_init__(self) -> None:
        placements = [
            {shift + pos for pos in _set_bit_positions(mask)}
            for mask in self.masks
            for shift in range(self.window - len(mask) + 1)
        ]
        for substituted in combinations(range(self.window), self.substitutions):
            if not any(placement.isdisjoint(substituted) for placement in placements):
                raise ValueError(
                    f"no mask finds a window whose words {substituted} are replaced"
                )
        if min(map(len, self.masks)) > self.shortest_item:
            raise ValueError("no mask fits into the shortest item")


def find_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: OverlapRule = OverlapRule(),
    max_filter_bits: int = MAX_FILTER_BITS,
    crowd: int = HOT_SEED_THRESHOLD,
) -> DataFrame:
    """Find the spans of each document that overlap a benchmark item.

    ``benchmark`` must have ``item_id`` and ``text``. The result has ``doc_id``, ``digest``,
    ``item_id``, ``start``, ``end``, ``n_words`` and ``n_substituted``. Overlapping or adjacent
    windows of one alignment are merged. Offsets are in code points and ``end`` is exclusive.
    Items with identical words are deduplicated to their smallest id, and ``digest`` distinguishes
    texts that share a ``doc_id``. ``max_filter_bits`` and ``crowd`` (the hot seed threshold, see
    ``SeedJoin``) affect only performance.

    Null and empty texts never match, duplicate rows add no overlaps, and null ids are preserved.
    Texts are never truncated, extra columns are ignored, and empty input gives empty output.
    """
    with scratch(docs.sparkSession) as store:
        texts = benchmark.select(
            col("item_id").cast("long"), sanitize_text("text").alias("text")
        )
        items = map_batches(
            texts,
            partial(_compute_item_seeds, rule),
            f"item_id long, item_words array<long>, {_SEEDS_SCHEMA}",
        )
        items = items.groupBy("item_words", "seeds").agg(
            F.min("item_id").alias("item_id")
        )
        items = store(
            items.withColumn("item", xxhash64("item_words")), "benchmark-items"
        )
        item_seeds = items.select(inline("seeds"))

        bloom_filter = docs.sparkSession.sparkContext.broadcast(
            _build_bloom_filter(item_seeds, max_filter_bits)
        )
        excerpts = map_batches(
            select_keyed_texts(docs),
            partial(_extract_candidate_excerpts, rule, bloom_filter),
            f"doc_id long, digest long, {_WORDS_SCHEMA}, {_SEEDS_SCHEMA}",
        )
        excerpts = store(
            excerpts.withColumn("excerpt", xxhash64(*DOC_KEY, "words")), "excerpts"
        )

        max_seed_offset = rule.window - min(map(len, rule.masks))
        seed_join = SeedJoin(
            rule.window, rule.substitutions, max_seed_offset, store, crowd
        )
        verified = map_batches(
            _align_words(excerpts, items, seed_join.alignments(excerpts, items)),
            partial(_verify_alignments, rule),
            "doc_id long, digest long, item_id long,"
            " start long, end long, n_words long, n_substituted long",
        )
        return materialize(verified.distinct(), "benchmark-overlaps")


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Return ``doc_id``, a ``contaminated`` flag and the sorted ``overlaps`` for each row.

    Overlaps come from ``find_overlaps``. Each row is evaluated on its own text, even if its id is
    null or duplicated.
    """
    overlap_struct = struct("start", "end", "item_id", "n_words", "n_substituted")
    overlaps = (
        find_overlaps(docs, benchmark, rule)
        .groupBy(DOC_KEY)
        .agg(sort_array(collect_list(overlap_struct)).alias("overlaps"))
    )
    keys = docs.select("doc_id", text_digest().alias("digest"))
    return keys.join(
        overlaps, _matches_doc_key(overlaps, keys["doc_id"], keys["digest"]), "left"
    ).select(
        keys["doc_id"],
        col("overlaps").isNotNull().alias("contaminated"),
        coalesce("overlaps", array()).alias("overlaps"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Drop the rows that ``flag_contaminated`` would flag, preserving all columns."""
    contaminated_keys = find_overlaps(docs, benchmark, rule).select(DOC_KEY).distinct()
    join_condition = _matches_doc_key(
        contaminated_keys, docs["doc_id"], text_digest(docs["text"])
    )
    return docs.join(contaminated_keys, join_condition, "left_anti")


def _matches_doc_key(df: DataFrame, doc_id: Column, digest: Column) -> Column:
    return df["doc_id"].eqNullSafe(doc_id) & (df["digest"] == digest)


class _SeededTexts:
    """Normalized word hashes and spaced seeds for a batch of texts."""

    def __init__(
        self, texts: pa.Array, rule: OverlapRule, bits: np.ndarray | None = None
    ) -> None:
        self.words = split_words(texts)
        hashes = hash_words(normalize_words(self.words.vocabulary))[self.words.codes]
        self.chosen = np.flatnonzero(hashes != hash_words([""]))
        self.hashes = hashes[self.chosen]
        self.bounds = np.searchsorted(self.chosen, self.words.bounds)
        seeds_per_mask = [self._seeds_of(mask, bits) for mask in rule.masks]
        seeds, positions = map(np.concatenate, zip(*seeds_per_mask))
        order = np.argsort(positions, kind="stable")
        self.seeds = seeds[order].view(np.int64)
        self.places = positions[order]

    def seed_lists(self, starts: np.ndarray) -> pa.Array:
        """Split the seeds into lists at word offsets ``starts``, with positions relative to each."""
        bounds = np.append(np.searchsorted(self.places, starts), len(self.places))
        positions = self.places - starts[arrays.segment_ids(bounds)]
        return arrays.to_list_array(
            arrays.to_struct_array(seed=self.seeds, place=positions), bounds
        )

    def _seeds_of(
        self, mask: str, bits: np.ndarray | None
    ) -> tuple[np.ndarray, np.ndarray]:
        n_seeds = max(len(self.hashes) - len(mask) + 1, 0)
        seeds = arrays.hash_columns(
            self.hashes[pos : pos + n_seeds] for pos in _set_bit_positions(mask)
        )
        seeds += hash_words([mask])
        positions = (
            np.arange(n_seeds) if bits is None else _query_bloom_filter(seeds, bits)
        )
        text_ends = self.bounds[np.searchsorted(self.bounds, positions, "right")]
        positions = positions[positions + len(mask) <= text_ends]
        return seeds[positions], positions


def _compute_item_seeds(rule: OverlapRule, batches: Batches) -> Batches:
    for batch in batches:
        for chunk in iter_chunk_slices(batch["text"]):
            seeded = _SeededTexts(batch["text"][chunk], rule)
            columns = {
                "item_id": batch["item_id"][chunk],
                "item_words": arrays.to_list_array(
                    seeded.hashes.view(np.int64), seeded.bounds
                ),
                "seeds": seeded.seed_lists(seeded.bounds[:-1]),
            }
            yield pa.record_batch(columns).filter(
                np.diff(seeded.bounds) >= rule.shortest_item
            )


def _extract_candidate_excerpts(
    rule: OverlapRule, bits: Broadcast, batches: Batches
) -> Batches:
    """Yield the word spans within one window of any seed that passes the Bloom filter."""
    for batch in batches:
        for chunk in iter_chunk_slices(batch["text"]):
            seeded = _SeededTexts(batch["text"][chunk], rule, bits.value)
            bounds, positions = seeded.bounds, seeded.places
            row_ids = np.searchsorted(bounds, positions, "right") - 1
            # Offset by row index so that spans from different texts are never merged.
            starts, ends = arrays.merge_spans(
                np.maximum(positions - rule.window, bounds[row_ids]) + row_ids,
                np.minimum(positions + rule.window, bounds[row_ids + 1]) + row_ids,
            )
            row_ids = (
                np.searchsorted(bounds + np.arange(len(bounds)), starts, "right") - 1
            )
            word_indices = arrays.concat_ranges(starts - row_ids, ends - starts)
            word_starts = seeded.words.starts(seeded.chosen[word_indices])
            words = arrays.to_struct_array(
                hash=seeded.hashes[word_indices].view(np.int64),
                start=word_starts,
                end=word_starts + seeded.words.lengths(seeded.chosen[word_indices]),
            )
            yield pa.record_batch(
                {
                    **{name: batch[name][chunk].take(row_ids) for name in DOC_KEY},
                    "words": arrays.to_list_array(
                        words, arrays.lengths_to_offsets(ends - starts)
                    ),
                    "seeds": seeded.seed_lists(starts - row_ids),
                }
            )


def _align_words(
    excerpts: DataFrame, items: DataFrame, alignments: DataFrame
) -> DataFrame:
    """Slice the excerpt and item word arrays to the range they share in each alignment."""
    aligned = alignments.join(items.select("item", "item_id", "item_words"), "item")
    aligned = aligned.join(excerpts.select("excerpt", *DOC_KEY, "words"), "excerpt")
    excerpt_offset, item_offset = (
        greatest(sign * col("shift"), lit(0)) for sign in (1, -1)
    )
    length = least(size("words") - excerpt_offset, size("item_words") - item_offset)
    return aligned.select(
        *DOC_KEY,
        "item_id",
        size("item_words").alias("item_length"),
        F.slice("words", excerpt_offset + 1, length).alias("words"),
        F.slice("item_words", item_offset + 1, length).alias("item_words"),
    )


def _verify_alignments(rule: OverlapRule, batches: Batches) -> Batches:
    for batch in batches:
        bounds = arrays.lengths_to_offsets(batch["words"].value_lengths().to_numpy())
        row_ids = arrays.segment_ids(bounds)
        words = batch["words"].flatten()
        is_mismatch = (
            words.field("hash").to_numpy() != batch["item_words"].flatten().to_numpy()
        )
        mismatch_cumsum = arrays.lengths_to_offsets(is_mismatch)
        window_sizes = np.minimum(batch["item_length"].to_numpy(), rule.window)[row_ids]
        starts = np.flatnonzero(
            np.arange(len(row_ids)) + window_sizes <= bounds[row_ids + 1]
        )
        max_mismatches = np.where(
            window_sizes[starts] == rule.window, rule.substitutions, 0
        )
        starts = starts[
            mismatch_cumsum[starts + window_sizes[starts]] - mismatch_cumsum[starts]
            <= max_mismatches
        ]
        shifted_starts = starts + row_ids[starts]
        starts, ends = arrays.merge_spans(
            shifted_starts, shifted_starts + window_sizes[starts]
        )
        span_rows = (
            np.searchsorted(bounds + np.arange(len(bounds)), starts, "right") - 1
        )
        # Trim each overlap to its first and last matching words.
        match_positions = np.flatnonzero(~is_mismatch)
        first_matches = match_positions[
            np.searchsorted(match_positions, starts - span_rows)
        ]
        last_matches = match_positions[
            np.searchsorted(match_positions, ends - span_rows) - 1
        ]
        yield pa.record_batch(
            {
                **{name: batch[name].take(span_rows) for name in DOC_KEY},
                "item_id": batch["item_id"].take(span_rows),
                "start": words.field("start").take(first_matches),
                "end": words.field("end").take(last_matches),
                "n_words": last_matches + 1 - first_matches,
                "n_substituted": mismatch_cumsum[last_matches]
                - mismatch_cumsum[first_matches],
            }
        )


def _build_bloom_filter(item_seeds: DataFrame, max_bits: int) -> np.ndarray:
    """Build a Bloom filter as a power-of-two number of 64-bit words, capped at ``max_bits`` bits."""
    target_bits = min(2 * _FILTER_BITS_PER_SEED * item_seeds.count(), max_bits)
    bits = np.zeros(1 << max(target_bits.bit_length() - 7, 0), np.uint64)
    n_words = len(bits)

    def compute_bit_masks(batches: Batches) -> Batches:
        for batch in batches:
            for probe in range(_FILTER_PROBES):
                word_idx, mask = _bloom_probe(
                    batch["seed"].to_numpy().view(np.uint64), probe, n_words
                )
                yield pa.record_batch({"word": word_idx, "mask": mask.view(np.int64)})

    bit_masks = map_batches(
        item_seeds.select("seed"), compute_bit_masks, "word long, mask long"
    )
    table = bit_masks.groupBy("word").agg(bit_or("mask").alias("mask")).toArrow()
    bits[table["word"].to_numpy()] = table["mask"].to_numpy().view(np.uint64)
    return bits


def _query_bloom_filter(seeds: np.ndarray, bits: np.ndarray) -> np.ndarray:
    positions = np.arange(len(seeds))
    for probe in range(_FILTER_PROBES):
        word_idx, mask = _bloom_probe(seeds, probe, len(bits))
        hits = np.flatnonzero(bits[word_idx] & mask != 0)
        seeds, positions = seeds[hits], positions[hits]
    return positions


def _bloom_probe(
    seeds: np.ndarray, probe: int, n_words: int
) -> tuple[np.ndarray, np.ndarray]:
    hashes = arrays.mix64(seeds + np.uint64(probe)) if probe else seeds
    return (hashes >> 38).view(np.int64) & (n_words - 1), np.uint64(1) << (
        hashes >> 32 & 63
    )
