"""Exact substring deduplication using a distributed suffix sort.

The task is from Lee et al., "Deduplicating Training Data Makes Language Models Better" (2022).
Suffixes are range-partitioned by sampled splitters, each bucket is sorted with multikey quicksort,
and adjacent suffixes are compared, including across bucket boundaries. Comparisons use bytes rather
than hashes, so the result is exact. See ``suffixes`` for the shuffle format.

Bucket size is fixed, so the number of buckets grows with the corpus. The first shuffle creates at
most ``fan_out`` buckets, and later shuffles subdivide each bucket using its own splitters. With the
defaults, one shuffle handles 32 GB of text and two handle 130 TB.
"""

from __future__ import annotations

import math
from collections.abc import Iterable
from dataclasses import dataclass, replace
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    lit,
    octet_length,
    pmod,
    struct,
    xxhash64,
)

from streamwatch.llm import arrays, suffixes
from streamwatch.llm.batches import (
    Batches,
    iter_sorted_groups,
    map_batches,
    map_text_chunks,
    iter_chunk_slices,
)
from streamwatch.llm.identity import text_digest
from streamwatch.llm.multikey_sort import common_prefix_lengths, multikey_quicksort
from streamwatch.llm.suffixes import Bundles
from streamwatch.workspace import materialize

WINDOW = 200
SUFFIXES_PER_BUCKET = 8_000_000
FAN_OUT = 4096

_SAMPLES_PER_BUCKET = 32
_SAMPLED_BYTES_PER_KEY = 2000
_MAX_TASKS = 100_000

# A row holds either sampled sort keys, which come first in their bucket, or a block of suffixes.
_SAMPLE, _BLOCK = 0, 1
_SHUFFLE_SCHEMA = "bucket long, kind int, content binary"
_SPANS_SCHEMA = "doc long, digest long, start long, end long"
_DOC_KEY_COLUMNS = ["doc", "digest"]


def remove_repeats(
    docs: DataFrame,
    window: int = WINDOW,
    suffixes_per_bucket: int = SUFFIXES_PER_BUCKET,
    fan_out: int = FAN_OUT,
) -> DataFrame:
    """Remove repeated spans, returning ``doc_id``, ``n_bytes``, ``removed`` and ``kept``.

    A byte is removed if it lies in a ``window``-byte substring that also occurs elsewhere, in the
    same document or another. All occurrences are removed, including the first. The ``removed``
    spans are maximal, sorted, half-open UTF-8 byte ranges. They may split a character, so the
    remaining text in ``kept`` is binary.

    Returns one row per input row. Null or empty text yields empty ``removed`` and ``kept`` values.
    Duplicate rows count as repeats of each other. Spans apply only to the text they were found in,
    even if its id is null or shared with another row.
    Text is never truncated, other columns are ignored, and empty input yields empty output.
    """
    spans = find_repeats(docs, window, suffixes_per_bucket, fan_out)
    spans_by_doc = spans.groupBy(_DOC_KEY_COLUMNS).agg(
        collect_set(struct("start", "end")).alias("spans")
    )
    texts = docs.select(
        "doc_id", *_build_doc_key_columns(), _text_as_binary().alias("text")
    )
    joined = texts.join(spans_by_doc.hint("shuffle_hash"), _DOC_KEY_COLUMNS, "left")
    deduplicated = map_text_chunks(
        _remove_spans,
        "removed array<struct<start long, end long>>, kept binary",
        col("text"),
        coalesce("spans", array()),
    )
    n_bytes = octet_length("text").cast("long").alias("n_bytes")
    return joined.select("doc_id", n_bytes, deduplicated.alias("cut")).select(
        "doc_id", "n_bytes", "cut.*"
    )


def find_repeats(
    docs: DataFrame,
    window: int = WINDOW,
    suffixes_per_bucket: int = SUFFIXES_PER_BUCKET,
    fan_out: int = FAN_OUT,
) -> DataFrame:
    """Return possibly overlapping spans (``start``, ``end``) covering exactly the repeated bytes.

    Spans are keyed by the text ``digest`` and by ``doc``: the document id, or the digest if null.
    """
    texts = docs.select(*_build_doc_key_columns(), _text_as_binary().alias("text"))
    n_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 1
    n_buckets = max(
        n_bytes / suffixes_per_bucket, docs.sparkSession.sparkContext.defaultParallelism
    )
    levels = max(math.ceil(math.log(n_buckets, fan_out)), 1)
    plan = _SortPlan(window, n_bytes, levels, math.ceil(n_buckets ** (1 / levels)))
    bucketed = plan.deal_texts(texts)
    for level in range(2, levels + 1):
        bucketed = plan.deal_buckets(bucketed, level)
    spans = map_batches(bucketed, plan.sort_buckets, _SPANS_SCHEMA)
    return materialize(spans, "repeated-spans")


@dataclass(frozen=True)
class _SortPlan:
    """A sample sort with ``levels`` shuffles, each splitting a key range into ``ways`` buckets."""

    window: int
    n_bytes: int
    levels: int
    ways: int

    def deal_texts(self, texts: DataFrame) -> DataFrame:
        """Run the first shuffle, range-partitioning on fewer than ``ways`` broadcast splitters."""
        splitters_bc = texts.sparkSession.sparkContext.broadcast(
            self._first_splitters(texts)
        )

        def partition_suffixes(batches: Batches) -> Batches:
            return self._deal(
                self._bundles(batches), splitters_bc.value, parent=0, level=1
            )

        return self._shuffle(
            map_batches(texts, partition_suffixes, _SHUFFLE_SCHEMA), level=1
        )

    def deal_buckets(self, bucketed: DataFrame, level: int) -> DataFrame:
        """Repartition each bucket in a streaming pass, using splitters from its leading samples."""

        def split_buckets(batches: Batches) -> Batches:
            for bucket, bucket_batches in iter_sorted_groups(batches, "bucket"):
                splitters = self._splitters([])
                for kind, kind_batches in iter_sorted_groups(bucket_batches, "kind"):
                    if kind == _SAMPLE:
                        splitters = self._splitters(
                            chain.from_iterable(_iter_content_chunks(kind_batches))
                        )
                    else:
                        bundles = (
                            suffixes.deserialize_bundles(chunk, self.window)
                            for chunk in _iter_content_chunks(kind_batches)
                        )
                        yield from self._deal(bundles, splitters, bucket, level)

        return self._shuffle(
            map_batches(bucketed, split_buckets, _SHUFFLE_SCHEMA), level
        )

    def sort_buckets(self, batches: Batches) -> Batches:
        """Sort each bucket and yield the repeated spans found in it."""
        for _, bucket_batches in iter_sorted_groups(batches, "bucket"):
            yield _find_repeats_in_bundles(
                suffixes.deserialize_bundles(
                    chain.from_iterable(_iter_content_chunks(bucket_batches)),
                    self.window,
                )
            )

    def _first_splitters(self, texts: DataFrame) -> np.ndarray:
        text_fraction = min(self._sample_share(level=1) * _SAMPLED_BYTES_PER_KEY, 1.0)

        def sample_keys(batches: Batches) -> Batches:
            for bundles in self._bundles(batches):
                keys = bundles.sample(self._sample_share(level=1) / text_fraction)
                yield pa.record_batch(
                    {"key": arrays.to_binary_array(keys, np.arange(len(keys) + 1))}
                )

        keys = map_batches(
            texts.sample(text_fraction, seed=0), sample_keys, "key binary"
        )
        capped_keys = keys.orderBy(xxhash64("key")).limit(
            _SAMPLES_PER_BUCKET * self.ways
        )
        return self._splitters(row.key for row in capped_keys.collect())

    def _sample_share(self, level: int) -> float:
        return _SAMPLES_PER_BUCKET * self.ways**level / self.n_bytes

    def _splitters(self, keys: Iterable[bytes]) -> np.ndarray:
        sample = np.frombuffer(b"".join(keys), suffixes.get_sort_key_dtype(self.window))
        return suffixes.choose_splitters(sample, self.ways)

    def _bundles(self, batches: Batches) -> Iterable[Bundles]:
        for batch in map(_cap_duplicate_rows, batches):
            doc_ids, digests = (batch[name].to_numpy() for name in _DOC_KEY_COLUMNS)
            yield from suffixes.bundle_suffixes(
                doc_ids, digests, batch["text"], self.window
            )

    def _deal(
        self,
        bundle_chunks: Iterable[Bundles],
        splitters: np.ndarray,
        parent: int,
        level: int,
    ) -> Batches:
        for bundles in bundle_chunks:
            rows = []
            for partition_id, partition in suffixes.partition_bundles(
                bundles, splitters
            ):
                bucket = parent * self.ways + partition_id
                rows.append((bucket, _BLOCK, suffixes.serialize_bundles(partition)))
                if level < self.levels:
                    keys = partition.sample(self._sample_share(level + 1)).tobytes()
                    rows += [(bucket, _SAMPLE, keys)] if keys else []
            buckets, kinds, contents = zip(*rows)
            yield pa.record_batch(
                {
                    "bucket": buckets,
                    "kind": pa.array(kinds, pa.int32()),
                    "content": contents,
                }
            )

    def _shuffle(self, bucketed: DataFrame, level: int) -> DataFrame:
        n_partitions = min(self.ways**level, _MAX_TASKS)
        partitioned = bucketed.repartitionById(
            n_partitions, pmod("bucket", lit(n_partitions)).cast("int")
        )
        return partitioned.sortWithinPartitions("bucket", "kind")


def _cap_duplicate_rows(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Keep at most two copies of each row.

    Two are enough to mark all its windows as repeated, and further copies get the same spans.
    """
    doc_ids, digests = (batch[name].to_numpy() for name in _DOC_KEY_COLUMNS)
    order = np.lexsort((doc_ids, digests))
    counts = np.diff(arrays.run_offsets(doc_ids[order], digests[order]))
    return batch.take(
        np.sort(order[arrays.concat_ranges(np.zeros_like(counts), counts) < 2])
    )


def _iter_content_chunks(batches: Batches) -> Iterable[list[bytes]]:
    for batch in batches:
        yield from (
            batch["content"][chunk].to_pylist()
            for chunk in iter_chunk_slices(batch["content"])
        )


def _find_repeats_in_bundles(bundles: Bundles) -> pa.RecordBatch:
    """Return one span per bundle with a repeated window, as its windows all overlap at the anchor.

    Bundles are sorted by the text starting at their anchor, and those that share an anchor are
    also sorted by the reversed text before it. Two windows with the anchor at offset ``d`` are
    equal if their longest common prefix (LCP) is at least ``window - d`` bytes in the forward
    order and at least ``d`` bytes in the backward order.
    """
    window = bundles.window
    anchor_size = suffixes.get_anchor_size(bundles.window)
    known_repeats = bundles.rows[bundles.rows["repeated"] > 0]

    order = multikey_quicksort(bundles.read(bundles.anchors, window))
    forward_lcp = common_prefix_lengths(bundles.read(bundles.anchors[order], window))
    max_forward_lcp = np.maximum(forward_lcp[:-1], forward_lcp[1:])
    shares_anchor = max_forward_lcp >= anchor_size
    bundles = replace(bundles, rows=bundles.rows[order[shares_anchor]])
    rows = bundles.rows
    forward_lcp = forward_lcp[:-1][shares_anchor]
    max_forward_lcp = max_forward_lcp[shares_anchor]

    backward_keys = bundles.read(bundles.anchors - window, window)[:, ::-1]
    order = multikey_quicksort(backward_keys)
    backward_lcp = common_prefix_lengths(backward_keys[order])
    ranks = np.argsort(order)
    min_offset = np.maximum(rows["lead"] - rows["count"] + 1, window - max_forward_lcp)
    max_offset = np.minimum(
        rows["lead"], np.maximum(backward_lcp[:-1], backward_lcp[1:])[ranks]
    )

    min_match = np.full(len(rows), window)
    max_match = np.full(len(rows), -1)
    for offset in range(window - anchor_size + 1):
        candidates = np.flatnonzero((min_offset <= offset) & (offset <= max_offset))
        if len(candidates) < 2:
            continue
        group_ids = np.cumsum(forward_lcp < window - offset)[candidates] << 32
        group_ids |= np.cumsum(backward_lcp < offset)[ranks[candidates]]
        group_order = np.argsort(group_ids, kind="stable")
        group_sizes = np.diff(arrays.run_offsets(group_ids[group_order]))
        duplicates = candidates[group_order[np.repeat(group_sizes > 1, group_sizes)]]
        min_match[duplicates], max_match[duplicates] = (
            np.minimum(min_match[duplicates], offset),
            offset,
        )

    has_match = max_match >= 0
    anchors = rows["start"] + rows["lead"]
    return pa.record_batch(
        {
            **{
                name: np.append(rows[name][has_match], known_repeats[name])
                for name in _DOC_KEY_COLUMNS
            },
            "start": np.append(
                (anchors - max_match)[has_match], known_repeats["start"]
            ),
            "end": np.append(
                (anchors - min_match + window)[has_match],
                known_repeats["start"] + known_repeats["repeated"],
            ),
        }
    )


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    data, offsets = arrays.to_flat_bytes(texts)
    lengths = np.diff(offsets)
    doc_indices = np.repeat(np.arange(len(texts)), spans.value_lengths().to_numpy())
    # Pad each text by one position so that spans from adjacent texts are never merged.
    padded_offsets = arrays.lengths_to_offsets(lengths + 1)
    endpoints = (spans.flatten().field(name).to_numpy() for name in ("start", "end"))
    starts, ends = arrays.merge_spans(
        *(
            np.minimum(endpoint, lengths[doc_indices]) + padded_offsets[doc_indices]
            for endpoint in endpoints
        )
    )
    span_offsets = np.searchsorted(starts, padded_offsets)
    doc_indices = arrays.segment_ids(span_offsets)
    boundaries = np.concatenate(
        [[0], np.c_[starts - doc_indices, ends - doc_indices].ravel(), [len(data)]]
    )
    keep_mask = np.repeat(np.arange(len(boundaries) - 1) % 2 == 0, np.diff(boundaries))
    kept_offsets = arrays.lengths_to_offsets(
        lengths - arrays.segment_sums(ends - starts, span_offsets)
    )
    removed = arrays.to_struct_array(
        start=starts - padded_offsets[doc_indices],
        end=ends - padded_offsets[doc_indices],
    )
    return arrays.to_struct_array(
        removed=arrays.to_list_array(removed, span_offsets),
        kept=arrays.to_binary_array(data[keep_mask], kept_offsets),
    )


def _build_doc_key_columns() -> tuple[Column, Column]:
    doc = coalesce(col("doc_id").cast("long"), text_digest())
    return doc.alias("doc"), text_digest().alias("digest")


def _text_as_binary() -> Column:
    return coalesce(col("text").cast("binary"), lit(b""))
