"""Test the distributed suffix sort against a brute-force count of every byte window."""

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from streamwatch.llm import suffixes
from streamwatch.llm.multikey_sort import common_prefix_lengths, multikey_quicksort
from streamwatch.llm.queries import repeated_passages
from streamwatch.llm.repeated_spans import remove_repeats
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    make_random_text,
    read_records,
)


def remove_repeats_brute_force(texts, window):
    """Yield the removed spans and remaining bytes for each text."""
    encoded_texts = [(text or "").encode() for text in texts]
    window_counts = Counter(
        text[i : i + window]
        for text in encoded_texts
        for i in range(len(text) - window + 1)
    )
    for text in encoded_texts:
        removal_mask = bytearray(len(text))
        for i in range(len(text) - window + 1):
            if window_counts[text[i : i + window]] > 1:
                removal_mask[i : i + window] = b"\1" * window
        spans = [match.span() for match in re.finditer(b"\1+", removal_mask)]
        yield spans, bytes(
            byte for byte, removed in zip(text, removal_mask) if not removed
        )


def assert_matches_brute_force(spark, texts, window, **options):
    rows = collect_by_id(
        remove_repeats(make_documents_df(spark, texts), window, **options)
    )
    for doc_id, (spans, kept_bytes) in enumerate(
        remove_repeats_brute_force(texts, window)
    ):
        assert (list(map(tuple, rows[doc_id].removed)), rows[doc_id].kept) == (
            spans,
            kept_bytes,
        )


@pytest.mark.parametrize("shape", [(0, 5), (1, 8), (500, 3), (500, 21)])
def test_multikey_quicksort_matches_stable_comparison_sort(shape):
    rows = (
        np.random.default_rng(0)
        .choice([0, 0, 0, 0, 0, 0, 1, 255], shape)
        .astype(np.uint8)
    )
    order = multikey_quicksort(rows)
    assert order.tolist() == sorted(range(len(rows)), key=lambda i: bytes(rows[i]))
    for previous_row, row, prefix_length in zip(
        rows[order], rows[order][1:], common_prefix_lengths(rows[order])[1:]
    ):
        assert prefix_length == np.cumprod(previous_row == row).sum()


@pytest.mark.parametrize(
    ("window", "suffixes_per_bucket", "fan_out"),
    [(1, 9000, 64), (13, 1500, 64), (16, 1200, 3)],
)
def test_dense_random_repeats_match_brute_force_at_any_partition_depth(
    spark, window, suffixes_per_bucket, fan_out
):
    rng = random.Random(window)
    texts = ["".join(rng.choices("a\0", k=rng.randint(0, 300))) for _ in range(120)]
    assert_matches_brute_force(
        spark, texts, window, suffixes_per_bucket=suffixes_per_bucket, fan_out=fan_out
    )


@pytest.mark.parametrize("fan_out", [5, 64])
def test_skewed_periodic_and_boundary_length_texts_match_brute_force(spark, fan_out):
    hot_passage = make_random_text("hot", 45)
    long_text = make_random_text("long", 30_000)
    texts = [
        f"{make_random_text(n, n % 50)} {hot_passage[n % 30 :]} {make_random_text(-n, n % 40)}"
        for n in range(300)
    ]
    for size in (199, 200, 201):
        passage = make_random_text(size, 60)[:size]
        texts += [f"<{passage}>", f"[{passage}]", passage[:100], passage[100:]]
    texts += [
        "a" * 200,
        "b" * 201,
        "é" * 90_000,
        "spam eggs " * 500,
        "x" + "spam eggs " * 20,
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        long_text,
        long_text[65_400:65_800],
        f"{make_random_text('own', 50)} | {make_random_text('own', 50)}",
    ]
    assert_matches_brute_force(
        spark, texts, 200, suffixes_per_bucket=25_000, fan_out=fan_out
    )


def test_duplicate_windows_partition_evenly_with_splitters_in_both_adjacent_buckets():
    texts = pa.array([make_random_text(0, 60)[:200]] * 4000)
    doc_ids = np.arange(len(texts))
    digests = np.zeros(len(texts), int)
    (bundles,) = suffixes.bundle_suffixes(doc_ids, digests, texts, 200)
    splitters = suffixes.choose_splitters(
        bundles.sort_keys(np.arange(400), np.zeros(400, int)), 8
    )
    sizes = [
        bucket.rows["count"].sum()
        for _, bucket in suffixes.partition_bundles(bundles, splitters)
    ]
    assert sum(sizes) == len(texts) + len(splitters)
    assert max(sizes) < 2 * len(texts) / 8


def test_duplicate_rows_count_as_repeats_and_null_ids_are_not_merged(spark):
    shared_text = make_random_text(0, 60)
    rows = [(1, make_random_text(1, 60))] * 2 + [
        (None, shared_text),
        (None, make_random_text(2, 60)),
        (2, shared_text),
    ]
    kept_bytes = [
        row.kept for row in remove_repeats(make_documents_df(spark, rows)).collect()
    ]
    assert sorted(kept_bytes) == [b""] * 4 + [make_random_text(2, 60).encode()]


def test_stored_documents_match_brute_force(spark, data_root):
    rows = read_records(data_root / "sf0.001")
    results = collect_by_id(repeated_passages(spark, str(data_root / "sf0.001")))
    for row, (spans, kept_bytes) in zip(
        rows, remove_repeats_brute_force([row["text"] for row in rows], 200)
    ):
        size = len(row["text"].encode())
        digest = hashlib.sha256(kept_bytes).hexdigest()
        assert results[row["doc_id"]][1:] == (
            size,
            size - len(kept_bytes),
            len(spans),
            digest,
        )
