"""Test spaced-seed overlap search against a brute-force search of all alignments."""

import random

import pytest

from streamwatch.llm.decontamination import (
    MAX_FILTER_BITS,
    OverlapRule,
    drop_contaminated,
    find_overlaps,
)
from streamwatch.llm.queries import benchmark_contamination
from streamwatch.llm.seed_join import HOT_SEED_THRESHOLD, SeedJoin
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    make_random_text,
    read_records,
    replace_words,
)

ITEMS_SCHEMA = "item_id long, text string"


def has_overlap_brute_force(text, item):
    doc_words, item_words = text.split(), item.split()
    size = min(len(item_words), 13)
    return size >= 8 and any(
        sum(a != b for a, b in zip(doc_words[i : i + size], item_words[j:]))
        <= 3 * (size == 13)
        for i in range(len(doc_words) - size + 1)
        for j in range(len(item_words) - size + 1)
    )


@pytest.mark.parametrize(
    ("filter_bits", "crowd"),
    [
        (MAX_FILTER_BITS, HOT_SEED_THRESHOLD),
        (64, HOT_SEED_THRESHOLD),
        (MAX_FILTER_BITS, 0),
    ],
)
def test_seed_search_matches_brute_force(spark, filter_bits, crowd):
    rng = random.Random(0)
    items = [
        make_random_text(size, size, vocabulary=12)
        for size in (7, 8, 12, 13, 14, 20, 30)
    ]
    texts = []
    for i in range(300):
        words = rng.choice(items).split()[i % 3 :]
        positions = rng.sample(range(len(words)), rng.randint(0, len(words) * 2 // 5))
        passage = replace_words(" ".join(words), positions)
        texts.append(
            f"{make_random_text(-i, i % 7, 12)} {passage} {make_random_text(i, i % 5, 12)}"
        )
    docs = make_documents_df(spark, texts)
    benchmark = make_documents_df(spark, items, ITEMS_SCHEMA)
    overlaps_df = find_overlaps(
        docs, benchmark, max_filter_bits=filter_bits, crowd=crowd
    )
    expected = {
        (doc_id, item_id)
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
        if has_overlap_brute_force(text, item)
    }
    assert {(row.doc_id, row.item_id) for row in overlaps_df.collect()} == expected
    assert 60 < len(expected) < 240


def test_hot_seed_handling_matches_plain_join(spark):
    rng = random.Random(1)
    items = [
        f"{make_random_text(-n, n % 5, 9)} {make_random_text('stem', 7 + n % 9)} {make_random_text(n, n % 7, 9)}".strip()
        for n in range(90)
    ]
    texts = [
        replace_words(item, rng.sample(range(len(item.split())), rng.randint(0, 5)))
        for item in rng.choices(items, k=200)
    ]
    docs = make_documents_df(spark, texts)
    benchmark = make_documents_df(spark, items, ITEMS_SCHEMA)
    expected = find_overlaps(docs, benchmark, crowd=len(items)).collect()
    assert sorted(find_overlaps(docs, benchmark, crowd=3).collect()) == sorted(expected)
    assert len(texts) < len(expected) < len(texts) * len(items) / 2


@pytest.mark.parametrize("stem_words", [8, 20])
def test_common_prefix_does_not_cause_join_explosion(spark, monkeypatch, stem_words):
    alignment_counts = []
    original_alignments = SeedJoin.alignments

    def spy_alignments(*args):
        alignments = original_alignments(*args)
        alignment_counts.append(alignments.count())
        return alignments

    monkeypatch.setattr(SeedJoin, "alignments", spy_alignments)
    items = [
        f"{make_random_text('stem', stem_words)} {make_random_text(n, 20)}"
        for n in range(2000)
    ]
    texts = [
        f"{make_random_text('stem', 8)} {make_random_text(f'text {n}', 20)}"
        for n in range(2000)
    ]
    texts.append(make_random_text(7, 20))
    overlaps = find_overlaps(
        make_documents_df(spark, texts), make_documents_df(spark, items, ITEMS_SCHEMA)
    ).collect()
    assert (2000, 7) in {(row.doc_id, row.item_id) for row in overlaps}
    assert all(
        has_overlap_brute_force(texts[row.doc_id], items[row.item_id])
        for row in overlaps
    )
    assert alignment_counts[0] < len(texts) * len(items) / 100


def test_document_containing_entire_benchmark_matches_each_item_once(spark):
    items = [make_random_text(i, 30) for i in range(4000)]
    overlaps_df = find_overlaps(
        make_documents_df(spark, [" ".join(items)]),
        make_documents_df(spark, items, ITEMS_SCHEMA),
    )
    overlaps = sorted(overlaps_df.select("item_id", "n_words").collect())
    assert overlaps == [(i, 30) for i in range(len(items))]


def test_overlap_offsets_index_original_text_despite_case_and_punctuation(spark):
    item = f"Straße {make_random_text(0, 29)}"
    # A synthetic, obfuscated copy of the benchmark item.
    leaked_text = replace_words(item, range(3, 29, 4)).upper().replace(" ", ", - \n")
    text = f"😀 é {make_random_text(1, 40)} {leaked_text} {make_random_text(2, 40)}"
    benchmark = make_documents_df(
        spark, [(9, item), (7, item + "!"), (8, None), (None, "")], ITEMS_SCHEMA
    )
    (row,) = find_overlaps(
        make_documents_df(spark, [*EDGE_CASE_TEXTS, (20, text), (20, text)]), benchmark
    ).collect()
    assert (row.doc_id, row.item_id, row.n_words, row.n_substituted) == (20, 7, 30, 7)
    assert text[row.start : row.end] == leaked_text


def test_overlaps_do_not_cross_document_boundaries(spark):
    words = make_random_text(0, 16).split()
    rows = [
        (0, " ".join(words[:8])),
        (1, " ".join(words[8:])),
        (None, " ".join(words)),
        (3, None),
    ]
    docs = make_documents_df(spark, rows).coalesce(1)
    clean_df = drop_contaminated(
        docs, make_documents_df(spark, [" ".join(words)], ITEMS_SCHEMA)
    )
    assert clean_df.columns == docs.columns
    assert sorted(row.doc_id for row in clean_df.collect()) == [0, 1, 3]
    assert (
        drop_contaminated(docs, make_documents_df(spark, [], ITEMS_SCHEMA)).count() == 4
    )


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="no mask finds"):
        OverlapRule(substitutions=4)


def test_flags_contaminated_stored_documents_with_few_false_positives(
    spark, stored_dir
):
    flags = collect_by_id(benchmark_contamination(spark, stored_dir))
    items = [row["text"].split() for row in read_records(stored_dir, "benchmark")]

    def get_ngrams(words, size):
        return {tuple(words[i : i + size]) for i in range(len(words) - size + 1)}

    item_13grams, item_6grams = (
        set().union(*(get_ngrams(item, size) for item in items)) for size in (13, 6)
    )
    for row in read_records(stored_dir):
        words, flagged = row["text"].split(), flags[row["doc_id"]].contaminated
        assert (
            bool(get_ngrams(words, 13) & item_13grams)
            <= flagged
            <= bool(get_ngrams(words, 6) & item_6grams)
        )
    assert any(row.contaminated for row in flags.values())
