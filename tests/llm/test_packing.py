"""Test sequence packing against direct tokenizer output and a naive best-fit search."""

import math
import os
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from streamwatch.llm import packing
from streamwatch.llm.batches import map_batches
from streamwatch.llm.packing import (
    BestFitIndex,
    assemble_sequences,
    tokenize_and_split,
    pack_pieces,
)
from streamwatch.llm.queries import pack_documents, packed_sequences
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_random_text,
    read_records,
)


def get_tokenizer_path(name="word_bpe_49k.json"):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def encode_with_eos(tokenizer, text):
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]


@pytest.mark.parametrize("capacity", [1, 7, 64, 100])
def test_best_fit_index_matches_linear_search(capacity):
    rng, index, free_space = random.Random(capacity), BestFitIndex(capacity), []
    for length in (rng.randint(1, capacity) for _ in range(800)):
        best_fit = min(
            (space for space in free_space if space >= length), default=capacity
        )
        sequence_id, offset = index.place(length)
        free_space += [capacity] * (sequence_id == len(free_space))
        assert free_space[sequence_id] == best_fit == capacity - offset
        free_space[sequence_id] -= length
    with pytest.raises(ValueError, match="fits no sequence"):
        index.place(capacity + 1)


@pytest.mark.parametrize(
    ("name", "by_word"), [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)]
)
def test_document_tokens_round_trip_through_packed_sequences(spark, name, by_word):
    texts = [
        *EDGE_CASE_TEXTS,
        "it's a<|endoftext|>b 'RE ́x",
        "z" * 3000,
        make_random_text(0, 5000),
    ]
    texts += [make_random_text(n, n) for n in range(60)]
    pieces = tokenize_and_split(
        make_documents_df(spark, texts), get_tokenizer_path(name), 64, by_word=by_word
    )
    packed = pack_pieces(pieces, shards=3, sequence_length=64)
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4").tolist()
        for row in assemble_sequences(packed).collect()
    }
    restored = [[] for _ in texts]
    for row in packed.orderBy("doc_id", "piece").collect():
        assert row.start == len(restored[row.doc_id]) == 64 * row.piece
        restored[row.doc_id] += sequences[row.sequence_id][
            row.offset : row.offset + row.length
        ]
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    assert restored == [encode_with_eos(tokenizer, text) for text in texts]
    assert max(map(len, sequences.values())) == 64
    assert sum(map(len, sequences.values())) == sum(map(len, restored))


@pytest.mark.parametrize(
    "parts",
    [
        [*"abeéßΣ中", "the", " "],
        [*"abeİǅ", " "],
        [*"aZé7.,'!\u0301\u00a0", "'s", "<|endoftext|>", "</w>", " "],
    ],
)
def test_encoding_by_word_matches_direct_tokenization(spark, parts):
    rng = random.Random(0)
    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    texts = ["".join(rng.choices(parts, k=size % 90)) for size in range(900)]
    pieces = tokenize_and_split(
        make_documents_df(spark, texts), get_tokenizer_path(), by_word=True
    ).collect()
    actual = {row.doc_id: np.frombuffer(row.ids, "<u4").tolist() for row in pieces}
    assert actual == {
        doc_id: encode_with_eos(tokenizer, text) for doc_id, text in enumerate(texts)
    }


def test_stored_documents_pack_close_to_the_lower_bound(spark, stored_dir):
    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    token_ids = {
        row["doc_id"]: encode_with_eos(tokenizer, row["text"])
        for row in read_records(stored_dir)
    }
    rows = packed_sequences(spark, stored_dir).orderBy("offset").collect()
    sequence_lengths = {}
    for row in rows:
        piece = np.array(token_ids[row.doc_id][row.start : row.start + 2048], "<u4")
        assert (row.length, row.ids_crc32) == (len(piece), zlib.crc32(piece))
        assert row.offset == sequence_lengths.get(row.sequence_id, 0)
        sequence_lengths[row.sequence_id] = row.offset + row.length
    assert sum(sequence_lengths.values()) == sum(map(len, token_ids.values()))
    assert max(sequence_lengths.values()) == 2048
    assert len(sequence_lengths) <= 1.01 * math.ceil(
        sum(sequence_lengths.values()) / 2048
    )


def test_packs_duplicate_rows_and_null_ids_and_breaks_ties_by_id(spark):
    rows = [(2, "a b"), (1, "a b"), (1, "a b"), (None, None)]
    packed = pack_documents(make_documents_df(spark, rows)).orderBy("offset").collect()
    assert [(row.doc_id, row.offset) for row in packed] == [
        (1, 0),
        (1, 3),
        (2, 6),
        (None, 9),
    ]
    assert pack_documents(make_documents_df(spark, [])).collect() == []


def test_token_ids_are_excluded_from_shards_and_do_not_affect_placement(
    spark, monkeypatch
):
    rows = [(n, make_random_text(n, 5 * n)) for n in range(30)] + 2 * [
        (7, "a b"),
        (None, "c d"),
        (None, None),
    ]
    pieces = tokenize_and_split(
        make_documents_df(spark, rows), get_tokenizer_path(), 64, by_word=True
    )
    sharded_columns = []

    def spy_map_batches(sorted_df, *args):
        sharded_columns.extend(sorted_df.columns)
        return map_batches(sorted_df, *args)

    monkeypatch.setattr(packing, "map_batches", spy_map_batches)
    packed = pack_pieces(pieces, shards=3, sequence_length=64)
    packed_without_tokens = pack_pieces(
        pieces.drop("ids"), shards=3, sequence_length=64
    )
    assert "length" in sharded_columns and "ids" not in sharded_columns
    assert packed.columns == [*pieces.columns, "sequence_id", "offset"]
    assert Counter(packed.drop("ids").collect()) == Counter(
        packed_without_tokens.collect()
    )
    assert Counter(packed.select(pieces.columns).collect()) == Counter(pieces.collect())
