"""Test count-only Viterbi tokenization against the tokenizers and SentencePiece libraries."""

import os
import random
from pathlib import Path

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer
from tokenizers.models import Unigram

from streamwatch.llm.queries import unigram_token_counts
from streamwatch.llm.token_counts import UnigramVocabulary, count_tokens
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    read_records,
)


def get_model_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.mark.parametrize("byte_fallback", [False, True])
@pytest.mark.parametrize("seed", range(12))
def test_ties_and_unknown_characters_match_tokenizers_library(seed, byte_fallback):
    rng = random.Random(seed)
    alphabet = "abé▁" if seed % 2 else "abé"
    pieces = {"".join(rng.choices(alphabet, k=rng.randint(1, 4))) for _ in range(25)}
    pieces |= {"▁", "▁a", "▁▁"} if seed % 3 else set()
    scores = {piece: -float(len(piece) + rng.randint(0, 1)) for piece in sorted(pieces)}
    byte_pieces = [(f"<0x{byte:02X}>", 0.0) for byte in range(256)]
    tokenizer = Tokenizer(
        Unigram([("<unk>", 0.0), *byte_pieces, *scores.items()], 0, byte_fallback)
    )
    texts = ["".join(rng.choices("aaabbé  z😀", k=n % 40)) for n in range(400)]
    counts = (
        UnigramVocabulary(scores, byte_fallback).count_all(pa.array(texts)).to_pylist()
    )
    assert counts == [len(tokenizer.encode(text.replace(" ", "▁"))) for text in texts]


def test_ties_are_broken_by_longest_last_piece():
    scores = {"a": -1.0, "b": -1.0, "cd": -2.0, "abc": -3.0, "d": -1.0}
    assert UnigramVocabulary(scores).count("abcd") == 3


def test_short_text_counts_match_sentencepiece():
    # Appending a trainer setting to the serialized model switches its algorithm to unigram.
    unigram_proto = Path(get_model_path()).read_bytes() + b"\x12\x02\x18\x01"
    tokenizer = SentencePieceProcessor(model_proto=unigram_proto)
    vocabulary = UnigramVocabulary.from_sentencepiece(get_model_path())
    for text in (
        "Internationalization matters",
        "straße naïve",
        "x😀\x00y",
        "a<0x41><s>",
    ):
        assert vocabulary.count(f" {text}") == len(tokenizer.encode(text))


def test_document_counts_match_tokenizers_library(spark, stored_dir):
    model = SentencePieceProcessor(model_file=get_model_path())
    pieces = [
        (model.id_to_piece(n), model.get_score(n))
        for n in range(model.get_piece_size())
    ]
    tokenizer = Tokenizer(Unigram(pieces, model.unk_id(), True))

    def get_expected_count(text):
        return len(tokenizer.encode("▁" + text.replace(" ", "▁"))) if text else 0

    results = collect_by_id(unigram_token_counts(spark, stored_dir))
    for row in read_records(stored_dir):
        assert results[row["doc_id"]].n_tokens == get_expected_count(row["text"])
    vocabulary = UnigramVocabulary.from_sentencepiece(get_model_path())
    results = collect_by_id(
        count_tokens(make_documents_df(spark, EDGE_CASE_TEXTS), vocabulary)
    )
    assert [results[doc_id].n_tokens for doc_id in sorted(results)] == list(
        map(get_expected_count, EDGE_CASE_TEXTS)
    )
