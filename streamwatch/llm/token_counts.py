"""Count the tokens of a unigram tokenizer without materializing them.

An Aho-Corasick automaton yields vocabulary matches in order of end position, and a single Viterbi
pass tracks the best score and its piece count. No lattice or backpointers are stored. Ties are
broken as in SentencePiece and ``tokenizers``: among equally scored paths to a position, the one
with the longest last piece is chosen.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from functools import cached_property

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, concat, lit, octet_length, replace, when
from sentencepiece import SentencePieceProcessor

from streamwatch.llm import arrays
from streamwatch.llm.batches import map_text_chunks, sanitize_text
from streamwatch.llm.words import WordCache, dictionary_encode_strings

# The vocabulary's space symbol, and the unknown-character penalty relative to the lowest score.
_SPACE_MARKER = "▁"
_UNKNOWN_PENALTY = 10.0


class UnigramVocabulary:
    """A vocabulary of scored pieces that tokenizes text by its highest-scoring segmentation.

    With ``byte_fallback``, an out-of-vocabulary character counts as one token per UTF-8 byte.
    Otherwise, each run of such characters counts as a single unknown token.
    """

    def __init__(self, scores: Mapping[str, float], byte_fallback: bool = True) -> None:
        self._scores = {
            piece.replace(_SPACE_MARKER, " "): score for piece, score in scores.items()
        }
        self._byte_fallback = byte_fallback
        self._memo: WordCache[int] = WordCache()
        self._unknown_score = min(scores.values()) - _UNKNOWN_PENALTY
        merges_unknown_spaces = not byte_fallback and " " not in self._scores
        self._spans_words = merges_unknown_spaces or any(
            " " in piece.lstrip(" ") for piece in self._scores
        )

    @classmethod
    def from_sentencepiece(cls, model_file: str) -> UnigramVocabulary:
        """Load the non-special pieces and their scores from a SentencePiece model.

        A BPE model's scores are merge ranks but are still treated as unigram scores, so the counts
        reflect unigram tokenization over that vocabulary rather than BPE.
        """
        model = SentencePieceProcessor(model_file=model_file)
        piece_ids = range(model.get_piece_size())
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_unused,
            model.is_byte,
        )
        normal_ids = [
            piece_id
            for piece_id in piece_ids
            if not any(check(piece_id) for check in special_checks)
        ]
        scores = {
            model.id_to_piece(piece_id): model.get_score(piece_id)
            for piece_id in normal_ids
        }
        return cls(scores, byte_fallback=any(map(model.is_byte, piece_ids)))

    def count(self, text: str) -> int:
        """Return the number of tokens in the highest-scoring segmentation of ``text``."""
        scores = [0.0] + [-math.inf] * len(text)
        counts = [0] * (len(text) + 1)
        unknown_ends: set[int] = set()
        finalized_pos = 0
        # Matches are ordered by end position, longest first, so update only on a strictly higher score.
        for last_pos, (length, score) in self._automaton.iter(text):
            while finalized_pos < last_pos:
                self._try_unknown(text, finalized_pos, scores, counts, unknown_ends)
                finalized_pos += 1
            end = last_pos + 1
            score += scores[end - length]
            if score > scores[end]:
                scores[end] = score
                counts[end] = counts[end - length] + 1
            if length == 1:
                finalized_pos = end
        for pos in range(finalized_pos, len(text)):
            self._try_unknown(text, pos, scores, counts, unknown_ends)
        return counts[-1]

    def count_all(self, texts: pa.Array) -> pa.Array:
        """Count the tokens in each text, word by word unless a token can span word boundaries."""
        data, text_offsets = arrays.to_flat_bytes(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        if not self._spans_words:
            is_boundary[1:-1] = (data[1:] == ord(" ")) & (data[:-1] != ord(" "))
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words, codes = dictionary_encode_strings(data, word_offsets)
        counts = np.array(self._memo.look_up(words, self._count_each), np.int64)[codes]
        return pa.array(
            arrays.segment_sums(counts, np.searchsorted(word_offsets, text_offsets))
        )

    def _try_unknown(
        self,
        text: str,
        pos: int,
        scores: list[float],
        counts: list[int],
        unknown_ends: set[int],
    ) -> None:
        score = scores[pos] + self._unknown_score
        if score > scores[pos + 1]:
            if self._byte_fallback:
                n_added = len(text[pos].replace(" ", _SPACE_MARKER).encode())
            else:
                n_added = 0 if pos in unknown_ends else 1
            scores[pos + 1], counts[pos + 1] = score, counts[pos] + n_added
            unknown_ends.add(pos + 1)

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton()
        for piece, score in self._scores.items():
            automaton.add_word(piece, (len(piece), score))
        automaton.make_automaton()
        return automaton

    def _count_each(self, words: list[str]) -> list[int]:
        return list(map(self.count, words))


def count_tokens(docs: DataFrame, vocabulary: UnigramVocabulary) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``n_tokens``, computed in a single pass without a shuffle.

    As in SentencePiece, a space is prepended to the text and ``▁`` represents a space. No other
    normalization is applied, and BOS and EOS tokens are not counted.

    Each input row produces one output row, including duplicates and null ids. Null or empty text
    has no tokens.
    Text is never truncated, other columns are ignored, and empty input produces empty output.
    """
    broadcast_vocabulary = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def count_pieces(texts: pa.Array) -> pa.Array:
        return broadcast_vocabulary.value.count_all(texts)

    n_bytes = coalesce(octet_length("text"), lit(0)).cast("long")
    prefix = when(n_bytes > 0, " ").otherwise("")
    normalized_text = concat(
        prefix, replace(sanitize_text("text"), lit(_SPACE_MARKER), lit(" "))
    )
    n_tokens = map_text_chunks(count_pieces, "long", normalized_text)
    return docs.select("doc_id", n_bytes.alias("n_bytes"), n_tokens.alias("n_tokens"))
