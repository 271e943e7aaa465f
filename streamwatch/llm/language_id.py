"""Span-level language identification.

A word's scripts determine its candidate languages, which are scored by character n-grams. Viterbi
decoding then labels the words with a penalty for each language switch, so a foreign sentence gets
its own span but a single loanword does not.

Training counts n-grams over all labelled documents. They are hashed into a fixed number of slots,
which bounds each task's output and limits the model to one megabyte per language.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from streamwatch.llm import arrays
from streamwatch.llm.batches import (
    CHUNK_BYTES,
    Batches,
    map_batches,
    map_text_chunks,
    iter_chunk_slices,
    sanitize_text,
)
from streamwatch.llm.scripts import NO_LETTER, SCRIPTS, get_script_ids
from streamwatch.llm.viterbi import viterbi_decode
from streamwatch.llm.words import Words, split_words

UNDETERMINED = "und"
SWITCH_PENALTY = 12.0
MIN_SCORE = 0.4
MAX_LANGUAGES = 256

_MAX_NGRAM_ORDER = 4
_SLOT_BITS = 18
_NO_NGRAM_SLOT = 1 << _SLOT_BITS
_FIRST_SCRIPT_SLOT = _NO_NGRAM_SLOT + 1
_SLOTS = _FIRST_SCRIPT_SLOT + len(SCRIPTS)

# A language uses a script if it accounts for more than this fraction of the language's letters.
_MIN_SCRIPT_SHARE = 0.02
# Weight of the all-language mean when smoothing each language's n-gram distribution.
_SMOOTHING = 0.001
# Scores are integers in units of 1/16 nat. A word's n-gram penalty is capped at eight nats.
_SCORE_SCALE = 16
_MIN_NGRAM_SCORE = -8 * _SCORE_SCALE
_WRONG_SCRIPT_SCORE = -1000 * _SCORE_SCALE

_PREDICTION_SCHEMA = "lang_pred string, score double, spans array<struct<start long, end long, lang string>>"


@dataclass(frozen=True)
class LanguageModel:
    """Character n-gram model with one column per language in both tables.

    Languages are ordered by amount of training text, descending.
    """

    languages: tuple[str, ...]
    gram_scores: np.ndarray
    """Log frequency of each n-gram slot."""
    uses_script: np.ndarray

    def identify(
        self, texts: pa.Array, switch_penalty: float = SWITCH_PENALTY
    ) -> pa.Array:
        """Return ``lang_pred``, ``score`` and ``spans`` for each text."""
        words = split_words(texts)
        scores, letter_counts, known_letter_counts = self._score_words(words)
        labels = viterbi_decode(
            scores, words.bounds, round(switch_penalty * _SCORE_SCALE)
        )
        text_ids = arrays.segment_ids(words.bounds)
        span_offsets = arrays.run_offsets(text_ids, labels)
        span_text_ids = text_ids[span_offsets[:-1]]
        span_labels = labels[span_offsets[:-1]]

        span_scores = (
            arrays.segment_sums(scores.astype(np.int64), span_offsets) / _SCORE_SCALE
        )
        odds = np.exp(span_scores - span_scores.max(axis=1, keepdims=True))
        confidence = odds[np.arange(len(odds)), span_labels] / odds.sum(axis=1)
        weighted_counts = np.zeros((len(texts), len(self.languages)))
        span_letter_counts = arrays.segment_sums(known_letter_counts, span_offsets)
        np.add.at(
            weighted_counts,
            (span_text_ids, span_labels),
            confidence * span_letter_counts,
        )

        n_letters = arrays.segment_sums(letter_counts, words.bounds)
        lang_codes = pa.array([*self.languages, UNDETERMINED])
        valid_spans = np.flatnonzero(n_letters[span_text_ids] > 0)
        first_words = span_offsets[valid_spans]
        last_words = span_offsets[valid_spans + 1] - 1
        starts, last_starts = np.split(
            words.starts(np.append(first_words, last_words)), 2
        )
        span_structs = arrays.to_struct_array(
            start=starts,
            end=last_starts + words.lengths(last_words),
            lang=lang_codes.take(span_labels[valid_spans]),
        )
        return arrays.to_struct_array(
            lang_pred=lang_codes.take(
                np.where(
                    n_letters > 0, weighted_counts.argmax(axis=1), len(lang_codes) - 1
                )
            ),
            score=np.minimum(
                weighted_counts.max(axis=1) / np.maximum(n_letters, 1), 1.0
            ),
            spans=arrays.to_list_array(
                span_structs, np.searchsorted(first_words, words.bounds)
            ),
        )

    def _score_words(self, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each word's language scores, letter count and count of letters in known scripts.

        Scores are relative to the word's best candidate language.
        """
        padded_words = _PaddedWords(words.vocabulary)
        position_scores = sum(
            self.gram_scores.take(slots, axis=0) for slots in padded_words.gram_slots()
        )
        scores = arrays.segment_sums(position_scores, padded_words.bounds) * (
            _SCORE_SCALE / _MAX_NGRAM_ORDER
        )
        script_ids, letter_counts = padded_words.letters_by_script()
        script_coverage = letter_counts @ self.uses_script[script_ids]
        is_candidate = script_coverage == script_coverage.max(axis=1, keepdims=True)
        scores -= scores.max(axis=1, keepdims=True, where=is_candidate, initial=-np.inf)
        known_letter_counts = letter_counts @ self.uses_script[script_ids].any(axis=1)
        scores[known_letter_counts == 0] = 0
        scores = np.where(
            is_candidate,
            np.maximum(np.rint(scores), _MIN_NGRAM_SCORE),
            _WRONG_SCRIPT_SCORE,
        )
        return (
            scores.astype(np.int32).take(words.codes, axis=0),
            letter_counts.sum(axis=1)[words.codes],
            known_letter_counts[words.codes],
        )


def train_language_model(
    docs: DataFrame, max_languages: int = MAX_LANGUAGES
) -> LanguageModel:
    """Train a model on the ``text`` of every row with a non-null ``lang``.

    Rows are not deduplicated. Exceeding ``max_languages`` raises ``ValueError``, because the model
    is broadcast. If the labelled text contains no letters, the model's only language is ``und``.
    """
    labelled = docs.filter("lang IS NOT NULL").select(
        "lang", sanitize_text("text").alias("text")
    )
    if labelled.select("lang").distinct().count() > max_languages:
        raise ValueError(f"the labels name more than {max_languages} languages")
    partial_counts = map_batches(
        labelled, _count_ngrams, "lang string, slot int, n long"
    )
    slot_counts = (
        partial_counts.groupBy("lang", "slot").agg(F.sum("n").alias("n")).toArrow()
    )
    lang_totals = slot_counts.group_by("lang").aggregate([("n", "sum")])
    ranked = lang_totals.sort_by([("n_sum", "descending"), ("lang", "ascending")])
    languages = ranked["lang"].to_pylist() or [UNDETERMINED]
    counts = np.zeros((_SLOTS, len(languages)), np.float32)
    lang_indices = pc.index_in(slot_counts["lang"], pa.array(languages)).to_numpy()
    counts[slot_counts["slot"].to_numpy(), lang_indices] = slot_counts["n"].to_numpy()
    return _build_model(tuple(languages), counts)


def identify_languages(
    docs: DataFrame, model: LanguageModel, switch_penalty: float = SWITCH_PENALTY
) -> DataFrame:
    """Return ``doc_id``, ``lang_pred``, ``score`` and ``spans`` for each row, without a shuffle.

    Predictions use only the text. Span offsets are in code points with an exclusive end, and each
    language switch costs ``switch_penalty`` nats. ``lang_pred`` is the language covering the most
    letters and ``score`` is their fraction of all letters, weighted by span confidence. Ties go to
    the language with the most training text. A text written only in scripts unknown to the model
    also gets that language, with score 0.

    Produces one output row per input row, including duplicates and null ids. A text that is null
    or has no letters is labelled ``und`` with score 0 and no spans.
    Texts are never truncated, other columns are ignored, and empty input yields empty output.
    """
    prediction = _predict_language(docs, model, switch_penalty)
    return docs.select("doc_id", prediction.alias("verdict")).select(
        "doc_id", "verdict.*"
    )


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Keep rows whose text scores above ``min_score`` for some language, preserving all columns.

    A model with no trained languages cannot score texts, so only those without letters are dropped.
    """
    if not model.uses_script.any():
        return docs.filter(col("text").rlike(r"\p{L}"))
    return docs.filter(
        _predict_language(docs, model, SWITCH_PENALTY)["score"] > min_score
    )


def _predict_language(
    docs: DataFrame, model: LanguageModel, switch_penalty: float
) -> Column:
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def predict_chunk(texts: pa.Array) -> pa.Array:
        return broadcast_model.value.identify(texts, switch_penalty)

    # Each word has one score per language, so use smaller chunks as the language count grows.
    chunk_bytes = CHUNK_BYTES * 4 // max(len(model.languages), 4)
    return map_text_chunks(
        predict_chunk,
        _PREDICTION_SCHEMA,
        sanitize_text("text"),
        portion_bytes=chunk_bytes,
    )


class _PaddedWords:
    """Lowercased letters of a list of words, with each word padded on both sides."""

    def __init__(self, words: list[str]) -> None:
        joined = ("\n" + " \n".join(words) + " ").lower() if words else ""
        code_points = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
        self.bounds = np.append(
            np.flatnonzero(code_points == ord("\n")), len(code_points)
        )
        self.scripts = get_script_ids(code_points)
        self._letters = np.pad(
            code_points * (self.scripts != NO_LETTER), (0, _MAX_NGRAM_ORDER)
        )

    def gram_slots(self) -> Iterator[np.ndarray]:
        """Yield the hash slot at each position, one array per n-gram order.

        Only the first and last characters of an n-gram may be padding.
        """
        columns = [
            self._letters[shift : shift + len(self.scripts)]
            for shift in range(_MAX_NGRAM_ORDER)
        ]
        hashes = np.ones(len(self.scripts), np.uint32)
        for order, column in enumerate(columns, start=1):
            hashes = (hashes ^ (hashes >> 15) ^ column) * np.uint32(0x9E3779B1)
            if order <= 2:
                is_ngram = (columns[0] | column) != 0
            else:
                is_ngram = np.logical_and.reduce(columns[1 : order - 1])
            yield np.where(is_ngram, hashes >> (32 - _SLOT_BITS), _NO_NGRAM_SLOT)

    def letters_by_script(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids of the scripts present and each word's letter count per script."""
        script_ids = np.setdiff1d(
            np.flatnonzero(np.bincount(self.scripts)), [NO_LETTER]
        )
        counts = np.zeros((len(self.bounds) - 1, len(script_ids)), np.int64)
        for column, script_id in enumerate(script_ids):
            is_script = (self.scripts == script_id).astype(np.int32)
            counts[:, column] = arrays.segment_sums(is_script, self.bounds)
        return script_ids, counts


def _count_ngrams(batches: Batches) -> Batches:
    counts_by_lang: dict[str, np.ndarray] = defaultdict(lambda: np.zeros(_SLOTS))
    for batch in batches:
        for language in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], language))
            counts = counts_by_lang[language.as_py()]
            for chunk in iter_chunk_slices(texts):
                words = split_words(texts[chunk])
                padded_words = _PaddedWords(words.vocabulary)
                frequencies = np.repeat(
                    np.bincount(words.codes).astype(float), np.diff(padded_words.bounds)
                )
                for slots in padded_words.gram_slots():
                    counts += np.bincount(slots, frequencies, _SLOTS)
                counts[_FIRST_SCRIPT_SLOT:] += np.bincount(
                    padded_words.scripts, frequencies, len(SCRIPTS)
                )
    for language, counts in counts_by_lang.items():
        counts[[_NO_NGRAM_SLOT, _FIRST_SCRIPT_SLOT + NO_LETTER]] = 0
        slots = np.flatnonzero(counts)
        yield pa.record_batch(
            {
                "lang": pa.repeat(language, len(slots)),
                "slot": slots.astype(np.int32),
                "n": counts[slots].astype(np.int64),
            }
        )


def _build_model(languages: tuple[str, ...], counts: np.ndarray) -> LanguageModel:
    ngram_counts, letter_counts = np.split(counts, [_FIRST_SCRIPT_SLOT])
    frequencies = ngram_counts / np.maximum(
        ngram_counts.sum(axis=0, dtype=float), 1
    ).astype(np.float32)
    smoothed = frequencies + _SMOOTHING * frequencies.mean(axis=1, keepdims=True)
    gram_scores = np.log(smoothed, out=np.zeros_like(smoothed), where=smoothed > 0)
    return LanguageModel(
        languages,
        gram_scores,
        letter_counts > _MIN_SCRIPT_SHARE * letter_counts.sum(axis=0),
    )
