"""Split a batch of texts into dictionary-encoded words, so Python handles each distinct word once."""

from __future__ import annotations

import re
import string
import unicodedata
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Generic, TypeVar

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

from streamwatch.llm.arrays import to_binary_array, to_flat_bytes

Value = TypeVar("Value")

_NOT_LETTER_OR_DIGIT = re.compile(r"[^\w\n]+")
_ASCII_LETTERS = np.frombuffer(string.ascii_letters.encode(), np.uint8)


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words of a batch. Text ``i`` spans words ``bounds[i]:bounds[i + 1]``."""

    vocabulary: list[str]
    codes: np.ndarray
    """Vocabulary index of each word."""
    bounds: np.ndarray
    byte_starts: np.ndarray
    """Byte offset of each word in the concatenated texts."""
    texts: pa.Array

    def starts(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the start offset of each selected word within its text, in code points."""
        data, text_offsets = to_flat_bytes(self.texts)
        continuations = np.flatnonzero(data >> 6 == 0b10)
        word_starts = self.byte_starts[word_indices]
        text_starts = text_offsets[
            np.searchsorted(self.bounds, word_indices, "right") - 1
        ]
        n_continuations = np.searchsorted(continuations, word_starts) - np.searchsorted(
            continuations, text_starts
        )
        return word_starts - text_starts - n_continuations

    def lengths(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the length of each selected word in code points."""
        return np.array(
            [len(self.vocabulary[code]) for code in self.codes[word_indices]], np.int64
        )


def split_words(texts: pa.Array, detach_stops: bool = False) -> Words:
    """Split texts into words on ASCII whitespace (space, tab, LF, VT, FF and CR).

    With ``detach_stops``, a full stop or comma after an ASCII letter also starts a new word.
    """
    data, text_offsets = to_flat_bytes(texts)
    is_word_byte = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    is_boundary = np.concatenate([[True], ~is_word_byte])
    is_boundary[text_offsets] = True
    if detach_stops:
        before_punctuation = np.flatnonzero(
            (data[1:] == ord(".")) | (data[1:] == ord(","))
        )
        is_boundary[
            before_punctuation[np.isin(data[before_punctuation], _ASCII_LETTERS)] + 1
        ] = True
    is_word_start = is_word_byte & is_boundary[:-1]
    word_bytes = data[is_word_byte]
    starts = np.flatnonzero(is_word_start)
    word_offsets = np.append(
        np.flatnonzero(is_word_start[is_word_byte]), len(word_bytes)
    )
    vocabulary, codes = dictionary_encode_strings(word_bytes, word_offsets)
    return Words(
        vocabulary, codes, np.searchsorted(starts, text_offsets), starts, texts
    )


def dictionary_encode_strings(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[list[str], np.ndarray]:
    """Dictionary-encode UTF-8 byte sequences into distinct strings and one index per sequence."""
    encoded = to_binary_array(data, offsets).view(pa.string()).dictionary_encode()
    return (
        encoded.dictionary.to_numpy(zero_copy_only=False).tolist(),
        encoded.indices.to_numpy(),
    )


def normalize_words(words: Sequence[str]) -> list[str]:
    """Apply NFKC and case folding, then keep only letters and digits. Words may become empty."""
    if not words:
        return []
    lines = unicodedata.normalize("NFKC", "\n".join(words)).casefold()
    return _NOT_LETTER_OR_DIGIT.sub("", lines).replace("_", "").split("\n")


def hash_words(words: Sequence[str]) -> np.ndarray:
    """Return an unsigned 64-bit hash of each word."""
    return np.fromiter(
        map(xxh3_64_intdigest, map(str.encode, words)), np.uint64, len(words)
    )


class WordCache(Generic[Value]):
    """Caches a value for each short word, up to ``capacity`` entries.

    Frequent words tend to appear first, so a cache without eviction performs nearly as well as one
    with it.
    """

    _LONGEST_WORD = 48

    def __init__(self, capacity: int = 500_000) -> None:
        self._capacity = capacity
        self._known: dict[str, Value] = {}

    def look_up(
        self, words: Sequence[str], compute: Callable[[list[str]], Sequence[Value]]
    ) -> list[Value]:
        """Return the value for each word, calling ``compute`` on the cache misses."""
        values = list(map(self._known.get, words))
        miss_indices = [idx for idx, value in enumerate(values) if value is None]
        new_words = [words[idx] for idx in miss_indices]
        new_values = compute(new_words)
        for idx, value in zip(miss_indices, new_values, strict=True):
            values[idx] = value
        new_entries = zip(new_words[: self._capacity - len(self._known)], new_values)
        self._known.update(
            entry for entry in new_entries if len(entry[0]) <= self._LONGEST_WORD
        )
        return values
