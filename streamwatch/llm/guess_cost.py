"""Estimate how hard a value is to guess from its minimum-cost segmentation into patterns.

A segment is a dictionary word, a date, a repeat, a keyboard walk or a brute-force span. Its cost
is log2 of the number of guesses an attacker needs. Dynamic programming finds the segmentation with
the lowest total cost, in time linear in the value's length. Based on Wheeler, "Low-Budget Password
Strength Estimation" (USENIX Security 2016).
"""

from __future__ import annotations

import re
import string
from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import pairwise
from math import inf, log2
from typing import NamedTuple

# Common passwords and placeholders, roughly in the order an attacker would try them.
COMMON_WORDS = tuple("""
    password admin secret test example changeme default welcome login letmein root user guest pass
    token key api your my the here none null true false dummy sample demo foo bar hello world
    placeholder redacted hidden required optional string value insert replace change me this todo
    fake temp empty unknown undefined invalid incorrect missing expired access private public new
    old super master iloveyou love dragon monkey sunshine princess football baseball soccer shadow
    superman batman starwars freedom whatever trustno computer internet server database system
    summer winter spring autumn flower cookie cheese coffee orange banana purple silver golden
    michael jordan jennifer thomas daniel jessica charlie robert ashley hunter tiger angel happy
    """.split())

SEGMENT_BITS = 2.0
"""Per-segment overhead, since the attacker must also guess the segment's kind."""

# Brute-force character sets, and the fallback cost for characters outside all of them.
_ALPHABETS = (
    string.digits,
    string.digits + "abcdef",
    string.digits + "ABCDEF",
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits + string.ascii_lowercase,
    string.digits + string.ascii_letters,
    string.digits + string.ascii_letters + string.punctuation + " ",
)
_ANY_CHARACTER_BITS = 11.0
_BRUTE_FORCE_CHARSETS = [
    (frozenset(alphabet), log2(len(alphabet))) for alphabet in _ALPHABETS
]
_BRUTE_FORCE_CHARSETS.append((None, _ANY_CHARACTER_BITS))
_CHARSET_CHOICE_BITS = log2(len(_BRUTE_FORCE_CHARSETS))

# QWERTY layout. Each row is (indent in half-key widths, unshifted keys, shifted keys).
_KEYBOARD = (
    (0, "`1234567890-=", "~!@#$%^&*()_+"),
    (3, "qwertyuiop[]\\", "QWERTYUIOP{}|"),
    (4, "asdfghjkl;'", 'ASDFGHJKL:"'),
    (5, "zxcvbnm,./", "ZXCVBNM<>?"),
)
_KEY_POSITIONS = {
    key: (row, indent + 2 * column)
    for row, (indent, *layers) in enumerate(_KEYBOARD)
    for layer in layers
    for column, key in enumerate(layer)
}
_SHIFTED = frozenset("".join(shifted for _, _, shifted in _KEYBOARD))
_ADJACENT_KEY_OFFSETS = frozenset([(0, -2), (0, 2), (-1, -1), (-1, 1), (1, -1), (1, 1)])

# Normalize uppercase letters and leetspeak substitutions to lowercase letters.
_LEET_CHARS = "4@310$57!"
_UNLEET_TABLE = str.maketrans(
    string.ascii_uppercase + _LEET_CHARS, string.ascii_lowercase + "aaeiossti"
)

_DAY = r"(?:0[1-9]|[12]\d|3[01])"
_MONTH = r"(?:0[1-9]|1[0-2])"
_YEAR = r"(?:19|20)?\d\d"
_DATE = re.compile(
    rf"{_YEAR}([-/._]?){_MONTH}\1{_DAY}|{_DAY}([-/._]?){_MONTH}\2{_YEAR}"
    rf"|{_MONTH}([-/._]?){_DAY}\3{_YEAR}|(?P<year>(?:19|20)\d\d)",
    re.ASCII,
)
_DATE_LENGTHS = (4, 6, 8, 10)
_YEARS = 100

_MIN_PATTERN_LENGTH = 3
_MAX_REPEAT_UNIT_LENGTH = 16
# Maximum lookback for the start of a walk or repeat. The start of the full run is also tried.
_REACH = 32

UNGUESSABLE_BITS = 512.0
_MAX_PASSWORD_LENGTH = 256


class Segment(NamedTuple):
    """A span of a value, of kind ``word``, ``date``, ``repeat``, ``walk`` or ``brute``."""

    kind: str
    start: int
    end: int


class GuessCostEstimator:
    """Estimates guessing cost using a ranked dictionary.

    ``words`` must be ordered most likely first, and each must have at least two characters.
    """

    def __init__(self, words: Sequence[str] = COMMON_WORDS) -> None:
        self._ranks: dict[str, int] = {}
        for rank, word in enumerate(words, start=1):
            self._ranks.setdefault(word.translate(_UNLEET_TABLE), rank)
        self._lengths_by_ending: dict[str, set[int]] = defaultdict(set)
        for word in self._ranks:
            for variant in (word, word[::-1]):
                self._lengths_by_ending[variant[-2:]].add(len(word))

    def price(self, value: str) -> tuple[float, list[str]]:
        """Return the cost in bits, capped at ``UNGUESSABLE_BITS``, and the segment kinds.

        The value is scored in chunks of the maximum password length, so large blobs exit early.
        """
        total_bits, kinds = 0.0, []
        for start in range(0, len(value), _MAX_PASSWORD_LENGTH):
            bits, segments = self.cheapest(value[start : start + _MAX_PASSWORD_LENGTH])
            total_bits += bits
            kinds += [segment.kind for segment in segments]
            if total_bits >= UNGUESSABLE_BITS:
                break
        return min(total_bits, UNGUESSABLE_BITS), kinds

    def cheapest(self, value: str) -> tuple[float, list[Segment]]:
        """Return the minimum cost in bits and its segments. Ties prefer patterns to brute force."""
        min_costs = [0.0] + [inf] * len(value)
        backpointers: dict[int, Segment] = {}
        open_spans = [(inf, 0)] * len(
            _BRUTE_FORCE_CHARSETS
        )  # Lowest-cost open brute-force span per charset.
        for end, patterns in enumerate(self._patterns(value), start=1):
            candidates = [
                (min_costs[pos] + SEGMENT_BITS + bits, kind, pos)
                for kind, pos, bits in patterns
            ]
            new_span = min_costs[end - 1] + SEGMENT_BITS + _CHARSET_CHOICE_BITS, end - 1
            for index, (charset, bits) in enumerate(_BRUTE_FORCE_CHARSETS):
                total_bits, start = min(open_spans[index], new_span)
                total_bits += (
                    bits if charset is None or value[end - 1] in charset else inf
                )
                open_spans[index] = total_bits, start
                candidates.append((total_bits, "brute", start))
            min_costs[end], kind, start = min(
                candidates, key=lambda candidate: candidate[0]
            )
            backpointers[end] = Segment(kind, start, end)
        segments, end = [], len(value)
        while end:
            segments.append(backpointers[end])
            end = backpointers[end].start
        return min_costs[-1], segments[::-1]

    def word_bits(self, text: str) -> float:
        """Score a dictionary word by rank, with extra bits for uppercase, leetspeak and reversal."""
        normalized = text.translate(_UNLEET_TABLE)
        rank = min(
            self._ranks.get(normalized, inf), 2 * self._ranks.get(normalized[::-1], inf)
        )
        if rank == inf:
            return inf
        n_upper = sum(map(str.isupper, text))
        case_bits = (
            min(n_upper, 1)
            if text in (text.upper(), text.capitalize())
            else 2 * n_upper
        )
        return log2(rank) + case_bits + sum(char in _LEET_CHARS for char in text)

    def repeat_bits(self, unit: str, n_repeats: int) -> float:
        """Score a repeat as the cost of its unit plus log2 of the repeat count."""
        return self.cheapest(unit)[0] - SEGMENT_BITS + log2(n_repeats)

    def _patterns(self, value: str) -> Iterator[list[tuple[str, int, float]]]:
        """Yield the candidate patterns ending at each position, as (kind, start, cost) tuples."""
        walk_start = 0
        repeat_starts = [0] * (_MAX_REPEAT_UNIT_LENGTH + 1)
        unit_bits: dict[str, float] = {}
        for end in range(1, len(value) + 1):
            word_lengths = self._lengths_by_ending.get(
                value[end - 2 : end].translate(_UNLEET_TABLE), ()
            )
            starts = [end - length for length in word_lengths if length <= end]
            patterns = [("word", pos, self.word_bits(value[pos:end])) for pos in starts]
            if value[end - 1].isdigit():
                starts = [end - length for length in _DATE_LENGTHS if length <= end]
                patterns += [("date", pos, date_bits(value[pos:end])) for pos in starts]
            if end > 1 and _adjacent_key_offset(value[end - 2], value[end - 1]) is None:
                walk_start = end - 1
            starts = list(
                range(max(walk_start, end - _REACH), end - _MIN_PATTERN_LENGTH + 1)
            )
            if (
                walk_start < end - _REACH
                and _adjacent_key_offset(value[end - 1], value[end : end + 1]) is None
            ):
                starts.append(walk_start)
            patterns += [
                ("walk", pos, keyboard_walk_bits(value[pos:end])) for pos in starts
            ]
            for length in range(1, min(_MAX_REPEAT_UNIT_LENGTH, end - 1) + 1):
                if value[end - 1] != value[end - 1 - length]:
                    repeat_starts[length] = end - length
                elif (max_repeats := (end - repeat_starts[length]) // length) > 1:
                    unit = value[end - length : end]
                    if unit not in unit_bits:
                        unit_bits[unit] = self.repeat_bits(unit, 1)
                    for n_repeats in (
                        *range(2, min(max_repeats, _REACH // length + 1)),
                        max_repeats,
                    ):
                        patterns.append(
                            (
                                "repeat",
                                end - n_repeats * length,
                                unit_bits[unit] + log2(n_repeats),
                            )
                        )
            yield patterns


def date_bits(text: str) -> float:
    """Score a year or a full date in YMD, DMY or MDY order, with or without separators."""
    match = _DATE.fullmatch(text)
    if match is None:
        return inf
    return log2(_YEARS if match["year"] else 365 * _YEARS) + (
        0 if text.isdigit() else 2
    )


def keyboard_walk_bits(text: str) -> float:
    """Score a run of adjacent keys by its starting key, length, turns and Shift toggles."""
    offsets = [_adjacent_key_offset(*pair) for pair in pairwise(text)]
    if len(text) < _MIN_PATTERN_LENGTH or None in offsets:
        return inf
    n_turns = sum(prev != curr for prev, curr in pairwise(offsets))
    n_shifts = sum((a in _SHIFTED) != (b in _SHIFTED) for a, b in pairwise(" " + text))
    n_keys = len(_KEY_POSITIONS) // 2
    return (
        log2(n_keys * len(_ADJACENT_KEY_OFFSETS) * len(text))
        + n_turns * log2(2 * len(_ADJACENT_KEY_OFFSETS))
        + 2 * n_shifts
    )


def brute_force_bits(text: str) -> float:
    """Score an exhaustive search at this length over the smallest charset that covers ``text``."""
    bits_per_char = (
        bits
        for charset, bits in _BRUTE_FORCE_CHARSETS
        if charset is None or charset.issuperset(text)
    )
    return _CHARSET_CHOICE_BITS + len(text) * min(bits_per_char)


def _adjacent_key_offset(key: str, next_key: str) -> tuple[int, int] | None:
    if key not in _KEY_POSITIONS or next_key not in _KEY_POSITIONS:
        return None
    (row, column), (next_row, next_column) = (
        _KEY_POSITIONS[key],
        _KEY_POSITIONS[next_key],
    )
    offset = next_row - row, next_column - column
    return offset if offset in _ADJACENT_KEY_OFFSETS else None
