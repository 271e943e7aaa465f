"""Finding and redacting credentials, in one pass without a shuffle.

Three fixed patterns always report. Beyond them, any value that stands where a credential would is
priced by ``guess_cost`` and reported if it is too hard to guess to be a placeholder.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from functools import cache
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce

from streamwatch.llm.batches import per_text, whole_text
from streamwatch.llm.guess_cost import COMMON_WORDS, Guesser

FIXED_KINDS = ("assign", "access", "hex")
GUESSED_KIND = "guess"
MIN_BITS = 30.0
MASK = "[REDACTED]"

# Each fixed kind's pattern, and the fewest characters that its value must have.
_FIXED = (
    (
        re.compile(
            r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
            r"(?P<value>[A-Za-z0-9+/_.=-]+)",
            re.IGNORECASE | re.ASCII,
        ),
        8,
    ),
    (re.compile(r"(?P<value>AKIA[A-Z0-9]+)"), 16),
    (re.compile(r"(?<![0-9a-f])(?P<value>[0-9a-f]{32,})"), 32),
)

_NAMES = (
    "password|passwd|passphrase|passcode|pwd|secret|token|credentials?"
    "|(?:api|access|auth|private|secret)[_-]?key|passwort|kennwort|contraseña|mot de passe"
)
_VALUE = r"""(?:"([^"\n]+)"|'([^'\n]+)'|([^\s"']*[^\s"'.,;]))"""

# Where a credential may stand. The last group that matches is the value.
_CONTEXTS = (
    re.compile(
        rf"""(?:{_NAMES})["']?[ \t]*(?:=>|:=|[:=])[ \t]*{_VALUE}""", re.IGNORECASE
    ),
    re.compile(rf"(?:{_NAMES}) (?:is|ist|est|es) (?=\S*\d){_VALUE}", re.IGNORECASE),
    re.compile(r"Bearer ((?=\S*\d)[\w.~+/=-]*[\w=])"),
    re.compile(r"://[^\s:/@]+:([^\s/@]+)@"),
)

# Values that only point to a credential: variables, templates, masks, calls and look-ups.
_POINTER = re.compile(
    r"\$\{.*|\$[A-Z_]+|\{\{.*|%\w+%|<.*>|\[[A-Z]+\].*|[a-z_][a-zA-Z_.]*[(\[].*"
)

# Matches every text in which any pattern above can match, far faster than they can be tried.
_WORTH_SCANNING = rf"(?i:{_NAMES})|AKIA|[0-9a-f]{{32}}|Bearer |://[^\s/]+@"

_FINDINGS = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int64(),
            "end": pa.int64(),
            "value_start": pa.int64(),
            "guess_bits": pa.float64(),
            "segments": pa.list_(pa.string()),
        }
    )
)
_FINDINGS_TYPE = (
    "array<struct<kind string, start long, end long, value_start long,"
    " guess_bits double, segments array<string>>>"
)


class Finding(NamedTuple):
    """A match from ``start`` to ``end`` in code points, whose value begins at ``value_start``."""

    kind: str
    start: int
    end: int
    value_start: int
    guess_bits: float
    segments: list[str]


def find_secrets(
    docs: DataFrame, min_bits: float = MIN_BITS, words: Sequence[str] = COMMON_WORDS
) -> DataFrame:
    """``doc_id`` and ``secrets``, an array of ``Finding`` by start and then by kind as listed here.

    * ``assign``: 8 or more key characters assigned to a password, secret, token or API key.
    * ``access``: a cloud access key id of 16 or more characters.
    * ``hex``: 32 or more lower-case hexadecimal digits.
    * ``guess``: any other value in a credential's place that costs ``min_bits`` or more to guess
      for an attacker who knows ``words``.

    Matches of one fixed kind never overlap; those of different kinds may. Every input row gives
    one output row, repeated rows and null ids included. A null or empty text has no secrets.
    Texts of any length are read whole, other columns are ignored, and no rows give no rows.
    """
    guesser = Guesser(words)

    def scan_texts(texts: pa.Array) -> pa.Array:
        found: list[list[Finding]] = [[] for _ in range(len(texts))]
        for row, text in _suspects(texts):
            found[row] = scan(text, guesser, min_bits)
        return pa.array(found, _FINDINGS)

    secrets = per_text(scan_texts, _FINDINGS_TYPE, whole_text("text"))
    return docs.select("doc_id", secrets.alias("secrets"))


def redact_secrets(
    docs: DataFrame, min_bits: float = MIN_BITS, words: Sequence[str] = COMMON_WORDS
) -> DataFrame:
    """The same rows and columns, with ``MASK`` for each value that ``find_secrets`` reports.

    Values that overlap share one mask. Null texts stay null.
    """
    guesser = Guesser(words)

    def redact_texts(texts: pa.Array) -> pa.Array:
        changed: list[str | None] = [None] * len(texts)
        for row, text in _suspects(texts):
            changed[row] = _masked(text, scan(text, guesser, min_bits))
        return pa.array(changed, pa.string())

    redacted = per_text(redact_texts, "string", whole_text("text"))
    return docs.withColumn("text", coalesce(redacted, "text"))


def scan(text: str, guesser: Guesser, min_bits: float = MIN_BITS) -> list[Finding]:
    """The findings in one text."""
    price = cache(guesser.price)

    def priced(kind: str, start: int, value: tuple[int, int]) -> Finding:
        return Finding(kind, start, value[1], value[0], *price(text[slice(*value)]))

    findings = [
        priced(kind, match.start(), match.span("value"))
        for kind, (pattern, shortest) in zip(FIXED_KINDS, _FIXED)
        for match in pattern.finditer(text)
        if len(match["value"]) >= shortest
    ]
    reported_up_to = dict(sorted((found.value_start, found.end) for found in findings))
    for context in _CONTEXTS:
        for match in context.finditer(text):
            start, end = match.span(match.lastindex)
            if reported_up_to.get(start, 0) < end and not _POINTER.fullmatch(
                text, start, end
            ):
                found = priced(GUESSED_KIND, match.start(), (start, end))
                if found.guess_bits >= min_bits:
                    findings.append(found)
    return sorted(findings, key=lambda found: found.start)


def _suspects(texts: pa.Array) -> Iterator[tuple[int, str]]:
    rows = pc.indices_nonzero(pc.match_substring_regex(texts, _WORTH_SCANNING))
    return zip(rows.to_pylist(), texts.take(rows).to_pylist())


def _masked(text: str, findings: list[Finding]) -> str:
    parts, done = [], 0
    for start, end in sorted((found.value_start, found.end) for found in findings):
        if start >= done:
            parts += [text[done:start], MASK]
        done = max(done, end)
    return "".join([*parts, text[done:]])
