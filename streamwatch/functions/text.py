"""Text decoding, matching and splitting. Always sensitive to case, whitespace and Unicode form."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    length,
    lit,
    make_valid_utf8,
    regexp_extract_all,
    replace,
    rtrim,
    split,
    substr,
    when,
)

_LIKE_PIECES = re.compile(r"([%_])|((?:\\[%_\\]|[^%_])+)")
_LIKE_ESCAPE = re.compile(r"\\([%_\\])")
_LIKE_SPECIAL = re.compile(r"([%_\\])")


def decode_utf8(raw: Column) -> Column:
    """Decode bytes as UTF-8, replacing each invalid sequence with U+FFFD."""
    return make_valid_utf8(raw.cast("string"))


def contains_text(raw: Column, substring: str) -> Column:
    """Return whether the bytes contain the substring. Surrounding bytes need not be valid UTF-8."""
    return raw.cast("string").contains(substring)


def like(text: Column, pattern: str) -> Column:
    """Match text against a user-supplied SQL ``LIKE`` pattern.

    A backslash escapes ``%``, ``_`` and itself. Any other backslash is literal, whereas Spark
    would fail the query. Literal segments are checked first as a prefilter, so only strings that
    contain all of them reach the much slower wildcard match.
    """
    contains_literals = lit(True)
    escaped_pattern = ""
    for wildcard, segment in _LIKE_PIECES.findall(pattern):
        literal = _LIKE_ESCAPE.sub(r"\1", segment)
        escaped_pattern += wildcard + _LIKE_SPECIAL.sub(r"\\\1", literal)
        if literal:
            contains_literals &= text.contains(literal)
    return contains_literals & text.like(escaped_pattern)


def split_on_blanks(line: Column) -> Column:
    """Split a line on single spaces, matching Java's ``String.split(" ")``.

    Leading and inner empty tokens are kept and trailing ones are dropped. An empty line yields one
    empty token, and a line of only spaces yields an empty array.
    """
    trimmed = rtrim(line)
    return when(
        (trimmed == "") & (line != ""), array().cast("array<string>")
    ).otherwise(split(trimmed, " "))


def split_csv(line: Column, separator: str = ",") -> Column:
    """Split a CSV line into any number of raw fields, ignoring separators in double quotes."""
    escaped_sep = re.escape(separator)
    field_pattern = rf'(?s){escaped_sep}("(?:[^"]++|"")*+"(?={escaped_sep}|\z)|(?:(?!{escaped_sep}).)*+)'
    return regexp_extract_all(concat(lit(separator), line), lit(field_pattern), 1)


def unquote_csv_field(field: Column) -> Column:
    """Unquote a field from ``split_csv``, returning null if it is empty."""
    is_quoted = field.startswith('"') & field.endswith('"') & (field != '"')
    unquoted = replace(substr(field, lit(2), length(field) - 2), lit('""'), lit('"'))
    return when(field.isin("", '""'), None).when(is_quoted, unquoted).otherwise(field)


def parse_int(text: Column) -> Column:
    """Parse digits with an optional sign as a 32-bit integer, returning null for anything else."""
    return when(text.rlike(r"\A[+-]?\d+\z"), text.try_cast("int"))
