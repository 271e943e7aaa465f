"""Quality rules: a table of thresholds, compiled into one projection of built-in functions.

There is no user function, no shuffle and no generated row, so a document never leaves the task
that reads it. The measures follow Rae et al., "Scaling Language Models" (2021), appendix A.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    btrim,
    coalesce,
    col,
    concat_ws,
    get,
    greatest,
    least,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
)

_WORD = r"[^\x20\x09-\x0D]+"
_SYMBOL = r"[#*$%&|<>]"
_BULLET_LINE = r"^\s*[-*•‣◦▪]\s"
_REPEAT_WINDOW = 5
_MIN_WORDS = 10
_MAX_REPEATED_PERCENT = 20

# The commonest function words of English, German, French and Spanish.
STOP_WORDS = tuple("""
    the of and to a in is that it for was on with as be by at this are from
    der die das und zu den von mit ist des sich auf für nicht dem ein eine als im
    le la les de du et un une est en que qui dans pour pas au sur par avec
    el los las y del se por con no una su para es al lo
    """.split())


@dataclass(frozen=True)
class Rule:
    """A text fails if it has ``from_words`` words or more and its measure is outside the limits.

    A value exactly on a limit passes, and so does a ratio with nothing to divide by.
    """

    name: str
    measure: str
    at_least: float | None = None
    at_most: float | None = None
    from_words: int = 0


RULES = (
    Rule("too_long", "n_words", at_most=100_000),
    Rule("odd_word_length", "mean_word_length", at_least=2, at_most=14),
    Rule("symbols", "symbols_per_word", at_most=0.1),
    Rule("few_letters", "letter_share", at_least=0.5),
    Rule("shouting", "capital_share", at_most=0.5),
    Rule("few_stop_words", "stop_word_share", at_least=0.04, from_words=50),
    Rule("repeated_lines", "duplicate_line_share", at_most=0.5),
    Rule("bullet_list", "bullet_line_share", at_most=0.9, from_words=50),
    Rule("teasers", "ellipsis_line_share", at_most=0.3, from_words=50),
)

# Each ratio as the two counts that it divides.
RATIOS = {
    "mean_word_length": ("word_chars", "n_words"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "letter_share": ("n_letters", "word_chars"),
    "capital_share": ("n_capitals", "n_letters"),
    "stop_word_share": ("n_stop_words", "n_words"),
    "repeat_word_share": ("n_repeat_words", "n_words"),
    "duplicate_line_share": ("n_dup_lines", "n_lines"),
    "bullet_line_share": ("n_bullet_lines", "n_lines"),
    "ellipsis_line_share": ("n_ellipsis_lines", "n_lines"),
}


def apply_rules(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """``doc_id``, the fields of ``text_counts``, ``base_failed``, ``failed_rules`` and ``kept``.

    ``base_failed`` holds whatever the rules are: under 10 words, or over a fifth of them in
    repeated windows. ``kept`` means that neither it nor any rule failed. A rule's measure is a
    count or one of ``RATIOS``.

    Every input row gives one output row, repeated rows and null ids included. A null or empty
    text has all counts zero and is not kept.
    Texts of any length are read whole, other columns are ignored, and no rows give no rows.
    """
    counts = col("counts")
    base_failed = (counts["n_words"] < _MIN_WORDS) | (
        100 * counts["n_repeat_words"] > _MAX_REPEATED_PERCENT * counts["n_words"]
    )
    verdicts = array(*(when(_violates_rule(rule, counts), rule.name) for rule in rules))
    failed_rules = array_compact(verdicts.cast("array<string>"))
    return docs.select(
        "doc_id", compute_text_counts(col("text"), stop_words).alias("counts")
    ).select(
        "doc_id",
        "counts.*",
        base_failed.alias("base_failed"),
        failed_rules.alias("failed_rules"),
        (~base_failed & (size(failed_rules) == 0)).alias("kept"),
    )


def compute_text_counts(
    text: Column, stop_words: Collection[str] = STOP_WORDS
) -> Column:
    """A struct of the counts that rules are made of.

    Words lie between ASCII white space, and lines count only if they hold a word. ``word_chars``
    is the code points in words, ``n_dup_lines`` the lines equal to an earlier one, and
    ``n_repeat_words`` the words inside five-word windows that the text holds more than once.
    """
    text = coalesce(text.cast("string"), lit(""))
    spellings = {
        form for word in stop_words for form in (word, word.capitalize(), word.upper())
    }

    def count(words: Column, lines: Column) -> Column:
        word_chars = length(concat_ws("", words))
        not_letters = regexp_count(text, lit(r"[^\p{L}\p{M}\x20\x09-\x0D]"))
        counts = {
            "n_words": size(words),
            "word_chars": word_chars,
            "n_symbols": regexp_count(text, lit(_SYMBOL)),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _let(
                _count_words_in_repeated_ngrams, _build_ngrams(words)
            ),
            "n_letters": word_chars - not_letters,
            "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
            "n_stop_words": size(
                F.filter(words, lambda word: word.isin(sorted(spellings)))
            ),
            "n_lines": size(lines),
            "n_bullet_lines": size(
                F.filter(lines, lambda line: line.rlike(_BULLET_LINE))
            ),
            "n_ellipsis_lines": size(F.filter(lines, _ends_with_ellipsis)),
        }
        return struct(
            *(value.cast("long").alias(name) for name, value in counts.items())
        )

    return _let(
        count,
        regexp_extract_all(text, lit(_WORD), 0),
        F.filter(split(text, "\n"), lambda line: line.rlike(_WORD)),
    )


def _violates_rule(rule: Rule, counts: Column) -> Column:
    if rule.measure in RATIOS:
        value = try_divide(*(counts[name] for name in RATIOS[rule.measure]))
    else:
        value = counts[rule.measure]
    outside = (value < lit(rule.at_least)) | (value > lit(rule.at_most))
    return outside & (counts["n_words"] >= rule.from_words)


def _let(body: Callable[..., Column], *values: Column) -> Column:
    """``body(*values)`` with each value computed once.

    An expression written into a lambda is computed anew for every element, which would make the
    work grow with the square of a text's length. A lambda's own variable is only read.
    """
    bound = struct(*(value.alias(f"v{place}") for place, value in enumerate(values)))
    return transform(
        array(bound),
        lambda row: body(*(row[f"v{place}"] for place in range(len(values)))),
    )[0]


def _ends_with_ellipsis(line: Column) -> Column:
    line = btrim(line, lit(" \t\r"))
    return line.endswith("...") | line.endswith("…")


def _build_ngrams(words: Column) -> Column:
    """Words are picked one by one, because inside a lambda ``slice`` copies the whole array."""

    def window(first: Column, place: Column) -> Column:
        return concat_ws(
            " ", first, *(words[place + step] for step in range(1, _REPEAT_WINDOW))
        )

    n_windows = greatest(size(words) - (_REPEAT_WINDOW - 1), lit(0))
    return transform(F.slice(words, 1, n_windows), window)


def _count_words_in_repeated_ngrams(windows: Column) -> Column:
    """Sorting brings equal windows together; each then adds the words that its forerunner left."""

    def repeated_places(ranked: Column) -> Column:
        def has_twin(entry: Column, rank: Column) -> Column:
            before, after = (get(ranked, rank + step)["window"] for step in (-1, 1))
            return (entry["window"] == before) | (entry["window"] == after)

        return sort_array(F.filter(ranked, has_twin)["place"])

    def covered(places: Column) -> Column:
        added = transform(
            places,
            lambda place, rank: least(
                place - get(places, rank - 1), lit(_REPEAT_WINDOW)
            ),
        )
        return aggregate(added, lit(0), lambda total, words: total + words)

    placed = transform(
        windows,
        lambda window, place: struct(window.alias("window"), place.alias("place")),
    )
    all_differ = size(array_distinct(windows)) == size(windows)
    in_repeats = _let(covered, _let(repeated_places, sort_array(placed)))
    return when(all_differ, 0).otherwise(in_repeats)
