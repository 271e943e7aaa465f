"""Match text against a rules table without a cross join."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_compact, col, explode, when

from streamwatch.functions.text import like

_MATCHERS = {"contains": lambda text, substring: text.contains(substring), "like": like}


def match_rules(df: DataFrame, text_col: str, rules: DataFrame) -> DataFrame:
    """Return one row per input row and matching rule, replacing ``text_col`` with ``rule_id``.

    Rules have ``rule_id``, ``match_kind`` (``contains`` or ``like``) and ``match_text``. Null
    text and unknown kinds never match. Rules are hand-written configuration, so they are collected
    and inlined into the query plan: the input is scanned once, without replication or a shuffle.
    """
    valid_rules = rules.select("rule_id", "match_kind", "match_text").filter(
        col("match_kind").isin(*_MATCHERS) & col("match_text").isNotNull()
    )
    match_exprs = [
        when(_MATCHERS[kind](col(text_col), pattern), rule_id)
        for rule_id, kind, pattern in valid_rules.collect()
    ]
    matched_rule_ids = array_compact(array(*match_exprs).cast("array<bigint>"))
    return df.withColumn("rule_id", explode(matched_rule_ids)).drop(text_col)
