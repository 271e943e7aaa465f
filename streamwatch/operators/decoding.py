"""Parse message bodies while avoiding repeated evaluation."""

from __future__ import annotations

from collections.abc import Collection, Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    get,
    inline,
    map_keys,
    map_values,
    struct,
    transform,
    when,
)

from streamwatch.functions import json_text


def evaluate_once(rows: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add or replace columns while blocking predicate pushdown on them.

    Catalyst pushes a filter below a projection by inlining the projected expression, so a message
    would be parsed again for every predicate. It also pushes filters below a watermark, which
    then never sees the filtered rows. A single-row generator prevents both.
    """
    fields = struct(*(column.alias(name) for name, column in columns.items()))
    passthrough_cols = [name for name in rows.columns if name not in columns]
    return rows.select(*passthrough_cols, inline(array(fields)))


def with_json_members(
    rows: DataFrame,
    raw_col: str,
    member_specs: Collection[tuple[str, json_text.MemberType]],
) -> DataFrame:
    """Add a ``members`` struct with a token for each requested top-level member of ``raw_col``.

    The struct is null unless the bytes are a single well-formed JSON object in valid UTF-8. Tagging
    numbers costs more than parsing, so only the rare rows that need it are parsed a second time.
    """
    member_names = list(dict(member_specs))
    text = json_text.try_decode_utf8(col(raw_col))
    parsed = col("_parsed")
    tokens = get(parsed["values"], 0)
    needs_tags = reduce(
        or_, (dtype.needs_tags(tokens[name]) for name, dtype in member_specs)
    )
    tagged = json_text.parse_wrapped(json_text.tag_numbers(text), member_names)
    return (
        rows.withColumn("_parsed", json_text.parse_wrapped(text, member_names))
        .withColumn("_parsed", when(needs_tags, tagged).otherwise(parsed))
        .transform(evaluate_once, {"members": json_text.unwrap(parsed)})
        .drop("_parsed")
    )


def with_json_outline(rows: DataFrame, skeleton_col: str) -> DataFrame:
    """Add ``names`` and ``kinds`` with the top-level member names and types of a JSON skeleton.

    Both arrays preserve source order and duplicate keys, and are null unless the text is a single
    well-formed JSON object.
    """
    members = json_text.unwrap(col("_parsed"))
    return (
        evaluate_once(rows, {"_parsed": json_text.parse_wrapped(col(skeleton_col))})
        .withColumn("names", map_keys(members))
        .withColumn("kinds", transform(map_values(members), json_text.kind_of))
        .drop("_parsed")
    )
