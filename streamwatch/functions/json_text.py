"""Strict, lossless parsing of JSON objects on top of ``from_json``.

By default, ``from_json`` ignores content after the first object, partially parses malformed
objects, and converts decimals to doubles, which loses cents on large amounts. To avoid this:

* the text is wrapped in an array with a sentinel, which is second only after one complete value;
* partially parsed objects are detected through the corrupt-record column;
* where precision may have been lost, numbers are quoted and tagged to preserve every digit.

Every member is read as a string, its *token*. A ``MemberType`` converts the token to a value.
"""

from __future__ import annotations

import secrets
from collections.abc import Callable, Iterable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    from_json,
    get,
    lit,
    regexp_replace,
    struct,
    substr,
    to_json,
    try_validate_utf8,
    when,
)
from pyspark.sql.types import ArrayType, MapType, StringType, StructField, StructType

from streamwatch.functions.times import parse_time

MONEY_DECIMAL_TYPE = "decimal(18,2)"

# Both markers are randomly generated per process and never persisted, so input cannot forge them.
_NUMBER_TAG = f"number{secrets.token_hex(8)}:"
_END_SENTINEL = f"end{secrets.token_hex(8)}"

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}
_SPACE = r"[ \t\r\n]*+"
_STRING = r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u\p{XDigit}{4})*+"'
_NUMBER = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+"
_INTEGER = r"\A-?\d++\z"
_NEXT_NUMBER = rf'\G((?:[^"0-9-]++|{_STRING})*+)({_NUMBER})(?={_SPACE}[,\]}}])'
_NEXT_CONTENT = (
    rf'\G((?:[^"1-9]++|{_STRING}{_SPACE}:)*+)(?:(?=(")){_STRING}|([1-9])\d*+)'
)


def try_decode_utf8(raw: Column) -> Column:
    """Decode bytes as UTF-8, returning null if they are invalid."""
    return try_validate_utf8(raw.cast("string"))


def tag_numbers(text: Column) -> Column:
    """Replace every unquoted number in JSON text with a tagged string."""
    return regexp_replace(text, _NEXT_NUMBER, f'$1"{_NUMBER_TAG}$2"')


def mask_json_values(text: Column) -> Column:
    """Empty the string values in JSON text and truncate digit runs to one significant digit.

    Member names and types are preserved, as is whether the JSON is well-formed.
    """
    return regexp_replace(text, _NEXT_CONTENT, "$1$2$2$3")


def parse_wrapped(text: Column, names: Iterable[str] | None = None) -> Column:
    """Parse the named members into a struct, or all into a map. Pass the result to ``unwrap``."""
    if names is None:
        object_schema = MapType(StringType(), StringType())
    else:
        object_schema = StructType(
            [StructField(name, StringType()) for name in [*names, _END_SENTINEL]]
        )
    wrapped = concat(lit('{"values":['), text, lit(f',{{"{_END_SENTINEL}":""}}]}}'))
    wrapper_schema = (
        StructType()
        .add("values", ArrayType(object_schema))
        .add("corrupt", StringType())
    )
    return from_json(wrapped, wrapper_schema, _STRICT_JSON_OPTIONS)


def unwrap(parsed: Column) -> Column:
    """Return the parsed object if the text was exactly one well-formed object, else null."""
    is_well_formed = (
        parsed["corrupt"].isNull() & get(parsed["values"], 1)[_END_SENTINEL].isNotNull()
    )
    return when(is_well_formed, get(parsed["values"], 0))


def kind_of(value: Column) -> Column:
    """Infer the JSON type of a member parsed from the output of ``mask_json_values``."""
    return (
        when(value.isNull(), "null")
        .when(value == "", "string")
        .when(value.isin("true", "false"), "boolean")
        .when(value.startswith("{"), "object")
        .when(value.startswith("["), "array")
        .when(value.rlike(_INTEGER), "integer")
        .otherwise("fraction")
    )


def row_json(*columns: Column | str) -> Column:
    """Serialize the columns as a compact JSON object, with UTC timestamps and nulls omitted."""
    return to_json(struct(*columns), {"timeZone": "UTC", "ignoreNullFields": "true"})


class MemberType(NamedTuple):
    """A token parser (``read``) and a check for tokens that need number tagging (``needs_tags``)."""

    read: Callable[[Column], Column]
    needs_tags: Callable[[Column], Column]


def _untag_number(token: Column) -> Column:
    return when(token.startswith(_NUMBER_TAG), substr(token, lit(len(_NUMBER_TAG) + 1)))


def _parse_text(token: Column) -> Column:
    nested = regexp_replace(token, f'"{_NUMBER_TAG}({_NUMBER})"', "$1")
    untagged = coalesce(_untag_number(token), nested)
    return when(token.contains(_NUMBER_TAG), untagged).otherwise(token)


def _may_contain_reformatted_number(token: Column) -> Column:
    is_nested = token.startswith("{") | token.startswith("[")
    has_fraction = token.contains(".") & token.rlike(r"\d\.\d")
    return is_nested | has_fraction | token.isin("0", '"Infinity"', '"-Infinity"')


def _parse_money(token: Column) -> Column:
    plain_decimal = when(
        token.rlike(r"\A[+-]?(?:\d++\.?\d*+|\.\d++)\z"),
        token.try_cast(MONEY_DECIMAL_TYPE),
    )
    number = _untag_number(token)
    # Rescaling a decimal such as 1e-999999999 would stall the task.
    is_near_zero = F.abs(number.try_cast("double")) < 0.001
    return plain_decimal.when(is_near_zero, lit(0).cast(MONEY_DECIMAL_TYPE)).otherwise(
        number.try_cast(MONEY_DECIMAL_TYPE)
    )


def _parse_long(token: Column) -> Column:
    number = _untag_number(token)
    return when(number.rlike(_INTEGER), number.try_cast("bigint"))


TEXT = MemberType(_parse_text, _may_contain_reformatted_number)
"""A string's content, or the compact JSON text of any other value."""

MONEY = MemberType(_parse_money, lambda token: ~token.rlike(r"\A-?\d++(?:\.\d\d?)?\z"))
"""A number or quoted decimal, rounded half up to the cent; null if it is out of range."""

LONG = MemberType(_parse_long, lambda token: token.rlike(_INTEGER))
"""An unquoted 64-bit integer written without fraction or exponent; otherwise null."""

TIME = MemberType(parse_time, lambda token: lit(False))
"""A string with an ISO date and time; otherwise null."""
