"""Test JSON, timestamp, CSV and word parsing against plain Python. Corrupt inputs are synthetic."""

import json
import random
import re
from collections import Counter
from datetime import UTC, datetime
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql.functions import col

from streamwatch.functions.text import decode_utf8, like, parse_int, split_on_blanks
from streamwatch.functions.times import (
    DAY,
    HOUR,
    floor_time,
    hour_of_day,
    parse_time,
    utc_date,
)
from streamwatch.jobs import log_filters, order_intake, people
from streamwatch.schemas import ORDER_FIELDS
from tests.support import at, as_multiset, make_df, message, rows


class RawJsonNumber(str):
    """A JSON number preserved as its source text."""


def reject(text):
    raise ValueError(text)


def parse_object(raw):
    try:
        text = raw.decode()
        value = json.loads(
            text,
            parse_int=RawJsonNumber,
            parse_float=RawJsonNumber,
            parse_constant=reject,
        )
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def compact(value):
    if isinstance(value, dict):
        return (
            "{" + ",".join(f"{compact(k)}:{compact(v)}" for k, v in value.items()) + "}"
        )
    if isinstance(value, list):
        return "[" + ",".join(map(compact, value)) + "]"
    return (
        str(value)
        if isinstance(value, RawJsonNumber)
        else json.dumps(value, ensure_ascii=False)
    )


def as_text(value):
    return value if value is None or isinstance(value, str) else compact(value)


def as_money(value):
    decimal_match = isinstance(value, str) and re.fullmatch(
        r"[+-]?(\d+\.?\d*|\.\d+)", value, re.ASCII
    )
    if (
        not (isinstance(value, RawJsonNumber) or decimal_match)
        or abs(float(value)) > 1e17
    ):
        return None
    amount = Decimal(value).quantize(Decimal("0.01"), ROUND_HALF_UP)
    return amount if abs(amount) < 10**16 else None


def as_long(value):
    return (
        int(value)
        if kind(value) == "integer" and -(2**63) <= int(value) < 2**63
        else None
    )


def kind(value):
    if isinstance(value, RawJsonNumber):
        return "integer" if value.lstrip("-").isdigit() else "fraction"
    return {str: "string", bool: "boolean", dict: "object", list: "array"}.get(
        type(value), "null"
    )


VALUES = r"""
    1 -0 0 1.00 1.50 1e2 1E-2 -1.005 0.005 0.004 2.675 1e-999 1e999 12345678.9 0.0001
    9999999999999999.99 9999999999999999.995 1234567890123456.78 9223372036854775807
    9223372036854775808 0.00499999999999999999999 1.00499999999999999999999 true false null
    "" "1" "1.50" "+.5" "5." "1e2" "NaN" "Infinity" "1,5" "١٢" "a\"b\\" "\u7f51\n" "网页" "😀"
    "\ud83d\ude00" "{\"id\":1}" "1.0]" [] {} [1.10,"1.10",null] {"z":1e1,"a":{"id":"x"}}
    "\ufdd012" "number:12" 01 1. .5 +1 NaN Infinity 'a' tru "\x" 1e
""".split()


@pytest.fixture(scope="module")
def bodies():
    """Generate JSON objects with every value type, plus a similar number of corrupted payloads."""
    rng = random.Random(3)

    def make_body():
        names = rng.choices(
            ["id", "money", "state", "Id", "name", "ext", r"\u0069d"], k=4
        )
        space = rng.choice(["", "", " ", "\n\t"])
        members = (f'"{name}"{space}:{space}{rng.choice(VALUES)}' for name in names)
        return f"{space}{{{f'{space},'.join(members)}{space}}}{space}".encode()

    def corrupt(raw):
        position = rng.randrange(len(raw))
        extra_byte = bytes([rng.choice(b'{}[],:" 0\x01\xff')])
        head, tail = raw[:position], raw[position:]
        return rng.choice(
            [
                head,
                head + tail[1:],
                head + extra_byte + tail,
                raw + extra_byte,
                raw + raw,
            ]
        )

    simple_cases = [
        f'{{"id":{value},"money":{value},"name":{value}}}'.encode() for value in VALUES
    ]
    edge_cases = [
        b"{}",
        b"{},null",
        b"{}]",
        b"{},null]",
        b"{},null] {",
        b"[{}]",
        b"\xef\xbb\xbf{}",
    ]
    edge_cases += [
        b"{}]}",
        b'{}],"values":[1',
        b'{"id":{{},"money":1}',
        b'{"name":[tru],"id":"a"}',
    ]
    edge_cases += [
        b'{"id":"x"},{"_end_of_wrapped_text":""}]} junk',
        b'{"id":"x"},{"end":""}]} junk',
    ]
    corrupt_cases = [
        corrupt(raw) for _ in range(900) if b"\\ud" not in (raw := make_body())
    ]
    return [
        *simple_cases,
        *edge_cases,
        *(make_body() for _ in range(900)),
        *corrupt_cases,
    ]


@pytest.fixture(scope="module")
def messages(spark, bodies):
    return make_df(
        spark, "order_messages", [message(raw, 0, n) for n, raw in enumerate(bodies)]
    )


def test_decoded_order_fields_match_reference_parser(bodies, messages):
    columns = ("msg_offset", "id", "state", "money", "money_long")
    for offset, *decoded in rows(order_intake.decode_orders(messages), *columns):
        get_field = (parse_object(bodies[offset]) or {}).get
        texts = [as_text(get_field("id")), as_text(get_field("state"))]
        money = get_field("money")
        assert decoded == [*texts, as_money(money), as_long(money)], bodies[offset]


def test_money_keeps_precision_when_parsed_alone(bodies, messages):
    for offset, money in rows(
        order_intake.parse_order_objects(messages, ["money"], ["msg_offset"])
    ):
        assert money == as_money(parse_object(bodies[offset]).get("money")), bodies[
            offset
        ]


def test_members_are_extracted_only_from_json_objects(bodies, messages):
    objects = [(offset, parse_object(raw)) for offset, raw in enumerate(bodies)]
    expected = [
        (offset, as_text(obj.get("name"))) for offset, obj in objects if obj is not None
    ]
    assert rows(
        log_filters.member_values(messages), "msg_offset", "name"
    ) == as_multiset(*expected)


def test_schema_drift_counts_fields_by_json_type(bodies, messages):
    expected = Counter()
    for obj in map(parse_object, bodies):
        if obj is not None:
            expected.update((name, kind(value)) for name, value in obj.items())
            expected.update(
                (name, "absent") for name in ORDER_FIELDS if name not in obj
            )
    drift = rows(
        order_intake.schema_drift(messages), "field_name", "json_kind", "messages"
    )
    assert {(name, json_kind): count for name, json_kind, count in drift} == expected


def evaluate(spark, input_type, inputs, expression):
    df = make_df(spark, f"value {input_type}", [(value,) for value in inputs])
    return df.select(expression(col("value"))).toArrow()[0].to_pylist()


def test_parse_time_accepts_only_full_iso_timestamps(spark):
    valid = {
        "2024-03-10 02:30:00": at(9000),
        "2024-03-10T00:00:01Z": at(1),
        "2024-03-10 08:00:00.25+08:00": at(0.25),
        "2024-03-09T20:30:00.123456789-03:30": at(0.123456),
        "1582-10-10 00:00:00": datetime(1582, 10, 10, tzinfo=UTC),
    }
    invalid = [
        *(
            None,
            "",
            "now",
            "2024",
            "2024-03-10",
            "2024-03-10 00:00",
            "2024-3-10 00:00:00",
        ),
        *("2023-02-29 00:00:00", "2024-03-10 24:00:00", "2024-03-10 00:00:60"),
        *(" 2024-03-10 00:00:00", "2024-03-10 00:00:00\n", "2024-03-10 00:00:00 UTC"),
    ]
    expected = {**valid, **dict.fromkeys(invalid)}
    assert evaluate(spark, "string", expected, parse_time) == list(expected.values())


def test_time_buckets_use_utc_before_and_after_epoch(spark):
    times = [
        at(-1e-6),
        at(0),
        at(5.75 * HOUR),
        datetime(1969, 12, 31, 23, 59, 59, tzinfo=UTC),
    ]
    midnights = [
        time.replace(hour=0, minute=0, second=0, microsecond=0) for time in times
    ]
    assert (
        evaluate(spark, "timestamp", times, lambda time: floor_time(time, DAY))
        == midnights
    )
    assert evaluate(spark, "timestamp", times, utc_date) == [
        time.date() for time in times
    ]
    assert evaluate(spark, "timestamp", times, hour_of_day) == [
        time.hour for time in times
    ]


def test_invalid_bytes_become_replacement_characters(spark):
    payloads = [
        b"",
        "网".encode(),
        b"a\xffb",
        b"\xe7\x89",
        b"\xf0\x9f\x98!",
        b"\xc0\xaf",
        b"\x80\x80",
    ]
    expected = [raw.decode(errors="replace") for raw in payloads]
    assert evaluate(spark, "binary", payloads, decode_utf8) == expected


def test_split_keeps_leading_and_inner_empty_tokens(spark):
    expected = {
        "a b  c ": ["a", "b", "", "c"],
        "": [""],
        "   ": [],
        " a": ["", "a"],
        "a\tb\u00a0c\r": ["a\tb\u00a0c\r"],
        "a \t": ["a", "\t"],
        None: None,
    }
    assert evaluate(spark, "string", expected, split_on_blanks) == list(
        expected.values()
    )


def test_parse_int_accepts_only_digits_with_optional_sign(spark):
    invalid = dict.fromkeys(["", " 1", "1.0", "1e1", "2147483648", "٣", None])
    expected = {"7": 7, "+7": 7, "007": 7, "-2147483648": -(2**31), **invalid}
    assert evaluate(spark, "string", expected, parse_int) == list(expected.values())


@pytest.mark.parametrize(
    ("pattern", "matching", "other"),
    [
        ("%ERROR%", ["ERROR", "a\nERRORS\n"], ["error", "ERR OR"]),
        ("a_c", ["abc", "a\nc", "a😀c"], ["ac", "abbc", "abc\n"]),
        (r"100\%\_", ["100%_"], ["1000_", "100%x"]),
        (r"C:\temp%", [r"C:\temp\x"], ["C:temp"]),
        ("end\\", ["end\\"], ["end"]),
        (r"a\\%", [r"a\b"], ["a%"]),
        (r"(.*)\E[", [r"(.*)\E["], ["x"]),
        ("", [""], [" "]),
    ],
)
def test_like_handles_wildcards_escapes_and_regex_characters(
    spark, pattern, matching, other
):
    actual = evaluate(
        spark, "string", [*matching, *other], lambda text: like(text, pattern)
    )
    assert actual == [True] * len(matching) + [False] * len(other)


def test_csv_parsing_keeps_valid_fields_of_malformed_lines(spark):
    timestamp = "2024-03-10 00:00:05"
    expected = {
        f"bob,30,{timestamp}": ("bob", 30, 5, None),
        f'"Lee, Al",-1,"{timestamp}"': ("Lee, Al", -1, 5, None),
        f" bob ,,{timestamp}": (" bob ", None, 5, None),
        f'"",30,{timestamp}': (None, 30, 5, None),
        ",,": (None, None, None, None),
        f"bob,x,{timestamp}": ("bob", None, 5, "bad_age"),
        "bob,x,2024": ("bob", None, None, "bad_time"),
        "bob,30": ("bob", 30, None, "field_count"),
        "\t": ("\t", None, None, "field_count"),
        f"bob,30,{timestamp},": ("bob", 30, 5, "field_count"),
        f"bob,30,{timestamp}{',' * 300_000}": ("bob", 30, 5, "field_count"),
        f"{'n' * 100_000},30,{timestamp}": ("n" * 100_000, 30, 5, None),
    }
    lines = [
        (1, line_no, at(0), text) for line_no, text in enumerate([*expected, "", "  "])
    ]
    parsed_df = people.parse_lines(make_df(spark, "people_csv_lines", lines))
    assert rows(
        parsed_df, "line_no", "name", "age", "event_time", "problem"
    ) == as_multiset(
        *((line_no, *fields) for line_no, fields in enumerate(expected.values()))
    )
