"""Small, low-cardinality tables with many nulls, ties, duplicates and window boundary timestamps.

All data is synthetic, including the malformed messages.
"""

import json
import random
from datetime import UTC, datetime
from decimal import Decimal

from tests.support import at, message

PHRASE = "特殊工种"

_MERCHANTS = ["m1"] * 4 + [
    "m2",
    "m3",
    "M1",
    "m1 ",
    "",
    "\uffee",
    "\U0001f600",
    "a1",
    None,
]
_BANKS = ["b1"] * 5 + ["b2", "B1", "", None]
_STATES = ["1"] * 7 + ["2"] * 4 + ["3", "1 ", "", None]
_AMOUNTS = ["5.00", "5.00", "0.00", "-1.25", "9999999999999999.99", None]
_MALFORMED_PAYLOADS = [
    None,
    b"",
    b" \t\r\n",
    b"null",
    b"[]",
    b"7",
    b'{"id":"o1"',
    b"{} {}",
    b'{"id":"\xff"}',
]
_INVALID_TIMESTAMPS = [
    "",
    "2024",
    "2024-03-10",
    "2024-02-30 00:00:00",
    "2024-03-10 25:00:00",
    17,
]
_WORDS = ["a"] * 4 + [
    "b",
    "A",
    "",
    "",
    "\t",
    "a\u00a0b",
    "é",
    "e\u0301",
    "\uffee",
    "\U0001f600",
]


def make_edge_case_tables(seed=7):
    """Generate edge-case records for every table, keyed by table name."""
    draw = random.Random(seed)
    return {
        "order_events": _make_order_events(draw),
        "order_messages": _make_topic_messages(draw, 900, _make_order_payload),
        "log_messages": _make_topic_messages(draw, 700, _make_log_payload),
        "merchant_filter": [(row_id, *_make_listing(draw)) for row_id in range(12)],
        "merchant_filter_edits": _with_duplicates(
            draw, [_make_edit(draw, edit_id) for edit_id in range(90)]
        ),
        "log_commits": _with_duplicates(
            draw, [_make_offset_commit(draw) for _ in range(30)]
        ),
        "log_rules": _make_rules(),
        "people_csv_lines": [
            (n // 50, n % 50 + 1, at(0), _make_person_line(draw)) for n in range(300)
        ],
        "text_lines": _with_duplicates(
            draw, [_make_line_record(draw) for _ in range(200)]
        ),
        "documents": [
            (0, None),
            *((doc_id, _make_document(draw)) for doc_id in range(1, 40)),
        ],
        "page_polls": _with_duplicates(
            draw, [_make_poll(draw, poll_id) for poll_id in range(200)]
        ),
        "watch_phrases": list(
            enumerate([PHRASE, PHRASE, PHRASE[:2], "", None, "a.c", "%", "<p>"])
        ),
    }


def _random_seconds(draw, days=(0,)):
    """Return random seconds after midnight, near the hour and on or near a 30-second boundary."""
    hour = draw.choice(days) * 24 + draw.choice([0, 0, 0, 1, 6])
    return (
        hour * 3600
        + draw.randint(-24, 24) * 30
        + draw.choice([0, 0, 0, 0, 1e-6, -1e-6, 7.5])
    )


def _with_duplicates(draw, records):
    """Duplicate some records, repeat the first until it is a third of the total, and shuffle."""
    repeated = [*records, *draw.sample(records, len(records) // 8)]
    repeated += [records[0]] * (len(repeated) // 2)
    draw.shuffle(repeated)
    return repeated


def _make_order(draw):
    merchant = draw.choice(_MERCHANTS)
    return {
        "id": draw.choice(
            ["hot", None, "", *(f"o{draw.randrange(n)}" for n in (5, 30, 30, 900))]
        ),
        "state": draw.choice(_STATES),
        "bank_no": draw.choice(_BANKS),
        "agent_id": draw.choice(
            [None, {"m1": "a1", "m2": "a1", "M1": "g1"}.get(merchant)]
        ),
        "merchant_id": merchant,
        "group_id": draw.choice([None, {"m2": "g1", "m3": "g1", "": ""}.get(merchant)]),
        "term_type": draw.choice(["pos", "pos", "网页", 'a"b', "", None]),
    }


def _make_order_events(draw):
    events = []
    for _ in range(1200):
        event_seconds = _random_seconds(draw, days=(0, 1, 2))
        amount = draw.choice(_AMOUNTS)
        delay = draw.choice([0, 0, 0, 30, 60, 90, -60, 4000, 90_000])
        trade_times = [at(event_seconds)] * 30 + [
            None,
            at(event_seconds - 60 * 365 * 86_400),
        ]
        events.append(
            {
                **_make_order(draw),
                "money": amount and Decimal(amount),
                "trade_time": draw.choice(trade_times),
                "arrival_time": at(min(event_seconds + delay, 2.5 * 86_400)),
            }
        )
    events[0].update(id="o1", state="1", merchant_id="m1", trade_time=at(60))
    for event, state, seconds in zip(events[1:], "12222", [-70, -80, -20, 0, 51]):
        event.update(
            id="reset", state=state, trade_time=datetime.fromtimestamp(seconds, UTC)
        )
    return _with_duplicates(draw, events)


def _make_topic_messages(draw, size, make_payload):
    offsets = {0: 0, 1: 2**32 - 40, 2: 16_380}
    messages = []
    for _ in range(size):
        partition = draw.choice([0, 0, 1, 2])
        seconds = _random_seconds(draw)
        offsets[partition] += draw.choice([1] * 20 + [2, 40_000])
        key = draw.choice([b"hot", b"hot", b"web", b"", b"w\xffb", b"w\xfeb", None])
        messages.append(
            message(
                make_payload(draw, seconds), seconds, offsets[partition], key, partition
            )
        )
    return messages


def _make_timestamp_text(draw, moment):
    utc, shifted = (at(moment + shift).replace(tzinfo=None) for shift in (0, -19_800))
    valid_timestamps = [str(utc)] * 8 + [
        f"{utc.isoformat()}Z",
        f"{shifted.isoformat()}-05:30",
    ]
    return draw.choice([*valid_timestamps, draw.choice(_INVALID_TIMESTAMPS)])


def _make_order_payload(draw, moment):
    if draw.random() < 0.08:
        return draw.choice(_MALFORMED_PAYLOADS)
    fields = {
        **_make_order(draw),
        "money": draw.choice([5, 5.0, -1.255, "7.50", "-.5", "1,5", 1e17, True, None]),
        "trade_time": _make_timestamp_text(
            draw, moment - draw.choice([0, 0, 0, 60, 21_600])
        ),
        "extra": draw.choice([{"id": "inner", "state": "2"}, [1.5], "x"]),
    }
    if draw.random() < 0.1:
        fields["state"] = draw.choice([1, 2])
    sampled_fields = draw.sample(list(fields.items()), draw.choice([10, 10, 10, 9]))
    return json.dumps(dict(sampled_fields), ensure_ascii=draw.random() < 0.5)


def _make_log_payload(draw, _):
    if draw.random() < 0.08:
        return draw.choice(_MALFORMED_PAYLOADS)
    if draw.random() < 0.2:
        name = draw.choice(
            ["pay", "", 'say "hi"', 12, False, None, {"b": 1, "a": ["ERROR"]}]
        )
        return json.dumps(
            {"inner": {"name": "no"}, draw.choice(["name", "name", "Name"]): name}
        )
    level = draw.choice(
        [b"ERROR", b"ERROR", b"\xffERRORS", b"error", b"Error", b"ok 12\nERROR"]
    )
    text = draw.choice(
        ["order=hot", "order=- order=o1", "order=o2x", "100% of 3_", "é 42", ""]
    )
    return level + b" " + text.encode() + draw.choice([b"", b"", b"\xe7\x89"])


def _make_listing(draw):
    return draw.choice(["1", "1", "1", "0", "01", None]), draw.choice(_MERCHANTS)


def _make_edit(draw, edit_id):
    operation = draw.choice(["insert", "update", "update", "delete"])
    listing = (None, None) if operation == "delete" else _make_listing(draw)
    return (
        edit_id,
        at(draw.randint(-2, 14) * 1800),
        operation,
        draw.randrange(15),
        *listing,
    )


def _make_offset_commit(draw):
    consumer_group = draw.choice(["test", "test", "Test", "archive"])
    return (
        consumer_group,
        draw.choice([0, 2, 3]),
        draw.randrange(200_000),
        at(draw.randrange(3)),
    )


def _make_rules():
    patterns = [
        "%ERROR%",
        "%ERROR%",
        "ERROR ",
        "%100\\%%",
        "%3\\_",
        "ok 12_ERROR%",
        "%_ 42",
        "",
        None,
    ]
    substrings = ["error", "%", "_", "\ufffd", "", None]
    rules = [("like", text) for text in patterns] + [
        ("contains", text) for text in substrings
    ]
    return [
        (n, *rule) for n, rule in enumerate([*rules, ("regex", ".*"), (None, "ERROR")])
    ]


def _make_person_line(draw):
    name = draw.choice(
        ["bob", "bob", " bob", "Zoë", "", '"Lee, Al"', '"say ""hi"""', "#1"]
    )
    age = draw.choice(
        ["20", "21", "21", '"35"', "-3", "", " 30", "3.0", "x", "2147483648"]
    )
    line = f"{name},{age},{_make_timestamp_text(draw, _random_seconds(draw))}"
    return draw.choice(
        [line] * 12 + [f"{line},more", f"{name},{age}", "name,age,time", "", "  "]
    )


def _make_line(draw):
    return " ".join(
        draw.choices([*_WORDS, f"w{draw.randrange(20)}"], k=draw.randrange(9))
    )


def _make_line_record(draw):
    return (
        1,
        at(draw.randint(-14, 14) * 5 + draw.choice([0, -1e-6, 2])),
        _make_line(draw),
    )


def _make_document(draw):
    return "".join(
        _make_line(draw) + draw.choice(["\n", "\r\n", ""])
        for _ in range(draw.randrange(5))
    )


def _make_poll(draw, poll_id):
    pages = [
        f"<p>{PHRASE}</p>",
        f"<!-- {PHRASE}{PHRASE} -->",
        "特殊<b>工种",
        "abc 5%",
        "",
        None,
    ]
    status = draw.choice([200, 200, 200, 500, None])
    url = f"https://pages.test/{draw.randrange(3)}"
    page_id = draw.choice([1, 1, 2, 3, poll_id])
    return poll_id, page_id, url, at(_random_seconds(draw)), status, draw.choice(pages)
