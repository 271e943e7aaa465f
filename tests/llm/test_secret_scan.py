"""Test guess costs against exhaustive segmentation, and the secret scan against plain regexes.

All credentials in this module are fake.
"""

import hashlib
import random
import re
from functools import cache

import pytest

from streamwatch.llm.guess_cost import (
    SEGMENT_BITS,
    GuessCostEstimator,
    brute_force_bits,
    date_bits,
    keyboard_walk_bits,
)
from streamwatch.llm.queries import secret_findings
from streamwatch.llm.secret_scan import find_secrets, redact_secrets, scan
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    read_records,
)

GUESSER = GuessCostEstimator()


@cache
def cheapest_of_all_segmentations(value):
    def segment_bits(text):
        repeat_costs = [
            cheapest_of_all_segmentations(text[:size])
            + GUESSER.repeat_bits(text[:size], len(text) // size)
            - GUESSER.cheapest(text[:size])[0]
            for size in range(1, len(text))
            if text[:size] * (len(text) // size) == text
        ]
        return min(
            GUESSER.word_bits(text),
            date_bits(text),
            keyboard_walk_bits(text),
            brute_force_bits(text),
            *repeat_costs,
        )

    total_costs = (
        cheapest_of_all_segmentations(value[:split])
        + SEGMENT_BITS
        + segment_bits(value[split:])
        for split in range(len(value))
    )
    return min(total_costs, default=0.0)


def find_fixed_pattern_spans(text):
    assignment_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)"""
    rules = [("assign", assignment_pattern, 2, 8), ("access", "AKIA[A-Z0-9]+", 0, 16)]
    rules.append(("hex", "[0-9a-f]+", 0, 32))
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in rules
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def test_guess_cost_is_minimum_over_all_segmentations():
    rng = random.Random(0)
    fragments = "pass Dragon t0ken qwe asdf 1987 03-11-21 aa x! 7 é F".split()
    for _ in range(300):
        value = "".join(rng.choices(fragments, k=rng.randint(0, 5)))
        bits, segments = GUESSER.cheapest(value)
        assert bits == pytest.approx(cheapest_of_all_segmentations(value)), value
        assert (
            "".join(value[segment.start : segment.end] for segment in segments) == value
        )


@pytest.mark.parametrize(
    ("value", "kinds"),
    [
        ("P@ssw0rd", ["word"]),
        ("nogard", ["word"]),
        ("qwertyuiop", ["walk"]),
        ("x7" * 500, ["repeat"]),
        ("monkey24.12.1999zxcvbnm", ["word", "date", "walk"]),
        ("sunshineK8#vR2", ["word", "brute"]),
    ],
)
def test_recognizes_each_segment_kind(value, kinds):
    assert [segment.kind for segment in GUESSER.cheapest(value)[1]] == kinds


def test_oversized_value_is_reported_in_full_as_unguessable():
    (finding,) = scan("a" * 5_000_000, GUESSER)
    assert finding[:5] == ("hex", 0, 5_000_000, 0, 512.0)


def test_detects_hard_to_guess_credentials_and_ignores_placeholders(spark):
    secret_by_text = {
        "db_pwd = 'vR8#kq!2Lz@9'": "vR8#kq!2Lz@9",
        "The password is Zk3$w9Qp!x.": "Zk3$w9Qp!x",
        "postgres://app:h7Gq2xLp9Zr@db/main": "h7Gq2xLp9Zr",
        "Authorization: Bearer eyJh9bGc.x8Kq2Lm": "eyJh9bGc.x8Kq2Lm",
        "😀 Kennwort: gT5§nq8Wz": "gT5§nq8Wz",
    }
    benign_texts = [
        "pwd = changeme",
        "pwd: your_password",
        "pwd=qwerty123",
        "pwd = ${DATABASE_PASSWORD}",
        "pwd = os.environ['X9_KQ']",
        "the password is incorrect",
        "pwd: xxxxxxxxxxxxxxxxxxxxxxxx",
    ]
    texts = [*secret_by_text, *benign_texts]
    for doc_id, row in collect_by_id(
        find_secrets(make_documents_df(spark, texts))
    ).items():
        text = texts[doc_id]
        findings = [
            (secret.kind, text[secret.value_start : secret.end])
            for secret in row.secrets
        ]
        assert findings == (
            [("guess", secret_by_text[text])] if text in secret_by_text else []
        ), text


def test_fixed_pattern_findings_match_reference_regexes(spark):
    rng = random.Random(1)
    fragments = [
        "ToKen",
        "api_key",
        "ſecret",
        "toKen",
        "=",
        " : ",
        '"',
        "AKIA",
        "Q7" * 6,
        "😀",
    ]
    fragments += ["0123456789abcdef", "password=", "short", "\n", "password"]
    texts = EDGE_CASE_TEXTS + [
        "".join(rng.choices(fragments, k=25)) for _ in range(600)
    ]
    for doc_id, row in collect_by_id(
        find_secrets(make_documents_df(spark, texts))
    ).items():
        assert [
            secret[:3] for secret in row.secrets if secret.kind != "guess"
        ] == find_fixed_pattern_spans(texts[doc_id])


def test_stored_documents_have_expected_counts_and_checksums(spark, stored_dir):
    results = collect_by_id(secret_findings(spark, stored_dir))
    for document in read_records(stored_dir):
        row, spans = results[document["doc_id"]], find_fixed_pattern_spans(
            document["text"]
        )
        serialized_spans = [":".join(map(str, span)) for span in spans]
        kinds = [span[0] for span in spans]
        assert row[1:4] == tuple(map(kinds.count, ("assign", "access", "hex")))
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert set(serialized_spans) <= set(row.spans.split(","))
    assert any(row.n_assign for row in results.values())


def test_redaction_masks_values_and_leaves_no_detectable_secrets(spark):
    docs_df = make_documents_df(
        spark, [f'é token = "{"0f" * 20}" and AKIA{"Q7" * 8}.', "plain", None]
    )
    redacted_df = redact_secrets(docs_df)
    assert redacted_df.columns == docs_df.columns
    assert [row.text for row in redacted_df.orderBy("doc_id").collect()] == [
        'é token = "[REDACTED]" and [REDACTED].',
        "plain",
        None,
    ]
    assert find_secrets(redacted_df).filter("size(secrets) > 0").isEmpty()
