"""Tests for strong and weak secret patterns and redaction. All credentials and addresses are synthetic."""

import random

from reelrank.llm.secret_scan import find_secrets, redact_secrets
from tests.llm.brute_force import SECRET_PATTERNS, pattern_spans
from tests.llm.corpus import documents, with_conflicting_columns
from tests.support import collect_sorted

ACCESS = "AKIA" + "MADEUP00" * 2
KEY = "MadeUp0+" * 5


def test_strong_spans_match_reference_patterns_on_random_texts(spark):
    fragments = [
        "token",
        "PassWord",
        "api_key",
        "apikey",
        "ſecret",
        ":",
        "=",
        " ",
        "'",
        '"',
        "\n",
        "😀",
        "abc",
        "AKIA",
    ]
    fragments += ["0123456789ab", "ABCDEFGH", "token: ", "secret="]
    texts = [
        "".join(random.Random(seed).choices(fragments, k=60)) for seed in range(400)
    ]
    for doc_id, spans in collect_sorted(
        find_secrets(documents(spark, enumerate(texts))), "doc_id", "spans"
    ):
        assert [span for span in spans if span[0] in SECRET_PATTERNS] == pattern_spans(
            texts[doc_id], SECRET_PATTERNS
        )


def test_weak_matches_require_nearby_complementary_match(spark):
    cases = {
        f"a checksum {KEY}": [],
        f"{ACCESS} and {KEY}": [("access", ACCESS), ("key", KEY)],
        f"{ACCESS}{' ' * 200}{KEY}": [("access", ACCESS), ("key", KEY)],
        f"{ACCESS}{' ' * 201}{KEY}": [("access", ACCESS)],
        f"{ACCESS}\n \n{KEY}": [("access", ACCESS)],
        "user=ann\n[other]\npwd=abc": [],
        "😀 user=ann\npwd=abc": [("account", "user=ann"), ("passcode", "pwd=abc")],
        "user=ann at https://example.org": [],
        "ann@example.org pin: 1234 192.0.2.1:22": [
            ("account", "ann@example.org"),
            ("passcode", "pin: 1234"),
            ("endpoint", "192.0.2.1:22"),
        ],
        f"pin=1234 {KEY}": [],
        f"see https://example.org/{KEY}": [],
        "db://example.org password=abcdef": [
            ("endpoint", "db://example.org"),
            ("assign", "password=abcdef"),
        ],
    }
    texts = list(cases)
    actual = collect_sorted(
        find_secrets(documents(spark, enumerate(texts))), "doc_id", "spans"
    )
    assert {
        texts[n]: [(kind, texts[n][start:end]) for kind, start, end in spans]
        for n, spans in actual
    } == cases


def test_redacts_overlapping_spans_and_preserves_other_data(spark, either_join):
    secret_text = f"😀 token={'ab' * 12}, then {ACCESS}."
    rows = [
        (1, secret_text),
        (1, secret_text),
        (1, "clean"),
        (None, ACCESS),
        (2, None),
        (3, ""),
    ]
    redacted_text = "😀 [REDACTED], then [REDACTED]."
    expected = [
        (1, redacted_text),
        (1, redacted_text),
        (1, "clean"),
        (None, "[REDACTED]"),
        (2, None),
        (3, ""),
    ]
    redacted_df = redact_secrets(with_conflicting_columns(documents(spark, rows)))
    assert collect_sorted(redacted_df) == collect_sorted(
        with_conflicting_columns(documents(spark, expected))
    )
