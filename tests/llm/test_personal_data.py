"""Tests for PII detection and the redaction of correlated words. All names, addresses and numbers are synthetic."""

import random

from reelrank.llm.personal_data import find_personal_data, sanitise
from tests.llm.brute_force import PERSONAL_PATTERNS, pattern_spans
from tests.llm.corpus import documents, random_text, with_conflicting_columns
from tests.support import collect_sorted


def test_entities_match_reference_patterns_on_random_texts(spark):
    fragments = [
        "a",
        "_",
        "@",
        "b.c",
        ".",
        ".",
        "-",
        " ",
        "+",
        "(",
        ")",
        "😀",
        "\n",
        "1",
        "25",
        "256",
        "000000000000255",
    ]
    fragments += [
        "4111 1111 1111 1111",
        "+1 555 010 0000",
        "1.2.",
        "x@y.z",
        "00000000000000",
    ]
    texts = [
        "".join(random.Random(seed).choices(fragments, k=50)) for seed in range(600)
    ] + ["a@b.c_d@e.f"]
    expected = [pattern_spans(text, PERSONAL_PATTERNS) for text in texts]
    assert {span[0] for spans in expected for span in spans} == set(PERSONAL_PATTERNS)
    actual = collect_sorted(
        find_personal_data(documents(spark, enumerate(texts))), "doc_id", "spans"
    )
    assert [
        [span for span in spans if span[0] in PERSONAL_PATTERNS] for _, spans in actual
    ] == expected


def test_redacts_words_by_information_disclosed(spark):
    # The email is in 4 of 128 rows, so it carries 5 bits. The surname is in no other row and discloses all 5.
    # The village is in 8 rows and discloses 4 bits. "The" is in over 100 rows and discloses almost none.
    # A word unique to one of the email's rows also discloses all 5, as do words unique to the duplicate rows.
    filler = random_text(0, 30)
    pii_rows = [
        (
            n,
            f"{filler} the Quillfeather é q@example.org of{n} Mudwick{', ' * 50}Mudwick",
        )
        for n in range(4)
    ]
    village_rows = [(10 + n, f"the Mudwick {random_text(10 + n, 5)}") for n in range(4)]
    duplicate_rows = [(20, "rarely 192.0.2.7 seen")] * 4
    clean_rows = [
        (100 + n, f"the {filler} {random_text(100 + n, 5)}") for n in range(114)
    ] + [(None, None), (30, "")]
    expected = [
        (n, f"{filler} the   [EMAIL]  [NAME]{', ' * 50}[NAME]") for n in range(4)
    ]
    expected += village_rows + [(20, " [IP] ")] * 4 + clean_rows
    sanitised_df = sanitise(
        with_conflicting_columns(
            documents(spark, pii_rows + village_rows + duplicate_rows + clean_rows)
        )
    )
    assert collect_sorted(sanitised_df) == collect_sorted(
        with_conflicting_columns(documents(spark, expected))
    )


def test_redacts_entities_seen_once_or_only_in_duplicates(spark):
    pii_rows = [(1, "write to Quillfeather at q@example.org")] + [
        (2, "write to Mudwick at m@example.org")
    ] * 5
    clean_rows = [(100 + n, f"write to us at {random_text(n, 3)}") for n in range(60)]
    expected = [(doc_id, "write to  at [EMAIL]") for doc_id, _ in pii_rows] + clean_rows
    assert (
        collect_sorted(
            sanitise(documents(spark, pii_rows + clean_rows)), "doc_id", "text"
        )
        == expected
    )


def test_redacts_correlated_words_at_any_distance_from_entity(spark):
    filler = f"😀 {random_text(0, 200)}"
    pii_rows = [
        (n, f"Quillfeather {filler} q@example.org {filler} QUILLFEATHER.")
        for n in range(4)
    ]
    clean_rows = [(100 + n, filler) for n in range(60)]
    expected = [(n, f" {filler} [EMAIL] {filler} .") for n in range(4)] + clean_rows
    assert (
        collect_sorted(
            sanitise(documents(spark, pii_rows + clean_rows)), "doc_id", "text"
        )
        == expected
    )
