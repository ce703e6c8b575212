"""Tests for text span replacement."""

import random
import re

from pyspark.sql.functions import concat_ws, when

from reelrank.llm.frames import checkpoint_table
from reelrank.llm.spans import (
    Pattern,
    explode_matches,
    replace_spans,
    scan,
    collect_spans_by_document,
)
from tests.llm.corpus import documents
from tests.support import collect_sorted

PATTERNS = (Pattern("left", "[ab]{2,}"), Pattern("right", "[bc]{2,}"))


def replace_with_spark(spark, texts: list[str], replacement) -> list[str]:
    docs = documents(spark, enumerate(texts))
    scanned_df = checkpoint_table(scan(docs, PATTERNS))
    spans_df = collect_spans_by_document(
        scanned_df, explode_matches(scanned_df), [pattern.kind for pattern in PATTERNS]
    )
    return [
        text
        for _, text in collect_sorted(
            replace_spans(docs, spans_df, replacement), "doc_id", "text"
        )
    ]


def replace_sequentially(text: str) -> str:
    matches = (
        (match, pattern.kind)
        for pattern in PATTERNS
        for match in re.finditer(pattern.regex, text)
    )
    parts, last_end = [], 0
    for start, kind, end in sorted(
        (match.start(), kind, match.end()) for match, kind in matches
    ):
        if end > last_end:
            parts.append(f"{text[last_end:start]}{kind}={text[start:end]}")
            last_end = end
    return "".join(parts) + text[last_end:]


def test_matches_sequential_replacement_for_adjacent_nested_and_many_spans(spark):
    texts = [
        "".join(random.Random(seed).choices("aabbcc 😀\n", k=seed % 40))
        for seed in range(300)
    ]
    texts.append("😀 abbc then some more words " * 40_000)
    actual = replace_with_spark(
        spark, texts, lambda kind, text: concat_ws("=", kind, text)
    )
    assert actual == [replace_sequentially(text) for text in texts]


def test_null_replacement_removes_span_without_skipping_others(spark):
    assert replace_with_spark(
        spark, ["1 aa 2 cc 3"], lambda kind, text: when(kind == "left", "#")
    ) == ["1 # 2  3"]
