"""Tests for language identification using Naive Bayes over hashed n-grams."""

import math
from collections import Counter

import pyarrow as pa
import pytest

from reelrank.llm import language_id
from reelrank.llm.language_id import (
    fit_language_model,
    extract_hashed_ngrams,
    identify_languages,
    filter_by_language,
)
from tests.llm.corpus import documents, with_conflicting_columns
from tests.support import assert_rows_equal, collect_sorted

LABELLED_DOCS = [
    (1, "the weather is nice and the house is warm", "en"),
    (2, "this is the thing that they thought", "en"),
    (3, "das wetter ist schön und das haus ist warm", "de"),
    (4, "unlabelled words teach nothing", None),
    (5, "123", "fr"),
    (6, None, "es"),
]


@pytest.fixture(scope="module")
def model(spark):
    return fit_language_model(documents(spark, LABELLED_DOCS))


def char_ngrams(text: str) -> list[str]:
    return [f" {text} "[i : i + n] for n in (1, 2, 3) for i in range(len(text) + 3 - n)]


def test_ngrams_ignore_case_and_punctuation_and_respect_document_boundaries():
    doc_indices, buckets = extract_hashed_ngrams(
        pa.array(["Über, 12 ALLES!", "", "über alles"])
    )
    assert sorted(buckets[doc_indices == 0]) == sorted(buckets[doc_indices == 2])
    assert len(buckets[doc_indices == 2]) == len(char_ngrams("über alles"))


def test_scores_match_naive_bayes_on_unhashed_ngrams(spark, model):
    assert model.languages == ("de", "en")
    ngram_counts = {
        "de": Counter(char_ngrams(LABELLED_DOCS[2][1])),
        "en": Counter(
            char_ngrams(LABELLED_DOCS[0][1]) + char_ngrams(LABELLED_DOCS[1][1])
        ),
    }
    texts = ["warm", "is", "schön ist das", "the dog"]
    expected = []
    for doc_id, text in enumerate(texts):
        scores = {}
        for language, prior in {"de": 1 / 3, "en": 2 / 3}.items():
            total = ngram_counts[language].total() + 0.1 * 2**language_id.BUCKET_BITS
            likelihoods = (
                (ngram_counts[language][ngram] + 0.1) / total
                for ngram in char_ngrams(text)
            )
            scores[language] = prior * math.prod(map(math.cbrt, likelihoods))
        predicted = max(scores, key=scores.get)
        coverage = sum(
            ngram in ngram_counts[predicted] for ngram in char_ngrams(text)
        ) / len(char_ngrams(text))
        expected.append(
            (doc_id, predicted, coverage * scores[predicted] / sum(scores.values()))
        )
    assert_rows_equal(
        collect_sorted(identify_languages(documents(spark, enumerate(texts)), model)),
        expected,
        1e-4,
    )


def test_filter_drops_unknown_scripts_and_texts_without_letters(spark, model):
    rows = [
        (None, "the house"),
        (1, "das haus"),
        (1, "das haus"),
        (2, "совсем другой"),
        (3, "1 + 1"),
        (4, None),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    assert collect_sorted(filter_by_language(docs, model)) == collect_sorted(docs)[:3]
    assert (
        collect_sorted(filter_by_language(docs, model, languages=["en"]))
        == collect_sorted(docs)[:1]
    )
    assert (
        collect_sorted(filter_by_language(docs, fit_language_model(docs)))
        == collect_sorted(docs)[:4]
    )


def test_fit_rejects_too_many_languages(spark, monkeypatch):
    monkeypatch.setattr(language_id, "MAX_LANGUAGES", 1)
    with pytest.raises(ValueError, match="more than 1"):
        fit_language_model(documents(spark, LABELLED_DOCS))
