"""Language identification by multinomial naive Bayes over hashed character n-grams.

Training only aggregates counts, so it uses all labelled documents. The model has a fixed number
of buckets per language, which bounds the data collected and broadcast regardless of corpus size.
"""

from collections import defaultdict
from collections.abc import Collection, Iterator
from dataclasses import dataclass
from itertools import starmap

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, collect_list, struct

from reelrank.llm.arrays import (
    to_struct_array,
    get_code_points,
    offsets_to_segment_ids,
    iter_text_slices,
)
from reelrank.llm.frames import (
    broadcast_object,
    document_id,
    make_text_udf,
    row_struct,
    normalised_text,
)

UNDETERMINED = "und"
MAX_GRAM = 3
BUCKET_BITS = 17
# With this many languages the model takes 128 MiB.
MAX_LANGUAGES = 256

_BUCKETS = 1 << BUCKET_BITS
_SLICE_BYTES, _LANGUAGES_IN_MEMORY = 1 << 18, 64
# An odd multiplier for multiplicative hashing: 2^32 divided by the golden ratio.
_MULTIPLIER = 0x9E3779B1


@dataclass(frozen=True)
class LanguageModel:
    """Log priors by language, and log probabilities by language and bucket.

    ``log_unseen`` is each language's smoothed log probability for a bucket not seen in its training data.
    """

    languages: tuple[str, ...]
    log_priors: np.ndarray
    log_probabilities: np.ndarray
    log_unseen: np.ndarray


def fit_language_model(
    labelled_docs: DataFrame, smoothing: float = 0.1
) -> LanguageModel:
    """Fit a model on the full ``text`` and ``lang`` label of each row. Rows with no label or no letters are skipped.

    Rows are not deduplicated. If no rows are usable, the model has no languages. Raises
    ``ValueError`` if there are more than :data:`MAX_LANGUAGES` distinct labels.
    """
    train_df = labelled_docs.select(
        col("lang").cast("string"), normalised_text().alias("text")
    ).dropna()
    train_df = train_df.filter(has_letter(col("text")))
    counts_df = (
        train_df.mapInArrow(_count_ngrams, "lang string, bucket int, n bigint")
        .groupBy("lang", "bucket")
        .sum("n")
    )
    language_counts_df = counts_df.groupBy("lang").agg(
        collect_list(struct("bucket", col("sum(n)").alias("n"))).alias("n")
    )
    table = language_counts_df.limit(MAX_LANGUAGES + 1).toArrow().sort_by("lang")
    if len(table) > MAX_LANGUAGES:
        raise ValueError(f"The labels name more than {MAX_LANGUAGES} languages.")
    n_docs = np.zeros(len(table))
    totals = np.zeros(len(table))
    log_probabilities = np.empty((len(table), _BUCKETS), np.float32)
    for lang_idx, entries in enumerate(table["n"]):
        bucket_counts = np.bincount(
            entries.values.field("bucket"), entries.values.field("n"), _BUCKETS + 1
        )
        n_docs[lang_idx], totals[lang_idx] = (
            bucket_counts[_BUCKETS],
            bucket_counts[:_BUCKETS].sum() + smoothing * _BUCKETS,
        )
        log_probabilities[lang_idx] = np.log(
            (bucket_counts[:_BUCKETS] + smoothing) / totals[lang_idx]
        )
    log_unseen = np.log(smoothing / totals).astype(np.float32)
    return LanguageModel(
        tuple(table["lang"].to_pylist()),
        np.log(n_docs / n_docs.sum()),
        log_probabilities,
        log_unseen,
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return each document's ``doc_id``, most likely language ``lang_pred`` and a ``score`` from 0 to 1.

    The score is that language's posterior times the fraction of the text's n-grams seen in its
    training data, so an unknown script scores low. Ties are broken by language name, ascending.
    Null texts and texts without letters get ``und`` with score 0, as do all texts if the model
    has no languages. Predictions depend only on the text; ids may be null or duplicated.
    """
    return docs.select(
        document_id(), _predict_language(docs.sparkSession, model).alias("guess")
    ).select("doc_id", "guess.*")


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.65,
    languages: Collection[str] | None = None,
) -> DataFrame:
    """Keep the rows, unchanged, whose predicted language scores at least ``min_score`` and is in ``languages`` if given.

    Rows without letters are always dropped. If the model has no languages, all other rows are kept.
    """
    if not model.languages:
        return docs.filter(has_letter(normalised_text()))
    predictions_df = docs.select(
        row_struct(), _predict_language(docs.sparkSession, model).alias("guess")
    )
    is_allowed = col("guess.lang_pred").isin(
        list(model.languages if languages is None else languages)
    )
    return predictions_df.filter(
        is_allowed & (col("guess.score") > 0) & (col("guess.score") >= min_score)
    ).select("row.*")


def has_letter(text: Column) -> Column:
    """Return whether a text contains a Unicode letter."""
    return text.rlike(r"\p{L}")


def _predict_language(spark: SparkSession, model: LanguageModel) -> Column:
    broadcast_model = broadcast_object(spark, model)
    return_type = "struct<lang_pred: string, score: double>"
    return make_text_udf(
        lambda texts: _score_texts(texts, broadcast_model.value),
        return_type,
        _SLICE_BYTES,
    )(normalised_text())


def _score_texts(texts: pa.Array, model: LanguageModel) -> pa.StructArray:
    predictions = np.full(len(texts), len(model.languages))
    scores = np.zeros(len(texts))
    contains_letter = pc.match_substring_regex(texts, r"\p{L}").to_numpy(
        zero_copy_only=False
    )
    if model.languages and contains_letter.any():
        predictions[contains_letter], scores[contains_letter] = (
            _find_most_likely_languages(texts.filter(contains_letter), model)
        )
    return to_struct_array(
        lang_pred=pa.array([*model.languages, UNDETERMINED]).take(predictions),
        score=scores,
    )


def _find_most_likely_languages(
    texts: pa.Array, model: LanguageModel
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's language index and score, from its sparse bucket counts times the model's log probabilities."""
    text_ids, buckets = extract_hashed_ngrams(texts)
    flat_idx = (text_ids << BUCKET_BITS | buckets).astype(
        np.min_scalar_type(len(texts) << BUCKET_BITS)
    )
    flat_idx, counts = np.unique(flat_idx, return_counts=True)
    rows = (flat_idx >> BUCKET_BITS).astype(np.intp)
    columns = (flat_idx % _BUCKETS).astype(np.intp)
    row_starts = np.searchsorted(rows, np.arange(len(texts)))
    log_likelihoods = np.array(
        [
            np.add.reduceat(log_probs[columns] * counts, row_starts)
            for log_probs in model.log_probabilities
        ]
    )
    # Every character is counted once per n-gram length, so rescale to avoid overconfident posteriors.
    log_posteriors = log_likelihoods / MAX_GRAM + model.log_priors[:, None]
    predictions = log_posteriors.argmax(axis=0)
    posterior = 1 / np.exp(log_posteriors - log_posteriors.max(axis=0)).sum(axis=0)
    is_seen = (
        model.log_probabilities[predictions[rows], columns]
        > model.log_unseen[predictions[rows]]
    )
    return predictions, posterior * (
        np.add.reduceat(counts * is_seen, row_starts)
        / np.add.reduceat(counts, row_starts)
    )


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count a partition's n-grams by language and bucket. An extra bucket holds the document count."""
    counts = defaultdict(lambda: np.zeros(_BUCKETS + 1, np.int64))
    for batch in batches:
        for language in batch["lang"].unique().to_pylist():
            texts = batch["text"].filter(pc.equal(batch["lang"], language))
            counts[language][_BUCKETS] += len(texts)
            for row_slice in iter_text_slices(texts, _SLICE_BYTES):
                counts[language] += np.bincount(
                    extract_hashed_ngrams(texts[row_slice])[1], minlength=_BUCKETS + 1
                )
            if len(counts) > _LANGUAGES_IN_MEMORY:
                yield _to_sparse_batch(language, counts.pop(language))
    yield from starmap(_to_sparse_batch, counts.items())


def _to_sparse_batch(language: str, counts: np.ndarray) -> pa.RecordBatch:
    buckets = np.flatnonzero(counts).astype(np.int32)
    return pa.record_batch(
        {
            "lang": pa.repeat(language, len(buckets)),
            "bucket": buckets,
            "n": counts[buckets],
        }
    )


def extract_hashed_ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and hash bucket of every n-gram in the lower-cased texts.

    Each text is padded with spaces, and runs of non-letter ASCII characters collapse to a single space.
    """
    chars, offsets = get_code_points(
        pc.binary_join_element_wise("", pc.utf8_lower(texts).cast(pa.string()), "", " ")
    )
    is_separator = (chars < 0x80) & ((chars < ord("a")) | (chars > ord("z")))
    keep_mask = ~(is_separator & np.roll(is_separator, 1))
    keep_mask[offsets[:-1]] = True
    chars = np.where(is_separator, np.uint32(ord(" ")), chars)[keep_mask]
    char_text_ids = offsets_to_segment_ids(offsets)[keep_mask]
    text_ids = []
    buckets = []
    hashes = np.ones(len(chars) + 1, np.uint32)
    for shift in range(MAX_GRAM):
        hashes = ((hashes[:-1] ^ (hashes[:-1] >> 15)) + chars[shift:]) * np.uint32(
            _MULTIPLIER
        )
        within_text = char_text_ids[shift:] == char_text_ids[: len(hashes)]
        text_ids.append(char_text_ids[shift:][within_text])
        buckets.append(hashes[within_text] >> (32 - BUCKET_BITS))
    return np.concatenate(text_ids), np.concatenate(buckets)
