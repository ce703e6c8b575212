"""Find personal data, and the words that would give it away once it is masked. Built-in functions only.

Patterns find the protected entities: e-mail addresses, IP addresses, card and phone numbers.
Following Sánchez and Batet (2016), the corpus then tells how much each word of a document reveals
of an entity in it. Naming an entity takes ``-log p(entity)`` bits, and a word supplies their
pointwise mutual information. The ratio is the word's *disclosure*: 1 if the word occurs only with
that entity, 0 if it says nothing about it.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    bit_xor,
    bool_or,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    forall,
    inline,
    isnotnull,
    least,
    length,
    lit,
    log,
    lower,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    split,
    struct,
    transform,
    try_divide,
    upper,
    when,
    xxhash64,
    zeroifnull,
)

from reelrank.llm.frames import Stage, temporary_tables, normalised_text
from reelrank.llm.spans import (
    Pattern,
    explode_matches,
    replace_spans,
    scan,
    collect_spans_by_document,
)
from reelrank.operators.joins import lookup_join

_LETTER = r"[\p{L}\p{M}\p{N}]"
_NO_LETTER = r"[^\p{L}\p{M}\p{N}]"


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _is_ip_address(value: Column) -> Column:
    return forall(
        split(value, r"\."),
        lambda part: coalesce(part.try_cast("int") <= 255, lit(False)),
    )


def _is_card_number(value: Column) -> Column:
    return length(_extract_digits(value)).between(14, 19) & call_function(
        "luhn_check", _extract_digits(value)
    )


# Look-behinds and possessive repeats change no match. They keep time linear and the stack flat on very long runs.
PII_PATTERNS = (
    Pattern(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    ),
    Pattern(
        "ip", r"[0-9](?<![0-9]{2})[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++", _is_ip_address
    ),
    Pattern("card", r"[0-9](?:[\x20-]?[0-9]){13,}+", _is_card_number),
    Pattern(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: length(_extract_digits(value)).between(10, 15),
    ),
)
GENERALISED, REMOVED = "generalised", "removed"


@dataclass(frozen=True)
class DisclosurePolicy:
    """When a word that shares a document with an entity is generalised or removed.

    Every pair is scored, however rare. One document cannot tell a surname from any other word that
    occurs nowhere else, and either singles the entity out, so both go.
    """

    generalise_from: float = 0.7
    remove_from: float = 0.9


def find_personal_data(
    docs: DataFrame, policy: DisclosurePolicy = DisclosurePolicy()
) -> DataFrame:
    """Report each document's ``doc_id``, ``row_key`` and ``spans``, each a ``kind``, ``start`` and ``end``.

    The spans are the :data:`ENTITIES`, and every occurrence in their documents of a word that is
    to be ``generalised`` or ``removed``. Probabilities are shares of all rows, repeated ones
    included. A document without an entity has no spans, nor has a null or empty one. Ids play no
    part, and other columns are ignored.
    """
    with temporary_tables(docs.sparkSession) as stage:
        scanned = stage(scan(docs, PII_PATTERNS, keep_text=True))
        mentions = stage(explode_matches(scanned).withColumn("entity", _entity_key()))
        words = stage(_get_word_positions(scanned))
        revealing = _find_disclosive_words(
            words,
            mentions,
            _compute_document_frequencies(docs),
            scanned.count(),
            policy,
            stage,
        )
        added = lookup_join(words, revealing, ["row", "word"]).select(
            "row", "kind", inline("places")
        )
        spans = _merge_entity_and_word_spans(
            *(rows.select("row", "kind", "start", "end") for rows in (mentions, added))
        )
        return collect_spans_by_document(
            scanned,
            spans,
            [*(pattern.kind for pattern in PII_PATTERNS), REMOVED, GENERALISED],
        )


def sanitise(
    docs: DataFrame, policy: DisclosurePolicy = DisclosurePolicy()
) -> DataFrame:
    """The documents with entities masked by their kind, like ``[EMAIL]``, and all other columns unchanged.

    A generalised word becomes its class, ``[NUMBER]``, ``[NAME]`` or ``[WORD]``. A removed one leaves no trace.
    """

    def replacement(kind: Column, text: Column) -> Column:
        word_class = (
            when(text.rlike(r"^\p{N}"), "number")
            .when(text.rlike(r"^\p{Lu}"), "name")
            .otherwise("word")
        )
        label = upper(when(kind == GENERALISED, word_class).otherwise(kind))
        return when(kind == REMOVED, "").otherwise(concat(lit("["), label, lit("]")))

    return replace_spans(docs, find_personal_data(docs, policy), replacement)


def _entity_key() -> Column:
    """Stands for an entity however it is spelt."""
    value = col("value")
    return xxhash64(
        "kind",
        when(col("kind").isin("card", "phone"), _extract_digits(value)).otherwise(
            lower(value)
        ),
    )


def _get_word_positions(scanned: DataFrame) -> DataFrame:
    """Each distinct ``word`` of every ``row`` that holds an entity, with all its ``places`` there."""
    # Dealing out whole texts spares the running sum and the grouping a shuffle of single words.
    texts = scanned.select("row", "text").dropna().repartition("row")
    pieces = regexp_extract_all("text", lit(rf"\G{_NO_LETTER}*+{_LETTER}++"), 0)
    placed = texts.select("row", posexplode(pieces).alias("place", "piece")).select(
        "row",
        regexp_extract("piece", f"{_LETTER}++", 0).alias("spelling"),
        F.sum(length("piece"))
        .over(Window.partitionBy("row").orderBy("place"))
        .alias("end"),
    )
    place = struct((col("end") - length("spelling")).alias("start"), "end")
    return placed.groupBy("row", lower("spelling").alias("word")).agg(
        collect_list(place).alias("places")
    )


def _compute_document_frequencies(docs: DataFrame) -> DataFrame:
    """In how many rows each word of the corpus occurs."""
    words = transform(
        regexp_extract_all(normalised_text(), lit(f"{_LETTER}++"), 0),
        lambda word: lower(word),
    )
    once_per_row = docs.select(explode(array_distinct(words)).alias("word"))
    return once_per_row.groupBy("word").agg(count("*").alias("n_word"))


def _get_entity_occurrences(mentions: DataFrame) -> DataFrame:
    """Each ``row`` with each ``entity`` in it, and the number ``n_entity`` of rows that hold that entity.

    Entities in the very same rows score alike and count as one, so a list of addresses does not
    pair each of them with each of its words.
    """
    held = mentions.select("entity", "row").distinct()
    entities = held.groupBy("entity").agg(
        count("*").alias("n_entity"), bit_xor(xxhash64("row")).alias("rows")
    )
    return (
        lookup_join(held, entities, ["entity"])
        .select("row", col("rows").alias("entity"), "n_entity")
        .distinct()
    )


def _find_disclosive_words(
    words: DataFrame,
    mentions: DataFrame,
    counts: DataFrame,
    n_rows: int,
    policy: DisclosurePolicy,
    stage: Stage,
) -> DataFrame:
    """Each ``row`` and ``word`` that passes a threshold for an entity of that row, with the ``kind`` of treatment."""

    def treatment(n_both: Column) -> Column:
        rarity = lit(float(n_rows)) / col("n_entity")
        disclosure = try_divide(log(n_both / col("n_word") * rarity), log(rarity))
        return when(disclosure >= policy.remove_from, REMOVED).when(
            disclosure >= policy.generalise_from, GENERALISED
        )

    pairs = lookup_join(
        lookup_join(words.select("row", "word"), counts, ["word"]),
        _get_entity_occurrences(mentions),
        ["row"],
    )
    # A pair that would fail even if the rarer of the two never occurred without the other need not be counted.
    possible = stage(pairs.filter(isnotnull(treatment(least("n_entity", "n_word")))))
    counted = possible.groupBy("entity", "word", "n_entity", "n_word").agg(
        count("*").alias("n_both")
    )
    judged = counted.select(
        "entity", "word", treatment(col("n_both")).alias("kind")
    ).dropna()
    return (
        lookup_join(possible, judged, ["entity", "word"])
        .select("row", "word", "kind")
        .distinct()
    )


def _merge_entity_and_word_spans(mentions: DataFrame, words: DataFrame) -> DataFrame:
    """The mentions, and the words that do not lie wholly inside one. A word with two treatments is removed."""
    is_mention = ~col("kind").isin(GENERALISED, REMOVED)
    strictest = when(bool_or(col("kind") == REMOVED), REMOVED).otherwise(GENERALISED)
    spans = mentions.unionByName(
        words.groupBy("row", "start", "end").agg(strictest.alias("kind"))
    )
    masked_until = F.max(when(is_mention, col("end"))).over(
        Window.partitionBy("row").orderBy("start")
    )
    return spans.withColumn("until", zeroifnull(masked_until)).filter(
        is_mention | (col("end") > col("until"))
    )
