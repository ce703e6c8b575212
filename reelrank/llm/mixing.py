"""Mix sources to target weights by repeating and sampling their documents. Built-in functions only."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    explode,
    floor,
    least,
    lit,
    regexp_count,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from reelrank.llm.frames import (
    document_id,
    join_by_size,
    row_key,
    checkpoint_table,
    with_prefix_sums,
    row_struct,
    normalised_text,
)


@dataclass(frozen=True)
class MixConfig:
    """How many words to take from each source.

    The mix has ``volume`` times the words of the corpus, shared by weight. No source gives more
    than ``max_repeats`` times its own words; what it cannot give is shared among the others by
    weight. ``weights`` names sources, and those it leaves out give nothing. Or it is a sequence
    that is dealt again and again to the sources in code point order, the null source last.
    """

    weights: Mapping[str | None, float] | Sequence[float] = (1,)
    volume: float = 1.0
    max_repeats: float = 4.0
    seed: int = 0

    def __post_init__(self):
        weights = list(
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not any(weights) or not all(
            0 <= number < math.inf
            for number in (*weights, self.volume, self.max_repeats)
        ):
            raise ValueError(
                f"A recipe needs a positive weight, and no negative or infinite number: {self}."
            )


def build_mix_report(docs: DataFrame, recipe: MixConfig) -> DataFrame:
    """Report each document's ``doc_id``, ``size`` in words, its ``source_size`` and ``target``, and its ``copies``.

    A source's rate is its target over its size. Each of its documents gets the whole part of the
    rate, and one more copy with the fraction as its chance. The draw is a hash of seed, id and
    text, so reruns and repeated rows agree.

    Words are split at ASCII white space; a null text has none. A null source is a source of its
    own. A source without words has target 0 and gives no copies. Other columns are ignored.
    """
    sized = checkpoint_table(
        docs.select(
            document_id(), _source_key(), _word_count(), _seeded_uniform(recipe)
        )
    )
    rows = join_by_size(sized, compute_source_targets(sized, recipe), "origin")
    return rows.select(
        "doc_id", "size", "source_size", "target", _copy_count().alias("copies")
    )


def mix_sources(docs: DataFrame, recipe: MixConfig) -> DataFrame:
    """Each row, unchanged, as many times as :func:`mix_report` gives it copies."""
    targets = compute_source_targets(docs.select(_source_key(), _word_count()), recipe)
    rows = join_by_size(
        docs.select(row_struct(), _source_key(), _seeded_uniform(recipe)),
        targets,
        "origin",
    )
    return rows.select(
        "row", explode(array_repeat(lit(True), _copy_count().cast("int")))
    ).select("row.*")


def compute_source_targets(sized: DataFrame, recipe: MixConfig) -> DataFrame:
    """Store each ``origin`` with its ``source_size`` and ``target``.

    Sharing out the excess again and again ends at one level of words per unit of weight. Taking
    the sources in the order in which they fill up, it is the highest level reached when all the
    earlier ones are full and the rest share what is left.
    """
    sources = _with_weights(
        sized.groupBy("origin").agg(F.sum("size").alias("source_size")), recipe.weights
    )
    weight = col("weight")
    limit = col("source_size") * float(recipe.max_repeats)
    order = [try_divide(limit, weight).asc_nulls_last(), col("origin")]
    sources = checkpoint_table(
        with_prefix_sums(
            sources, order, {"words_before": limit, "weight_before": weight}
        )
    )
    words, weights = sources.agg(
        zeroifnull(F.sum("source_size")), zeroifnull(F.sum(weight))
    ).first()
    levels = try_divide(
        recipe.volume * words - col("words_before"), weights - col("weight_before")
    )
    (level,) = sources.filter(weight > 0).agg(zeroifnull(F.max(levels))).first()
    return sources.select(
        "origin", "source_size", least(weight * level, limit).alias("target")
    )


def _with_weights(
    sources: DataFrame, weights: Mapping[str | None, float] | Sequence[float]
) -> DataFrame:
    name = col("origin.source")
    if isinstance(weights, Mapping):
        named = (
            when(name.eqNullSafe(source), float(weight))
            for source, weight in weights.items()
        )
        return sources.withColumn("weight", coalesce(*named, lit(0.0)))
    numbered = with_prefix_sums(sources, [name.asc_nulls_last()], {"place": lit(1)})
    turn = (col("place") % len(weights)).cast("int")
    return numbered.withColumn(
        "weight", lit([float(weight) for weight in weights])[turn]
    ).drop("place")


def _source_key() -> Column:
    """The source in a struct, so that joins match null with null."""
    return struct(col("source").cast("string").alias("source")).alias("origin")


def _word_count() -> Column:
    return (
        regexp_count(normalised_text(), lit(r"[^\x20\x09-\x0D]+"))
        .cast("bigint")
        .alias("size")
    )


def _seeded_uniform(recipe: MixConfig) -> Column:
    """A number from 0 up to 1 that depends only on the seed and the document."""
    return (
        shiftrightunsigned(xxhash64(lit(recipe.seed), row_key()), 11) / 2.0**53
    ).alias("draw")


def _copy_count() -> Column:
    rate = zeroifnull(try_divide("target", "source_size"))
    return floor(rate) + (col("draw") < rate - floor(rate)).cast("bigint")
