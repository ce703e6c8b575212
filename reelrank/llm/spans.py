"""Locate and replace regex matches in text. Uses only built-in Spark functions.

Spark's regex extraction returns the matches but not their offsets. Splitting the text on the same
pattern gives the gaps between matches, and a running sum of gap and match lengths gives the offsets.
Offsets are zero-based character positions, with the end exclusive.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_join,
    array_position,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    element_at,
    inline,
    isnotnull,
    left,
    length,
    lit,
    monotonically_increasing_id,
    posexplode,
    regexp_extract_all,
    right,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zeroifnull,
)

from reelrank.llm.frames import (
    join_by_size,
    row_key,
    checkpoint_table,
    row_struct,
    normalised_text,
)

SPANS_SCHEMA = "array<struct<kind: string, start: bigint, end: bigint>>"


@dataclass(frozen=True)
class Pattern:
    """A Java ``regex`` matched leftmost-first without overlaps. A match that fails ``accept`` is dropped, not retried.

    If ``beside`` lists kinds of earlier patterns, this pattern is skipped for texts that match none of them.
    """

    kind: str
    regex: str
    accept: Callable[[Column], Column] = isnotnull
    beside: Sequence[str] = ()


def scan(
    docs: DataFrame,
    patterns: Sequence[Pattern],
    context_chars: int = 0,
    keep_text: bool = False,
) -> DataFrame:
    """Run all patterns over every text. The ``row`` id is non-deterministic, so materialise the result before use.

    With ``keep_text``, the result has a ``text`` column, which is null for rows without an accepted match.
    """
    text, match_arrays = col("text"), []
    df = docs.select(row_key(), normalised_text().alias("text"))
    for pattern in patterns:
        search_text = (
            when(size(concat(*pattern.beside)) > 0, text).otherwise("")
            if pattern.beside
            else text
        )
        values_col = pattern.kind
        gaps_col = f"{pattern.kind}_gaps"
        df = df.withColumn(
            values_col, regexp_extract_all(search_text, lit(pattern.regex), 0)
        )
        df = df.withColumn(
            gaps_col, when(size(values_col) > 0, split(text, pattern.regex))
        )
        match_arrays.append(
            _build_match_structs(pattern, col(values_col), col(gaps_col), context_chars)
        )
    df = df.withColumn("matches", concat(*match_arrays))
    text_cols = (
        [when(array_contains("matches.is_accepted", True), text).alias("text")]
        if keep_text
        else []
    )
    return df.select(
        monotonically_increasing_id().alias("row"), "row_key", "matches", *text_cols
    )


def explode_matches(scanned: DataFrame) -> DataFrame:
    """Return one row per accepted match: ``row``, ``kind``, ``start``, ``end``, ``value``, ``before`` and ``after``.

    The ``before`` and ``after`` context is truncated at adjacent matches of the same pattern.
    """
    matches = scanned.select("row", inline("matches"))
    end = F.sum(col("gap") + length("value")).over(
        Window.partitionBy("row", "kind").orderBy("place")
    )
    accepted = matches.withColumn("end", end).filter("is_accepted")
    start = (col("end") - length("value")).alias("start")
    return accepted.select("row", "kind", start, "end", "value", "before", "after")


def collect_spans_by_document(
    scanned: DataFrame, spans: DataFrame, kinds: Sequence[str]
) -> DataFrame:
    """Checkpoint each scanned row's ``doc_id``, ``row_key`` and ``spans``. Spans sort by start, then ``kinds`` order."""
    precedence = array_position(lit(list(kinds)), col("kind"))
    sortable_span = struct(
        "start", precedence, struct("kind", "start", "end").alias("span")
    )
    spans_by_row = spans.groupBy("row").agg(
        sort_array(collect_set(sortable_span))["span"].alias("spans")
    )
    joined = scanned.select("row", "row_key").join(spans_by_row, "row", "left")
    return checkpoint_table(
        joined.select(
            "row_key.doc_id",
            "row_key",
            coalesce("spans", array().cast(SPANS_SCHEMA)).alias("spans"),
        )
    )


def replace_spans(
    docs: DataFrame,
    findings: DataFrame,
    replacement: Callable[[Column, Column], Column],
) -> DataFrame:
    """Replace each span in the documents' ``text`` with ``replacement(kind, span_text)``.

    Where spans overlap, the later one replaces only the remainder. A null replacement removes its
    span. Texts without spans (including nulls) and all other columns are unchanged. Runtime is
    linear in the text length, regardless of the number of spans.
    """
    texts = docs.select(row_struct(), row_key(), normalised_text().alias("text"))
    joined = join_by_size(
        texts, checkpoint_table(_get_replacement_spans(findings)), "row_key", "left"
    )
    # Index into a character array, because each substring call would scan from the start of the text.
    joined = joined.withColumn("chars", when(isnotnull("cuts"), split("text", "")))

    def slice_text(start: Column, end: Column) -> Column:
        indices = sequence(start.cast("int"), end.cast("int") - 1)
        return when(
            start < end, array_join(transform(indices, lambda i: col("chars")[i]), "")
        ).otherwise("")

    def build_segment(span: Column) -> Column:
        replacement_text = replacement(
            span["kind"], slice_text(span["start"], span["end"])
        )
        return concat(
            slice_text(span["gap_start"], span["start"]),
            coalesce(replacement_text, lit("")),
        )

    trailing_text = slice_text(element_at("cuts", -1)["end"], size("chars"))
    replaced = concat(array_join(transform("cuts", build_segment), ""), trailing_text)
    return joined.select(
        col("row").withField("text", coalesce(replaced, "row.text")).alias("row")
    ).select("row.*")


def _get_replacement_spans(findings: DataFrame) -> DataFrame:
    """Collect, per ``row_key``, the spans that end after all earlier spans, each with the start of its preceding gap."""
    distinct_findings = (
        findings.filter(size("spans") > 0)
        .select("row_key", "spans")
        .dropDuplicates(["row_key"])
    )
    spans = distinct_findings.select(
        "row_key", posexplode("spans").alias("place", "span")
    ).select("row_key", "place", "span.*")
    preceding_window = (
        Window.partitionBy("row_key")
        .orderBy("place")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    uncovered_spans = spans.withColumn(
        "gap_start", zeroifnull(F.max("end").over(preceding_window))
    ).filter("end > gap_start")
    sorted_spans = sort_array(collect_list(struct("gap_start", "start", "end", "kind")))
    return uncovered_spans.groupBy("row_key").agg(sorted_spans.alias("cuts"))


def _build_match_structs(
    pattern: Pattern, values: Column, gaps: Column, context_chars: int
) -> Column:
    def build_struct(value: Column, index: Column) -> Column:
        return struct(
            lit(pattern.kind).alias("kind"),
            index.alias("place"),
            length(gaps[index]).alias("gap"),
            value.alias("value"),
            pattern.accept(value).alias("is_accepted"),
            right(gaps[index], lit(context_chars)).alias("before"),
            left(gaps[index + 1], lit(context_chars)).alias("after"),
        )

    return transform(values, build_struct)
