"""Find credentials in documents by linking their parts. Built-in functions only.

Some patterns are telling enough alone. Others, like a user name, a short passcode, a random
string or a server address, are everywhere in harmless text, and count only as parts of one
credential: a secret close to the identifier or endpoint that it opens.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    bool_or,
    col,
    count_if,
    explode,
    floor,
    greatest,
    length,
    lit,
    regexp_extract,
    sequence,
    struct,
)

from reelrank.llm.frames import temporary_tables
from reelrank.llm.spans import (
    Pattern,
    explode_matches,
    replace_spans,
    scan,
    collect_spans_by_document,
)

_ASSIGNMENT_OPERATOR_REGEX = r"""["']?\x20*+[:=]\x20*+["']?"""
_ASSIGNMENT_REGEX = rf"(?i)(password|passwd|secret|token|api_?key){_ASSIGNMENT_OPERATOR_REGEX}([A-Za-z0-9+/_.=-]+)"
_WORD_START_REGEX = "(?i)(?<![a-z])"
_VALUE_REGEX = r"""[^\s"'<>,;]{3,}+"""
_EMAIL_REGEX = r"(?<![\w.+-])[\w.+-]++@[\w-]++(?:\.[\w-]++)++"
_URL_OR_IP_REGEX = rf"{_WORD_START_REGEX}[a-z][a-z0-9+]{{1,15}}+://{_VALUE_REGEX}|\b[0-9]{{1,3}}(?:\.[0-9]{{1,3}}){{3}}(?::[0-9]++)?\b"


def _build_assignment_regex(names: str) -> str:
    return f"{_WORD_START_REGEX}(?:{names}){_ASSIGNMENT_OPERATOR_REGEX}{_VALUE_REGEX}"


def _looks_random(value: Column) -> Column:
    return value.rlike("[A-Z]") & value.rlike("[a-z]") & value.rlike("[0-9]")


# The kinds of part that open something. The others say what, or for whom.
SECRET_KINDS = ("assign", "hex", "key", "passcode")
# Always reported: an assigned secret, an access key id, and a long hexadecimal string.
STRONG_PATTERNS = (
    Pattern(
        "assign",
        _ASSIGNMENT_REGEX,
        lambda value: length(regexp_extract(value, _ASSIGNMENT_REGEX, 2)) >= 6,
    ),
    Pattern("access", "AKIA[A-Z0-9]{16,}+"),
    Pattern("hex", "[0-9a-f]{24,}+"),
)
# Reported only beside a complementary part.
WEAK_PATTERNS = (
    Pattern("key", "(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{32,}+={0,2}", _looks_random),
    Pattern(
        "passcode",
        _build_assignment_regex("pass(?:word|wd|phrase|code)?|pwd|pin|secret"),
    ),
    Pattern(
        "account",
        _build_assignment_regex("user(?:name)?|login|(?:client|account|key)_?id")
        + f"|{_EMAIL_REGEX}",
        beside=SECRET_KINDS,
    ),
    Pattern(
        "endpoint",
        _build_assignment_regex("host|server|endpoint") + f"|{_URL_OR_IP_REGEX}",
        beside=SECRET_KINDS,
    ),
)
# A scope ends at an empty line or at the header of a configuration section.
_SCOPE_BREAK = Pattern(
    "break", r"\n(?=[\x20\t\r]*+\n|\[[^\]\n]{1,80}\])", beside=SECRET_KINDS
)


def find_secrets(docs: DataFrame, reach: int = 200) -> DataFrame:
    """Report each document's ``doc_id``, ``row_key`` and ``spans``, each a ``kind``, ``start`` and ``end``.

    All :data:`STRONG` matches are spans. A :data:`WEAK` match is one if a complementary part
    lies in the same scope, at most ``reach`` characters away: an identifier or endpoint for a
    secret, a secret for those two. A weak secret that overlaps a strong one adds nothing and is left out.

    A null or empty text has no spans. Each row is scanned alone, whatever its id. Other columns are ignored.
    """
    with temporary_tables(docs.sparkSession) as stage:
        scanned = stage(scan(docs, (*STRONG_PATTERNS, *WEAK_PATTERNS, _SCOPE_BREAK)))
        parts = stage(_with_scopes(explode_matches(scanned)))
        spans = (
            parts.filter("is_strong")
            .select("row", "kind", "start", "end")
            .union(_find_corroborated_matches(parts, reach))
        )
        return collect_spans_by_document(
            scanned,
            spans,
            [pattern.kind for pattern in (*STRONG_PATTERNS, *WEAK_PATTERNS)],
        )


def redact_secrets(docs: DataFrame, reach: int = 200) -> DataFrame:
    """The documents with every span of :func:`find_secrets` replaced by ``[REDACTED]``, and all else unchanged."""
    return replace_spans(
        docs, find_secrets(docs, reach), lambda kind, text: lit("[REDACTED]")
    )


def _with_scopes(matches: DataFrame) -> DataFrame:
    kind = col("kind")
    return matches.select(
        "row",
        count_if(kind == _SCOPE_BREAK.kind)
        .over(Window.partitionBy("row").orderBy("start"))
        .alias("scope"),
        "kind",
        "start",
        "end",
        kind.isin([pattern.kind for pattern in STRONG_PATTERNS]).alias("is_strong"),
        kind.isin(*SECRET_KINDS).alias("is_secret"),
    ).filter(kind != _SCOPE_BREAK.kind)


def _find_corroborated_matches(parts: DataFrame, reach: int) -> DataFrame:
    """The weak parts that have a partner, by an interval join over stretches of text.

    Matches of one kind do not overlap, so a stretch holds a bounded number of parts however long its document is.
    """

    def stretches(margin: int) -> Column:
        first, last = (
            floor(place / (reach + 1))
            for place in (col("start") - margin, col("end") + margin)
        )
        return explode(sequence(first, last)).alias("stretch")

    weak = parts.filter(~col("is_strong")).select("*", stretches(reach))
    other = struct("start", "end", "is_strong", "is_secret").alias("other")
    others = parts.select("row", "scope", stretches(0), other)
    distance = greatest(
        col("other.start") - col("end"), col("start") - col("other.end")
    )
    completes = (col("is_secret") != col("other.is_secret")) & (distance <= reach)
    repeats = (
        col("is_secret")
        & col("other.is_secret")
        & col("other.is_strong")
        & (distance < 0)
    )
    # The random path of an address is no second part, but an assigned secret inside an address is.
    is_separate = (distance >= 0) | col("other.is_strong")
    near = weak.join(others, ["row", "scope", "stretch"]).groupBy(
        "row", "kind", "start", "end"
    )
    judged = near.agg(
        (bool_or(completes & is_separate) & ~bool_or(repeats)).alias("is_linked")
    )
    return judged.filter("is_linked").drop("is_linked")
