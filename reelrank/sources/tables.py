"""Definitions of all tables that the jobs read or write. Schemas are declared here and never inferred.

``uid`` is a user ID and ``mid`` is a movie ID. ``seq`` and ``request_id`` define arrival
order, which can differ from event time (``ts``) order.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field


@dataclass(frozen=True, eq=False)
class Table:
    """A table's name, file format and schema.

    Updates match rows on ``key``, which need not be unique. If ``is_sorted`` is set, each file is sorted by key.
    Writers may omit ``optional`` columns, which are then read as null. Large tables are bucketed
    by the first key column, or by ``bucket_by`` when the first key column has low cardinality.
    ``write_options`` are passed to Spark's writer for the format.
    """

    name: str
    key: tuple[str, ...]
    required: Mapping[str, str]
    optional: Mapping[str, str] = field(default_factory=dict)
    format: str = "parquet"
    bucket_by: str | None = None
    is_sorted: bool = True
    write_options: Mapping[str, str] = field(default_factory=dict)

    @property
    def bucket_column(self) -> str:
        """The key column used for hash bucketing."""
        return self.bucket_by or self.key[0]

    @property
    def columns(self) -> dict[str, str]:
        """A mapping of all column names to their SQL types."""
        return {**self.required, **self.optional}

    @property
    def schema(self) -> str:
        """The schema as a DDL string."""
        return ", ".join(
            f"`{name}` {sql_type}" for name, sql_type in self.columns.items()
        )


MOVIE_TEXTS = (
    "name",
    "descri",
    "timelong",
    "issue",
    "shoot",
    "language",
    "genres",
    "actors",
    "directors",
)

_MOVIE = {"mid": "bigint", **dict.fromkeys(MOVIE_TEXTS, "string")}
_PAIR = {"uid": "bigint", "mid": "bigint"}
_RATING = {**_PAIR, "score": "double"}
# Legacy rows store epoch seconds or milliseconds in ts_raw; ts is derived from it on read.
_EITHER_TIME = {"ts": "timestamp", "ts_raw": "bigint"}
_RECS = {"recs": "array<struct<mid:bigint,score:double>>"}
_FEATURES = {"features": "array<float>"}
_QUEUE = {
    "uid": "bigint",
    "n_events": "bigint",
    "recent": "array<struct<seq:bigint,mid:bigint,score:double>>",
}
_REQUEST = {
    "request_id": "bigint",
    "ts": "timestamp",
    "endpoint": "string",
    "username": "string",
    "mid": "bigint",
    "num": "int",
    "ui_score": "double",
    "arg": "string",
}
_FEED = {
    "username": "string",
    "rank": "int",
    "mid": "bigint",
    "score": "double",
    "source": "string",
    "name": "string",
    "avg_score": "double",
}

# Raw input text files, archived as one row per line.
MOVIE_LINES = Table("movie_lines", (), {"line": "string"})
RATING_LINES = Table("rating_lines", (), {"line": "string"})
TAG_LINES = Table("tag_lines", (), {"line": "string"})

# Core application tables.
MOVIES = Table("movies", ("mid",), _MOVIE)
RATINGS = Table(
    "ratings",
    ("uid", "mid"),
    _RATING,
    {**_EITHER_TIME, "first_seq": "bigint", "last_seq": "bigint"},
)
TYPED_RATINGS = Table(
    "typed_ratings",
    ("yearmonth", "uid", "mid"),
    {**_RATING, "ts": "timestamp", "origin": "string", "yearmonth": "int"},
)
MOVIE_TAGS = Table(
    "movie_tags",
    ("mid", "uid", "tag"),
    {**_PAIR, "tag": "string"},
    {**_EITHER_TIME, "request_id": "bigint"},
)
ACCOUNTS = Table(
    "accounts",
    ("username",),
    {
        "username": "string",
        "uid": "bigint",
        "is_first": "boolean",
        "ts": "timestamp",
        "pref_genres": "array<string>",
    },
)

# Live requests, logs and events.
API_REQUESTS = Table("api_requests", ("request_id",), _REQUEST)
APP_LOG = Table("app_log", ("seq",), {"seq": "bigint", "line": "string"})
RATING_PAYLOADS = Table(
    "rating_payloads", ("seq",), {"seq": "bigint", "payload": "string"}
)
RATING_EVENTS = Table(
    "rating_events", ("seq",), {"seq": "bigint", **_RATING, "ts": "timestamp"}
)
# Events are exploded to one row per neighbour just before the write, so sorting would spill to disk.
ENRICHED_EVENTS = Table(
    "enriched_events",
    ("seq",),
    {"seq": "bigint", **_PAIR, "neighbour_mid": "bigint", "sim": "double"},
    is_sorted=False,
)
RATING_LOG = Table("rating_log", (), {"line": "string"}, format="text")

# Rejected records and request outcomes.
REFUSED_LINES = Table(
    "refused_lines", ("file",), {"file": "string", "line": "string", "reason": "string"}
)
REFUSED_PAYLOADS = Table(
    "refused_payloads", ("seq",), {**RATING_PAYLOADS.required, "reason": "string"}
)
REFUSED_REQUESTS = Table(
    "refused_requests", ("request_id",), {**_REQUEST, "reason": "string"}
)
REQUEST_JOURNAL = Table(
    "request_journal",
    ("request_id",),
    {**_REQUEST, "uid": "bigint", "reason": "string", "job": "string"},
)
RATING_SUBMISSIONS = Table(
    "rating_submissions",
    ("request_id",),
    {"request_id": "bigint", **_RATING, "status": "string"},
)
SIGN_UPS = Table(
    "sign_ups",
    ("request_id",),
    {
        "request_id": "bigint",
        "username": "string",
        "uid": "bigint",
        "status": "string",
        "ts": "timestamp",
    },
)

# Rating statistics.
RATING_COUNTS = Table("rating_counts", ("mid",), {"mid": "bigint", "n": "bigint"})
MONTHLY_COUNTS = Table(
    "monthly_counts",
    ("yearmonth", "mid"),
    {"yearmonth": "int", "mid": "bigint", "n": "bigint", "score_sum": "double"},
    bucket_by="mid",
)
AVERAGES = Table(
    "averages",
    ("mid",),
    {"mid": "bigint", "n": "bigint", "score_sum": "double", "avg_score": "double"},
)
GENRE_LISTS = Table("genre_lists", ("genre",), {"genre": "string", **_RECS})

# The latent factor model and its evaluation.
USER_FACTORS = Table(
    "user_factors", ("uid",), {"uid": "bigint", **_FEATURES}, {"n_ratings": "bigint"}
)
MOVIE_FACTORS = Table(
    "movie_factors", ("mid",), {"mid": "bigint", **_FEATURES}, {"n_ratings": "bigint"}
)
# Written last to record the matching versions of the user and movie factor tables.
MODEL_SETTINGS = Table(
    "model_settings",
    (),
    {"user_version": "bigint", "movie_version": "bigint"},
    {"factors": "int", "reg": "double", "iterations": "int", "seed": "bigint"},
)
TRAIN_RATINGS = Table("train_ratings", ("uid", "mid"), _RATING, _EITHER_TIME)
TEST_RATINGS = Table("test_ratings", ("uid", "mid"), _RATING, _EITHER_TIME)
MODEL_ERRORS = Table(
    "model_errors",
    ("side",),
    {"side": "string", "n_scored": "bigint", "n_dropped": "bigint", "rmse": "double"},
)
TUNING_RESULTS = Table(
    "tuning_results",
    ("factors", "reg"),
    {
        "factors": "int",
        "reg": "double",
        "rmse": "double",
        "baseline_rmse": "double",
        "n_scored": "bigint",
        "is_best": "boolean",
    },
)

# Recommendation lists, in rank order. Long neighbour lists are split across multiple
# rows, with first_rank holding the rank of each row's first entry.
USER_LISTS = Table("user_lists", ("uid",), {"uid": "bigint", **_RECS})
# This table may contain most movie pairs, and sorting it would spill a second, larger copy to disk.
# Parquet's default dictionary page fits only 131,072 IDs, after which each ID takes eight bytes.
NEIGHBOUR_LISTS = Table(
    "neighbour_lists",
    ("src_mid",),
    {"src_mid": "bigint", "first_rank": "int", **_RECS},
    is_sorted=False,
    write_options={
        "compression": "zstd",
        "parquet.compression.codec.zstd.level": "1",
        "parquet.dictionary.page.size": str(16 << 20),
        "parquet.enable.dictionary#recs.list.element.score": "false",
    },
)
REQUESTED_NEIGHBOURS = Table(
    "requested_neighbours", NEIGHBOUR_LISTS.key, NEIGHBOUR_LISTS.required
)
CONTENT_LISTS = Table("content_lists", ("src_mid",), {"src_mid": "bigint", **_RECS})
ALIKE_LISTS = Table("alike_lists", ("src_mid",), {"src_mid": "bigint", **_RECS})
LIVE_LISTS = Table(
    "live_lists", ("uid",), {"uid": "bigint", "model_version": "bigint", **_RECS}
)

# Search.
SEARCH_DOCUMENTS = Table(
    "search_documents", ("mid",), {**_MOVIE, "tags": "string"}, format="json"
)
POSTINGS = Table(
    "postings",
    ("mid",),
    {"field": "string", "term": "string", "mid": "bigint", "tf": "int", "dl": "int"},
)
TERM_STATISTICS = Table(
    "term_statistics",
    ("field", "term"),
    {"field": "string", "term": "string", "df": "bigint", "total_tf": "bigint"},
    bucket_by="term",
)
FIELD_STATISTICS = Table(
    "field_statistics",
    ("field",),
    {"field": "string", "n_movies": "bigint", "n_terms": "bigint"},
)

# Streaming job state.
SIMILARITY_SNAPSHOT = Table(
    "similarity_snapshot",
    ("mid",),
    {
        "mid": "bigint",
        **_FEATURES,
        "norm": "double",
        **_RECS,
        "is_cut": "boolean",
        "is_crowded": "boolean",
    },
)
# A copy of the standalone queue job's streaming state.
RATING_QUEUES = Table("rating_queues", ("uid",), _QUEUE)
# Recent ratings used to score recommendations, fed by both rating submissions and the scorer's own events.
SCORER_QUEUES = Table("scorer_queues", ("uid",), _QUEUE)
LATEST_SCORES = Table("latest_scores", ("uid", "mid"), {**_RATING, "seq": "bigint"})
FIRST_RATINGS = Table(
    "first_ratings", ("uid", "mid"), {**_PAIR, "yearmonth": "int", "seq": "bigint"}
)
TAG_REMOVALS = Table(
    "tag_removals", MOVIE_TAGS.key, {**_PAIR, "tag": "string", "removed_at": "bigint"}
)
LIVE_MOVIE_STATISTICS = Table(
    "live_movie_statistics",
    ("mid",),
    {
        "mid": "bigint",
        "n_events": "bigint",
        "n_ratings": "bigint",
        "score_sum": "double",
        "avg_score": "double",
    },
)
LIVE_MONTHLY_COUNTS = Table(
    "live_monthly_counts",
    ("yearmonth", "mid"),
    {"yearmonth": "int", "mid": "bigint", "n": "bigint"},
    bucket_by="mid",
)
DAILY_ERRORS = Table(
    "daily_errors",
    ("day",),
    {
        "day": "date",
        "n_events": "bigint",
        "n_scored": "bigint",
        "squared_error": "double",
        "rmse": "double",
    },
)

# Serving tables for precomputed feeds and pages.
SHELVES = ("guess", "wish", "hot", "most_rated", "newest")
WISH_FEED = Table("wish_feed", ("username", "rank"), _FEED)
GUESS_FEED = Table("guess_feed", ("username", "rank"), _FEED)
HOME_PAGES = Table(
    "home_pages",
    ("username",),
    {
        "username": "string",
        "is_first": "boolean",
        **dict.fromkeys(SHELVES, "array<bigint>"),
    },
)
DETAIL_PAGES = Table(
    "detail_pages",
    ("mid",),
    {
        "mid": "bigint",
        "name": "string",
        "n_ratings": "bigint",
        "avg_score": "double",
        "tags": "array<string>",
        "similar_mids": "array<bigint>",
    },
)

BY_NAME = {
    table.name: table for table in list(globals().values()) if isinstance(table, Table)
}
