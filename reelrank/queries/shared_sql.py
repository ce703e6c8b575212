"""Shared DuckDB SQL expressions and CTEs for the ``*_sql`` modules.

These are reference implementations for validating the Spark jobs on small tables, and share no
code with them. They favour simplicity over performance, using cross joins where that is simplest.
"""

STORED_TIME_EXPR = "make_timestamp(CASE WHEN ts_raw >= 100000000000 THEN ts_raw * 1000 ELSE ts_raw * 1000000 END)"
EVENT_TIME_EXPR = "make_timestamp(epoch_us(ts))"
STARS_EXPR = (
    "CAST(round(CAST(CAST(ui_score AS VARCHAR) AS DECIMAL(30, 18)) * 0.5, 2) AS DOUBLE)"
)


def top_k_sql(
    query: str,
    keys: str,
    limit: int | None = None,
    score: str = "score",
    ties: str = "mid",
) -> str:
    """Build SQL that ranks rows per key by score rounded to six decimals, keeping the top ``limit`` if given."""
    rank_expr = f"row_number() OVER (PARTITION BY {keys} ORDER BY round({score}, 6) DESC, {ties})::INT AS rank"
    return f"SELECT *, {rank_expr} FROM ({query})" + (
        f" QUALIFY rank <= {limit}" if limit else ""
    )


def trim_sql(expr: str) -> str:
    """Build SQL that strips leading and trailing characters up to U+0020 from ``expr``."""
    return rf"regexp_replace({expr}, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')"


def validate_fields_sql(
    source: str, line_expr: str, separator: str, record_type: str
) -> str:
    """Build SQL that splits movie, rating or tag lines into trimmed fields ``f`` and adds a rejection ``reason``."""

    def is_not_integer(index: int, sql_type: str) -> str:
        return f"NOT regexp_full_match(f[{index}], '[+-]?[0-9]+') OR TRY_CAST(f[{index}] AS {sql_type}) IS NULL"

    checks = [
        (f"len(f) < {10 if record_type == 'movie' else 4}", "too_few_fields"),
        (is_not_integer(1, "BIGINT"), "bad_id"),
    ]
    if record_type != "movie":
        checks.append((is_not_integer(2, "BIGINT"), "bad_id"))
    if record_type == "rating":
        is_number = r"regexp_full_match(f[3], '[+-]?[0-9]+(\.[0-9]+)?') AND isfinite(TRY_CAST(f[3] AS DOUBLE))"
        checks.append((f"({is_number}) IS NOT TRUE", "bad_score"))
    if record_type != "movie":
        checks.append((is_not_integer(4, "INTEGER"), "bad_time"))
    when_clauses = " ".join(
        f"WHEN {condition} THEN '{reason}'" for condition, reason in checks
    )
    fields_expr = f"[{trim_sql('x')} FOR x IN string_split({line_expr}, '{separator}')]"
    return f"SELECT *, CASE {when_clauses} END AS reason FROM (SELECT *, {fields_expr} AS f FROM {source})"


AVERAGES_CTE = "averages AS (SELECT mid, count(*) AS n, avg(score) AS avg_score FROM ratings GROUP BY mid)"

MONTHLY_STATS_CTE = f"""monthly AS (
    SELECT strftime({STORED_TIME_EXPR}, '%Y%m')::INT AS yearmonth, mid, count(*) AS n, avg(score) AS avg_score
    FROM ratings GROUP BY ALL)"""

GENRE_MEMBERSHIP_CTE = """membership AS (
    SELECT genre, mid
    FROM movies, unnest(['Action', 'Adventure', 'Animation', 'Comedy', 'Crime', 'Documentary', 'Drama', 'Family',
                         'Fantasy', 'Foreign', 'History', 'Horror', 'Music', 'Mystery', 'Romance', 'Science', 'Tv',
                         'Thriller', 'War', 'Western']) AS labels(genre)
    WHERE contains(lower(genres), lower(genre)))"""

RANKING_CTES = f"""{AVERAGES_CTE}, {MONTHLY_STATS_CTE}, {GENRE_MEMBERSHIP_CTE},
cards AS (SELECT movies.*, coalesce(avg_score, 0) AS avg_score FROM movies LEFT JOIN averages USING (mid)),
genre_ranks AS ({top_k_sql("SELECT genre, mid, avg_score AS score FROM membership JOIN averages USING (mid)", "genre")}),
genre_top AS (FROM genre_ranks WHERE rank <= 10),
most_rated AS (SELECT row_number() OVER (ORDER BY n DESC, mid)::INT AS rank, mid, n FROM averages),
hot AS (SELECT row_number() OVER (ORDER BY yearmonth DESC, n DESC, mid)::INT AS rank, mid, yearmonth, n FROM monthly),
newest AS (
    SELECT row_number() OVER (ORDER BY issue_date DESC NULLS LAST, mid)::INT AS rank, mid, issue_date
    FROM (SELECT mid, CASE WHEN regexp_full_match(issue, '[A-Za-z]+ [0-9][0-9]?, [0-9]{{4}}')
                           THEN try_strptime(issue, '%B %d, %Y')::DATE END AS issue_date FROM movies))"""

REQUESTS_WITH_UID_CTE = (
    "signed AS (SELECT r.*, a.uid FROM api_requests r JOIN accounts a USING (username))"
)

CURRENT_RATINGS_CTE = f"""standing AS (
    SELECT uid, mid, first(score ORDER BY t DESC, score DESC) AS score, min(t) AS ts
    FROM (SELECT *, {STORED_TIME_EXPR} AS t FROM ratings) GROUP BY uid, mid)"""

LATEST_EVENTS_CTE = f"""latest AS (
    SELECT uid, mid, arg_max(score, seq) AS score, arg_min({EVENT_TIME_EXPR}, seq) AS ts, max(seq) AS last_seq,
           count(*) AS n_events
    FROM rating_events GROUP BY uid, mid)"""

PREDICTIONS_CTE = """predictions AS (
    SELECT uid, mid, list_dot_product(u.features::DOUBLE[], m.features::DOUBLE[]) AS score
    FROM user_factors u, movie_factors m)"""

SIMILARITY_CTES = f"""directions AS (
    SELECT mid, features::DOUBLE[] AS v, sqrt(list_dot_product(v, v)) AS norm FROM movie_factors WHERE norm > 0),
cosines AS (
    SELECT a.mid AS src_mid, b.mid, list_dot_product(a.v, b.v) / (a.norm * b.norm) AS score
    FROM directions a, directions b WHERE a.mid <> b.mid),
sims AS ({top_k_sql("SELECT * FROM cosines WHERE round(score, 6) > 0.6", "src_mid")})"""


def tagged_movies_sql(tags_table: str) -> str:
    """Build SQL that left joins movies to their aggregated ``tags``, ``n_tags`` and ``tag_rows``."""
    return f"""SELECT movies.*, tags, coalesce(n_tags, 0) AS n_tags, coalesce(tag_rows, 0) AS tag_rows
    FROM movies LEFT JOIN (
        SELECT mid, string_agg(DISTINCT tag, '|' ORDER BY tag) AS tags, count(DISTINCT tag) AS n_tags,
               count(*) AS tag_rows
        FROM {tags_table} GROUP BY mid) USING (mid)"""
