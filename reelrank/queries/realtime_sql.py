"""DuckDB reference SQL for the final results of the streaming and real-time queries."""

from reelrank.queries.shared_sql import (
    EVENT_TIME_EXPR,
    LATEST_EVENTS_CTE,
    REQUESTS_WITH_UID_CTE,
    SIMILARITY_CTES,
    CURRENT_RATINGS_CTE,
    STARS_EXPR,
    validate_fields_sql,
    top_k_sql,
    tagged_movies_sql,
    trim_sql,
)


def live_score_ctes(events_table: str = "rating_events", which: str = "age = 1") -> str:
    """Build the CTEs for scored candidates (``weighed``) and real-time recommendations (``live``).

    ``which`` is a SQL predicate selecting the events to score; ``age = 1`` is each user's latest event.
    """
    return f"""{SIMILARITY_CTES},
history AS (SELECT *, row_number() OVER (PARTITION BY uid ORDER BY seq DESC) AS age FROM {events_table}),
unseen AS (
    SELECT e.uid, e.seq, e.age, e.mid AS seed_mid, s.mid, s.score AS sim
    FROM history e JOIN sims s ON s.src_mid = e.mid
    WHERE {which} AND NOT EXISTS (FROM ratings r WHERE r.uid = e.uid AND r.mid = s.mid)
      AND NOT EXISTS (FROM history h WHERE h.uid = e.uid AND h.mid = s.mid AND h.seq <= e.seq)),
links AS (
    SELECT h.uid, h.age, h.score AS rating, s.mid, s.score AS link
    FROM history h JOIN sims s ON s.src_mid = h.mid WHERE round(s.score, 6) > 0.7),
weighed AS (
    SELECT c.*, avg(link * rating) AS base, (count(*) FILTER (rating > 3))::INT AS n_up,
           (count(*) FILTER (rating <= 3))::INT AS n_down
    FROM ({top_k_sql("FROM unseen", "seq", 20, score="sim")}) c
    LEFT JOIN links l ON l.uid = c.uid AND l.mid = c.mid AND l.age BETWEEN c.age AND c.age + 20 GROUP BY ALL),
priorities AS (
    SELECT seq, uid, mid, base + log10(greatest(n_up, 1)) - log10(greatest(n_down, 1)) AS score
    FROM weighed WHERE base IS NOT NULL),
live AS ({top_k_sql("FROM priorities", "seq")})"""


LOG_FILTER_JOB = f"""
SELECT seq, {trim_sql("string_split(line, 'MOVIE_RATING_PREFIX:')[2]")} AS payload
FROM app_log WHERE contains(line, 'MOVIE_RATING_PREFIX:')"""

PARSE_RATING_EVENTS = f"""
SELECT seq, TRY_CAST(f[1] AS BIGINT) AS uid, TRY_CAST(f[2] AS BIGINT) AS mid, f[3]::DOUBLE AS score,
       make_timestamp(f[4]::BIGINT * 1000000) AS ts
FROM ({validate_fields_sql(f"({LOG_FILTER_JOB})", "payload", "|", "rating")}) WHERE reason IS NULL"""

RECENT_RATINGS_QUEUE = """
SELECT uid, row_number() OVER (PARTITION BY uid ORDER BY seq DESC)::INT AS pos, seq, mid, score, pos <= 21 AS is_used
FROM rating_events QUALIFY pos <= 40"""

REALTIME_RECOMMENDER_JOB = (
    f"WITH {live_score_ctes()} SELECT uid, rank, mid, score FROM live"
)

LOG_TO_RECOMMENDATIONS_JOB = f"""WITH logged AS ({PARSE_RATING_EVENTS}), {live_score_ctes("logged")}
SELECT uid, n_events, last_seq, last_mid, coalesce(mids, []) AS mids, top_score
FROM (SELECT uid, count(*) AS n_events, max(seq) AS last_seq, arg_max(mid, seq) AS last_mid FROM logged GROUP BY uid)
LEFT JOIN (SELECT uid, list(mid ORDER BY rank) AS mids, arg_min(score, rank) AS top_score FROM live GROUP BY uid)
USING (uid)"""

SUBMISSION_TO_RECOMMENDATIONS_JOB = f"""WITH {REQUESTS_WITH_UID_CTE},
submitted AS (
    SELECT request_id AS seq, uid, mid, {STARS_EXPR} AS score
    FROM signed WHERE endpoint = 'rate' AND mid IS NOT NULL AND ui_score IS NOT NULL),
{live_score_ctes("submitted")}
SELECT uid, n_events, entries[1:40] AS recent, coalesce(recs, []) AS recs
FROM (SELECT uid, count(*) AS n_events, list(struct_pack(mid, score) ORDER BY seq DESC) AS entries
      FROM submitted GROUP BY uid)
LEFT JOIN (SELECT uid, list(struct_pack(mid, score) ORDER BY rank) AS recs FROM live GROUP BY uid) USING (uid)"""

STREAM_ATTACH_NEIGHBOURS = f"""WITH {SIMILARITY_CTES}
SELECT seq, uid, e.mid, s.mid AS neighbour_mid, s.score AS sim
FROM rating_events e LEFT JOIN sims s ON s.src_mid = e.mid"""

REALTIME_CANDIDATES = f"WITH {live_score_ctes()} SELECT uid, rank, seed_mid, mid, sim, n_up, n_down FROM weighed"

REALTIME_SCORE_REPLAY = (
    f"WITH {live_score_ctes(which='true')} SELECT seq, rank, uid, mid, score FROM live"
)

STREAM_UPSERT_RATINGS = f"""WITH {CURRENT_RATINGS_CTE}, {LATEST_EVENTS_CTE}
SELECT uid, mid, coalesce(e.score, s.score) AS score, coalesce(s.ts, e.ts) AS ts, last_seq
FROM standing s FULL JOIN latest e USING (uid, mid)"""

STREAM_TAG_DOCUMENTS = f"""WITH {REQUESTS_WITH_UID_CTE},
last_word AS (
    SELECT uid, mid, arg AS tag, arg_max(endpoint, request_id) AS endpoint
    FROM signed WHERE endpoint IN ('newtag', 'remove_tag') GROUP BY ALL),
present AS (
    SELECT mid, tag FROM movie_tags ANTI JOIN last_word USING (uid, mid, tag)
    UNION ALL SELECT mid, tag FROM last_word WHERE endpoint = 'newtag')
SELECT mid, tags, n_tags FROM ({tagged_movies_sql("present")})"""

STREAM_MOVIE_STATISTICS = f"""WITH {LATEST_EVENTS_CTE}
SELECT mid, sum(n_events)::BIGINT AS n_events, count(*) AS n_ratings, avg(score) AS avg_score
FROM latest GROUP BY mid"""

STREAM_HOT_MOVIES = f"""WITH {LATEST_EVENTS_CTE},
counts AS (SELECT strftime(ts, '%Y%m')::INT AS yearmonth, mid, count(*) AS n FROM latest GROUP BY ALL)
{top_k_sql("FROM counts", "yearmonth", score="n")}"""

STREAM_PREDICTION_ERROR = f"""
SELECT day, count(*) AS n_events, count(error) AS n_scored, sqrt(avg(error ** 2)) AS rmse
FROM (SELECT {EVENT_TIME_EXPR}::DATE AS day, score - list_dot_product(u.features::DOUBLE[], m.features::DOUBLE[]) AS error
      FROM rating_events LEFT JOIN user_factors u USING (uid) LEFT JOIN movie_factors m USING (mid))
GROUP BY day"""
