"""DuckDB reference SQL for the feed and page queries."""

from reelrank.queries.realtime_sql import live_score_ctes
from reelrank.queries.search_sql import MORE_LIKE_THIS_CTES
from reelrank.queries.shared_sql import (
    RANKING_CTES,
    PREDICTIONS_CTE,
    SIMILARITY_CTES,
    STORED_TIME_EXPR,
    top_k_sql,
)

_ACCOUNTS_CTE = (
    "audience AS (SELECT username AS who, uid, pref_genres, 6 AS num FROM accounts)"
)


def _requesters_cte(endpoint: str) -> str:
    return f"""audience AS (
    SELECT request_id AS who, uid, pref_genres, num FROM api_requests JOIN accounts USING (username)
    WHERE endpoint = '{endpoint}')"""


def _feed_cte(name: str) -> str:
    return f"""{name} AS (
    SELECT who, rank, mid, score, source, name, avg_score
    FROM (FROM own_{name} UNION ALL BY NAME FROM cold ANTI JOIN own_{name} USING (who)) JOIN cards USING (mid))"""


_COLD_START_CTES = f"""{RANKING_CTES},
picks AS (
    SELECT who, num, split_part(pref_genres[(uid % size + size) % size + 1], ' ', 1) AS genre
    FROM (SELECT *, nullif(len(pref_genres), 0) AS size FROM audience)),
cold AS (
    SELECT who, rank, mid, score, 'genre' AS source, genre FROM picks JOIN genre_ranks USING (genre) WHERE rank <= num
    UNION ALL
    SELECT who, rank, mid, 0, 'popular', NULL
    FROM (FROM picks ANTI JOIN genre_ranks USING (genre)) JOIN most_rated ON rank <= num)"""

_WISH_CTES = f"""{PREDICTIONS_CTE},
own_wish AS (
    SELECT who, rank, mid, score, 'model' AS source
    FROM audience JOIN ({top_k_sql("FROM predictions WHERE round(score, 6) > 0", "uid")}) USING (uid)
    WHERE rank <= num),
{_feed_cte("wish")}"""

_CANDIDATE_POOL_CTES = f"""{live_score_ctes()}, {MORE_LIKE_THIS_CTES},
seeded AS (
    SELECT who, uid, num, coalesce(e.mid, r.mid) AS seed_mid
    FROM audience
    LEFT JOIN (SELECT uid, mid FROM history WHERE age = 1) e USING (uid)
    LEFT JOIN (SELECT uid, first(mid ORDER BY {STORED_TIME_EXPR} DESC, mid) AS mid FROM ratings GROUP BY uid) r USING (uid)),
pool AS (
    SELECT seeded.*, mid, score * 0.3 AS score, 'cf' AS source
    FROM seeded JOIN sims ON src_mid = seed_mid WHERE rank <= num
    UNION ALL
    SELECT seeded.*, mid, score * 0.3, 'content' FROM seeded JOIN alike ON src_mid = seed_mid WHERE rank <= num
    UNION ALL
    SELECT seeded.*, mid, score * 0.4, 'stream' FROM seeded JOIN live USING (uid) WHERE rank <= num)"""

_GUESS_CTES = f"""{_CANDIDATE_POOL_CTES},
best_entries AS (SELECT * EXCLUDE (rank) FROM ({top_k_sql("FROM pool", "who, mid", 1, ties="source")})),
own_guess AS (FROM ({top_k_sql("FROM best_entries", "who")}) WHERE rank <= num),
{_feed_cte("guess")}"""

COLD_START_LISTS = f"WITH {_ACCOUNTS_CTE}, {_COLD_START_CTES} SELECT * RENAME (who AS username) FROM cold"

WISH_FEED = f"WITH {_ACCOUNTS_CTE}, {_COLD_START_CTES}, {_WISH_CTES} SELECT * RENAME (who AS username) FROM wish"

WISH_REQUESTS_FEED = f"WITH {_requesters_cte('wish')}, {_COLD_START_CTES}, {_WISH_CTES} SELECT * RENAME (who AS request_id) FROM wish"

HYBRID_BLEND = f"""WITH audience AS (SELECT DISTINCT uid AS who, uid, 6 AS num FROM accounts), {_CANDIDATE_POOL_CTES}
SELECT uid, rank, seed_mid, mid, score, source FROM ({top_k_sql("FROM pool", "who", 6, ties="mid, source")})"""

GUESS_FEED = f"WITH {_ACCOUNTS_CTE}, {_COLD_START_CTES}, {_GUESS_CTES} SELECT * RENAME (who AS username) FROM guess"

GUESS_REQUESTS_FEED = f"WITH {_requesters_cte('guess')}, {_COLD_START_CTES}, {_GUESS_CTES} SELECT * RENAME (who AS request_id) FROM guess"

_SHELF_SELECT = "SELECT coalesce(list(mid ORDER BY rank), [])"

HOME_PAGE_SHELVES = f"""WITH {_ACCOUNTS_CTE}, {_COLD_START_CTES}, {_WISH_CTES}, {_GUESS_CTES}
SELECT username, is_first,
       ({_SHELF_SELECT} FROM guess WHERE who = username) AS guess,
       ({_SHELF_SELECT} FROM wish WHERE who = username) AS wish,
       ({_SHELF_SELECT} FROM hot JOIN movies USING (mid) WHERE rank <= 6) AS hot,
       ({_SHELF_SELECT} FROM most_rated JOIN movies USING (mid) WHERE rank <= 6) AS most_rated,
       ({_SHELF_SELECT} FROM newest WHERE rank <= 6) AS newest
FROM accounts"""

MOVIE_DETAIL_PAGES = f"""WITH {RANKING_CTES}, {SIMILARITY_CTES}
SELECT mid, name, (SELECT count(*) FROM ratings r WHERE r.mid = c.mid) AS n_ratings, avg_score,
       (SELECT coalesce(list(DISTINCT tag ORDER BY tag), []) FROM movie_tags t
        WHERE t.mid = c.mid AND tag IS NOT NULL) AS tags,
       ({_SHELF_SELECT} FROM sims JOIN movies USING (mid) WHERE src_mid = c.mid AND rank <= 6) AS similar_mids
FROM cards c"""

SIMILAR_MOVIES_FEED = f"""WITH {RANKING_CTES}, {SIMILARITY_CTES}
SELECT request_id, rank, s.mid, score, name, avg_score
FROM api_requests r JOIN sims s ON s.src_mid = r.mid JOIN cards c ON c.mid = s.mid
WHERE endpoint = 'same' AND rank <= num"""

HOT_REQUESTS_FEED = f"""WITH {RANKING_CTES}
SELECT request_id, hot.*, name, avg_score
FROM hot JOIN cards USING (mid) JOIN api_requests ON rank <= num WHERE endpoint = 'hot'"""
