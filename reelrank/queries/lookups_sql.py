"""DuckDB reference SQL for the lookup queries."""

from reelrank.queries.shared_sql import (
    RANKING_CTES,
    REQUESTS_WITH_UID_CTE,
    CURRENT_RATINGS_CTE,
)

ACCOUNT_LOOKUP = """
SELECT request_id, username, uid IS NOT NULL AS found, uid, is_first, pref_genres
FROM api_requests LEFT JOIN accounts USING (username) WHERE endpoint = 'login'"""

ACCOUNT_LOOKUP_BY_ID = """
SELECT uid, count(username) OVER (PARTITION BY uid) AS n_accounts, username, is_first, ts, pref_genres
FROM (SELECT uid FROM ratings UNION SELECT uid FROM rating_events) LEFT JOIN accounts USING (uid)
QUALIFY row_number() OVER (PARTITION BY uid ORDER BY ts, username) = 1"""

MOVIE_CARDS = f"""WITH {RANKING_CTES}
SELECT request_id, cards.* FROM api_requests JOIN cards USING (mid) WHERE endpoint = 'info'"""

MY_RATED_MOVIES = f"""WITH {REQUESTS_WITH_UID_CTE}, {CURRENT_RATINGS_CTE}
SELECT username, mid, name, genres, score
FROM (SELECT DISTINCT username, uid FROM signed WHERE endpoint = 'myrate')
JOIN standing USING (uid) JOIN movies USING (mid)"""

RATING_LOOKUP = f"""WITH {REQUESTS_WITH_UID_CTE}, {CURRENT_RATINGS_CTE}
SELECT request_id, standing.* FROM signed JOIN standing USING (uid, mid)
WHERE endpoint = 'remove_rating' OR endpoint = 'rate' AND ui_score IS NOT NULL"""

MOVIE_TAG_LOOKUP = """
SELECT mid, uid, tag, ts_raw FROM movie_tags SEMI JOIN (FROM api_requests WHERE endpoint = 'tag') USING (mid)"""

MY_TAG_LOOKUP = f"""WITH {REQUESTS_WITH_UID_CTE}
SELECT username, mid, tag, ts_raw
FROM (SELECT DISTINCT username, uid, mid FROM signed WHERE endpoint = 'mytag') JOIN movie_tags USING (uid, mid)"""
