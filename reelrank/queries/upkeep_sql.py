"""DuckDB reference SQL for the maintenance queries in ``upkeep``."""

from reelrank.queries.shared_sql import (
    EVENT_TIME_EXPR,
    LATEST_EVENTS_CTE,
    REQUESTS_WITH_UID_CTE,
    CURRENT_RATINGS_CTE,
    STARS_EXPR,
    tagged_movies_sql,
)

RATING_SUBMISSION_JOB = f"""WITH
asked AS (
    SELECT request_id, uid, mid, ui_score, uid IS NOT NULL AND mid IS NOT NULL AND ui_score IS NOT NULL AS ok
    FROM api_requests LEFT JOIN accounts USING (username) WHERE endpoint = 'rate')
SELECT request_id, uid, mid, CASE WHEN ok THEN {STARS_EXPR} END AS score,
       CASE WHEN NOT ok THEN 'rejected'
            WHEN EXISTS (FROM ratings r WHERE r.uid = a.uid AND r.mid = a.mid) THEN 'updated'
            WHEN EXISTS (FROM asked e WHERE e.ok AND e.uid = a.uid AND e.mid = a.mid AND e.request_id < a.request_id)
            THEN 'updated' ELSE 'inserted' END AS status
FROM asked a"""

UPSERT_RATINGS = f"""WITH {CURRENT_RATINGS_CTE}, {LATEST_EVENTS_CTE}
SELECT uid, mid, coalesce(e.score, s.score) AS score, coalesce(s.ts, e.ts) AS ts,
       CASE WHEN e.ts IS NULL THEN 'kept' WHEN s.ts IS NULL THEN 'inserted' ELSE 'updated' END AS outcome
FROM standing s FULL JOIN latest e USING (uid, mid)"""

REPLAY_RATING_CHANGES = f"""WITH {CURRENT_RATINGS_CTE}, {REQUESTS_WITH_UID_CTE},
removals AS (FROM signed WHERE endpoint = 'remove_rating'),
fresh AS (
    SELECT uid, mid, arg_max({STARS_EXPR}, request_id) AS score, arg_min({EVENT_TIME_EXPR}, request_id) AS ts
    FROM signed s
    WHERE endpoint = 'rate' AND mid IS NOT NULL AND ui_score IS NOT NULL
      AND NOT EXISTS (FROM removals r WHERE r.uid = s.uid AND r.mid = s.mid AND r.request_id > s.request_id)
    GROUP BY uid, mid)
SELECT uid, mid, coalesce(f.score, s.score) AS score, coalesce(s.ts, f.ts) AS ts
FROM (FROM standing ANTI JOIN removals USING (uid, mid)) s FULL JOIN fresh f USING (uid, mid)"""

DELETE_RATINGS = f"""WITH {REQUESTS_WITH_UID_CTE}
SELECT * FROM ratings ANTI JOIN (FROM signed WHERE endpoint = 'remove_rating') USING (uid, mid)"""

TAG_SUBMISSION_JOB = f"""WITH {REQUESTS_WITH_UID_CTE},
added AS (SELECT mid, arg AS tag FROM signed WHERE endpoint = 'newtag' AND arg IS NOT NULL),
all_tags AS (SELECT mid, tag FROM movie_tags UNION ALL FROM added)
SELECT mid, tags, (SELECT count(*) FROM added WHERE added.mid = m.mid) AS new_rows, tag_rows
FROM ({tagged_movies_sql("all_tags")}) m"""

DELETE_TAGS = f"""WITH {REQUESTS_WITH_UID_CTE},
named AS (SELECT uid, mid, arg AS tag FROM signed WHERE endpoint = 'remove_tag'),
removed AS (FROM movie_tags SEMI JOIN named USING (uid, mid, tag)),
kept AS (FROM movie_tags ANTI JOIN named USING (uid, mid, tag))
SELECT mid, tags, (SELECT count(*) FROM removed WHERE removed.mid = m.mid) AS removed_rows, tag_rows
FROM ({tagged_movies_sql("kept")}) m"""

DELETE_MOVIES = "SELECT * FROM movies ANTI JOIN (FROM api_requests WHERE endpoint = 'remove_movie') USING (mid)"

ADD_PREFERENCES = """WITH
pieces AS (
    SELECT username, request_id,
           CASE WHEN regexp_full_match(arg, ',+') THEN []
                ELSE string_split(regexp_replace(arg, ',+$', ''), ',') END AS p
    FROM api_requests WHERE endpoint = 'pref' AND arg IS NOT NULL),
chosen AS (SELECT username, flatten(list(p ORDER BY request_id)) AS added FROM pieces GROUP BY username)
SELECT username, uid, is_first AND added IS NULL AS is_first,
       coalesce(pref_genres, []) || coalesce(added, []) AS pref_genres
FROM accounts LEFT JOIN chosen USING (username)"""

DELETE_USERS = f"""
SELECT username, uid, is_first, {EVENT_TIME_EXPR} AS ts, pref_genres
FROM accounts ANTI JOIN (FROM api_requests WHERE endpoint = 'remove_user') USING (username)"""
