"""DuckDB reference SQL for the statistics queries."""

from reelrank.queries.shared_sql import (
    AVERAGES_CTE,
    RANKING_CTES,
    LATEST_EVENTS_CTE,
    GENRE_MEMBERSHIP_CTE,
    MONTHLY_STATS_CTE,
    top_k_sql,
)

STATISTICS_JOB = f"""WITH {RANKING_CTES}
SELECT 'count' AS stat, 'all' AS bucket, mid, n, NULL::DOUBLE AS score, NULL::INT AS rank FROM averages
UNION ALL SELECT 'monthly', yearmonth::VARCHAR, mid, n, NULL, NULL FROM monthly
UNION ALL SELECT 'average', 'all', mid, NULL, avg_score, NULL FROM averages
UNION ALL SELECT 'genre_top', genre, mid, NULL, score, rank FROM genre_top"""

STATISTICS_INCREMENTAL_REFRESH = f"""WITH {AVERAGES_CTE}, {LATEST_EVENTS_CTE},
merged AS (SELECT mid, score FROM ratings ANTI JOIN latest USING (uid, mid) UNION ALL SELECT mid, score FROM latest)
SELECT mid, coalesce(n, 0) AS n_before, avg_score AS avg_before, n_after, avg_after
FROM (SELECT mid, count(*) AS n_after, avg(score) AS avg_after FROM merged GROUP BY mid)
LEFT JOIN averages USING (mid)"""

AVERAGE_RATINGS = f"WITH {AVERAGES_CTE} SELECT * FROM averages"

MONTHLY_RATING_COUNTS = (
    f"WITH {MONTHLY_STATS_CTE} SELECT yearmonth, mid, n FROM monthly"
)

GENRE_MEMBERSHIP = f"WITH {GENRE_MEMBERSHIP_CTE} SELECT * FROM membership"

GENRE_TOP_MOVIES = f"WITH {RANKING_CTES} SELECT genre, rank, mid, score FROM genre_top"

GENRE_TOP_LISTS = f"""WITH {RANKING_CTES}
SELECT genre, list(struct_pack(mid, score) ORDER BY rank) AS recs FROM genre_top GROUP BY genre"""

HOT_MOVIES_FEED = f"WITH {RANKING_CTES} SELECT hot.*, name, avg_score FROM hot JOIN cards USING (mid) WHERE rank <= 100"

MOST_RATED_FEED = f"""WITH {RANKING_CTES}
SELECT most_rated.*, name, genres, avg_score FROM most_rated JOIN cards USING (mid) WHERE rank <= 100"""

NEW_MOVIES_FEED = f"WITH {RANKING_CTES} SELECT newest.*, name, avg_score FROM newest JOIN cards USING (mid) WHERE rank <= 100"

MONTHLY_TOP_MOVIES = f"""WITH {MONTHLY_STATS_CTE}
SELECT yearmonth, rank, mid, n, avg_score FROM ({top_k_sql("FROM monthly", "yearmonth", 100, score="n")})"""

USER_RATING_HISTOGRAM = """
SELECT uid, bucket::INT AS bucket, coalesce(n, 0) AS n
FROM (SELECT uid FROM ratings UNION SELECT uid FROM accounts) CROSS JOIN range(1, 11) AS buckets(bucket)
LEFT JOIN (SELECT uid, round(score * 2) AS bucket, count(*) AS n FROM ratings GROUP BY ALL) USING (uid, bucket)"""

RATING_MATRIX_PROFILE = """
SELECT count(*) AS n_rows, count(DISTINCT uid) AS n_users, count(DISTINCT mid) AS n_movies,
       count(DISTINCT (uid, mid)) AS n_pairs,
       (SELECT count(*) FROM (SELECT 1 FROM ratings GROUP BY uid, mid HAVING count(*) > 1)) AS repeated_pairs,
       count(*) FILTER (score NOT BETWEEN 0.5 AND 5 OR score * 2 <> floor(score * 2)) AS odd_scores,
       (SELECT count(*) FROM ratings ANTI JOIN movies USING (mid)) AS uncatalogued_rows,
       (SELECT coalesce(max(n), 0) FROM (SELECT count(*) AS n FROM ratings GROUP BY uid)) AS max_user_rows,
       (SELECT coalesce(max(n), 0) FROM (SELECT count(*) AS n FROM ratings GROUP BY mid)) AS max_movie_rows
FROM ratings"""
