"""DuckDB reference SQL for the queries on the supplied model and on genre features."""

from reelrank.queries.shared_sql import (
    AVERAGES_CTE,
    LATEST_EVENTS_CTE,
    PREDICTIONS_CTE,
    SIMILARITY_CTES,
    top_k_sql,
)

PREDICT_RATINGS = """
SELECT uid, mid, score, list_dot_product(u.features::DOUBLE[], m.features::DOUBLE[]) AS prediction
FROM ratings JOIN user_factors u USING (uid) JOIN movie_factors m USING (mid)"""

MODEL_RMSE = f"""
SELECT count(*) AS n_scored, (SELECT count(*) FROM ratings) - count(*) AS n_dropped,
       sqrt(avg((score - prediction) ** 2)) AS rmse
FROM ({PREDICT_RATINGS})"""

_POSITIVE_PREDICTIONS = "FROM predictions WHERE round(score, 6) > 0"
_UNSEEN_PREDICTIONS = (
    f"FROM ({_POSITIVE_PREDICTIONS}) ANTI JOIN ratings USING (uid, mid)"
)

USER_RECOMMENDATIONS = f"WITH {PREDICTIONS_CTE} SELECT uid, rank, mid, score FROM ({top_k_sql(_POSITIVE_PREDICTIONS, 'uid', 20)})"

USER_RECOMMENDATIONS_UNSEEN = f"WITH {PREDICTIONS_CTE} SELECT uid, rank, mid, score FROM ({top_k_sql(_UNSEEN_PREDICTIONS, 'uid', 20)})"

RECOMMENDATION_HIT_RATE = f"""WITH {PREDICTIONS_CTE}, {LATEST_EVENTS_CTE}, {AVERAGES_CTE},
liked AS (
    SELECT uid, mid FROM latest SEMI JOIN user_factors USING (uid) ANTI JOIN ratings USING (uid, mid) WHERE score > 3),
unrated AS (FROM (FROM (SELECT DISTINCT uid FROM liked) CROSS JOIN averages) ANTI JOIN ratings USING (uid, mid)),
lists AS (
    SELECT 'model' AS method, uid, mid, rank FROM ({top_k_sql(_UNSEEN_PREDICTIONS, "uid", 20)})
    UNION ALL SELECT 'popular', uid, mid, rank FROM ({top_k_sql("FROM unrated", "uid", 20, score="n")}))
SELECT method, count(DISTINCT uid) AS n_users, count(uid) AS n_liked, count(rank) AS n_hits,
       count(DISTINCT uid) FILTER (rank IS NOT NULL) / nullif(n_users, 0) AS hit_rate,
       n_hits / nullif(n_liked, 0) AS recall
FROM (VALUES ('model'), ('popular')) AS methods(method) LEFT JOIN liked ON true LEFT JOIN lists USING (method, uid, mid)
GROUP BY method"""

MOVIE_SIMILARITY = f"WITH {SIMILARITY_CTES} SELECT src_mid, mid, score, rank FROM sims"

GENRE_TFIDF = r"""
SELECT mid, term, count(*)::INT AS tf, count(*) OVER (PARTITION BY term) AS df,
       tf * ln(((SELECT count(*) FROM movies) + 1) / (df + 1)) AS weight
FROM (SELECT mid, unnest(regexp_split_to_array(lower(genres), '[| \t\n\x0B\f\r]')) AS term FROM movies)
WHERE term <> '' GROUP BY mid, term"""

CONTENT_SIMILARITY_EXACT_TERMS = f"""WITH
unit AS (
    SELECT mid, term, weight / sqrt(sum(weight ** 2) OVER (PARTITION BY mid)) AS w
    FROM ({GENRE_TFIDF}) WHERE weight > 0),
cosines AS (
    SELECT a.mid AS src_mid, b.mid, sum(a.w * b.w) AS score
    FROM unit a JOIN unit b USING (term) WHERE a.mid <> b.mid GROUP BY ALL)
SELECT src_mid, rank, mid, score FROM ({top_k_sql("FROM cosines WHERE round(score, 6) > 0.6", "src_mid", 20)})"""
