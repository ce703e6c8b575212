"""DuckDB reference SQL for the loading queries."""

from reelrank.queries.shared_sql import (
    STORED_TIME_EXPR,
    validate_fields_sql,
    tagged_movies_sql,
)

_LOAD_CTES = f"""movie_file AS ({validate_fields_sql("movie_lines", "line", "^", "movie")}),
rating_file AS ({validate_fields_sql("rating_lines", "line", ",", "rating")}),
tag_file AS ({validate_fields_sql("tag_lines", "line", ",", "tag")}),
movies AS (
    SELECT TRY_CAST(f[1] AS BIGINT) AS mid, f[2] AS name, f[3] AS descri, f[4] AS timelong, f[5] AS issue,
           f[6] AS shoot, f[7] AS language, f[8] AS genres, f[9] AS actors, f[10] AS directors
    FROM movie_file WHERE reason IS NULL QUALIFY row_number() OVER (PARTITION BY mid ORDER BY line DESC) = 1),
new_ratings AS (
    SELECT f[1]::BIGINT AS uid, f[2]::BIGINT AS mid, f[3]::DOUBLE AS score, make_timestamp(f[4]::BIGINT * 1000000) AS ts
    FROM rating_file WHERE reason IS NULL),
new_tags AS (
    SELECT f[1]::BIGINT AS uid, f[2]::BIGINT AS mid, f[3] AS tag, make_timestamp(f[4]::BIGINT * 1000000) AS ts
    FROM tag_file WHERE reason IS NULL)"""

LOAD_MOVIES = f"WITH {_LOAD_CTES} SELECT * FROM movies"

LOAD_RATINGS = f"WITH {_LOAD_CTES} SELECT * FROM new_ratings"

LOAD_TAGS = f"WITH {_LOAD_CTES} SELECT * FROM new_tags"

IMPORT_QUARANTINE = f"""WITH {_LOAD_CTES}
SELECT * FROM (
    SELECT 'movies' AS file, line, reason FROM movie_file
    UNION ALL SELECT 'ratings', line, reason FROM rating_file
    UNION ALL SELECT 'tags', line, reason FROM tag_file)
WHERE reason IS NOT NULL"""

DATA_LOADER_JOB = f"""WITH {_LOAD_CTES}
SELECT mid, name, genres, tags, coalesce(n, 0) AS rating_rows, tag_rows
FROM ({tagged_movies_sql("new_tags")}) LEFT JOIN (SELECT mid, count(*) AS n FROM new_ratings GROUP BY mid) USING (mid)"""

NORMALISE_STORED_RATINGS = f"""
SELECT uid, mid, score, {STORED_TIME_EXPR} AS ts, if(ts_raw >= 100000000000, 'online', 'import') AS origin,
       strftime(ts, '%Y%m')::INT AS yearmonth
FROM ratings"""

EXPORT_RATING_LOG_LINES = """
SELECT printf('MOVIE_RATING_PREFIX:%d|%d|%s|%d', uid, mid,
              if(round(score * 100) % 10 = 0, printf('%.1f', score), printf('%.2f', score)),
              floor(epoch(ts))::BIGINT) AS line
FROM rating_events"""
