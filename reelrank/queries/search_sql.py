"""DuckDB reference SQL for the search queries."""

from reelrank.queries.shared_sql import (
    RANKING_CTES,
    REQUESTS_WITH_UID_CTE,
    top_k_sql,
    tagged_movies_sql,
)

_WORD_PATTERN = r"'[\p{L}\p{Nd}]+'"


def _index_ctes(documents_sql: str) -> str:
    return f"""texts AS (
    UNPIVOT (SELECT mid, name, descri, genres, actors, directors, tags FROM ({documents_sql}))
    ON COLUMNS(* EXCLUDE (mid)) INTO NAME field VALUE text),
tokens AS (SELECT mid, field, unnest(regexp_extract_all(lower(text), {_WORD_PATTERN})) AS term FROM texts),
fields AS (SELECT field, count(DISTINCT mid) AS n, count(*) / n AS avgdl FROM tokens GROUP BY field),
counts AS (
    SELECT field, term, mid, count(*)::INT AS tf, (sum(count(*)) OVER (PARTITION BY field, mid))::INT AS dl,
           count(*) OVER (PARTITION BY field, term) AS df
    FROM tokens GROUP BY field, term, mid),
postings AS (
    SELECT counts.*, ln(1 + (n - df + 0.5::DOUBLE) / (df + 0.5)) AS idf,
           idf * 2.2 * tf / (tf + 1.2 * (0.25 + 0.75 * dl / avgdl)) AS weight
    FROM counts JOIN fields USING (field))"""


_INDEX_CTES = _index_ctes(tagged_movies_sql("movie_tags"))

MORE_LIKE_THIS_CTES = f"""{_INDEX_CTES},
chosen AS (
    SELECT mid AS src_mid, field, term, count(*) OVER (PARTITION BY mid) AS k
    FROM ({top_k_sql("FROM postings WHERE tf >= 2 AND df >= 5", "mid", 25, score="tf * idf", ties="field, term")})),
sharing AS (
    SELECT src_mid, mid, sum(weight) AS score FROM chosen JOIN postings USING (field, term)
    WHERE mid <> src_mid GROUP BY src_mid, mid, k HAVING count(*) >= greatest(1, 3 * k // 10)),
alike AS ({top_k_sql("FROM sharing", "src_mid")})"""

SEARCH_CATALOG_PUBLISH = (
    f"SELECT * EXCLUDE (n_tags, tag_rows) FROM ({tagged_movies_sql('movie_tags')})"
)

SEARCH_INDEX_BUILD = f"WITH {_INDEX_CTES} SELECT * FROM postings"

SEARCH_INDEX_REFRESH = f"""WITH {REQUESTS_WITH_UID_CTE},
all_tags AS (SELECT mid, tag FROM movie_tags UNION ALL SELECT mid, arg FROM signed WHERE endpoint = 'newtag'),
remaining AS (
    FROM ({tagged_movies_sql("all_tags")}) ANTI JOIN (FROM api_requests WHERE endpoint = 'remove_movie') USING (mid)),
{_index_ctes("FROM remaining")}
SELECT field, term, count(DISTINCT mid) AS df, count(*) AS total_tf FROM tokens GROUP BY ALL"""

FULL_TEXT_SEARCH = f"""WITH {_INDEX_CTES},
asked AS (
    SELECT DISTINCT request_id, unnest(regexp_extract_all(lower(arg), {_WORD_PATTERN})) AS term
    FROM api_requests WHERE endpoint = 'search'),
sums AS (
    SELECT request_id, mid, field, sum(weight) AS score FROM asked JOIN postings USING (term)
    WHERE field IN ('name', 'descri') GROUP BY ALL)
SELECT request_id, rank, mid, score
FROM ({top_k_sql("SELECT request_id, mid, max(score) AS score FROM sums GROUP BY ALL", "request_id", 100)})"""

# DuckDB computes edit distance on bytes, so each pair's characters are first mapped to single bytes.
FUZZY_GENRE_SEARCH = f"""WITH {_INDEX_CTES},
asked AS (SELECT request_id, lower(arg) AS q FROM api_requests WHERE endpoint = 'genres' AND arg <> ''),
distances AS (
    SELECT request_id, q, term,
           levenshtein(array_to_string([chr((1 + strpos(term, c))::INT) FOR c IN string_split(q, '')], ''),
                       array_to_string([chr((1 + strpos(term, c))::INT) FOR c IN string_split(term, '')], '')) AS d
    FROM asked, (SELECT DISTINCT term FROM postings WHERE field = 'genres')),
matches AS (
    SELECT request_id, mid, max(weight * (1 - d / least(length(q), length(term)))) AS score
    FROM distances JOIN postings USING (term)
    WHERE field = 'genres' AND d <= CASE WHEN length(q) <= 2 THEN 0 WHEN length(q) <= 5 THEN 1 ELSE 2 END
    GROUP BY ALL)
SELECT request_id, rank, mid, score FROM ({top_k_sql("FROM matches", "request_id", 100)})"""

SEARCH_RESULT_CARDS = f"""WITH {RANKING_CTES}
SELECT request_id, rank, endpoint, mid, score, cards.* EXCLUDE (mid)
FROM (SELECT *, 'search' AS endpoint FROM ({FULL_TEXT_SEARCH}) UNION ALL SELECT *, 'genres' FROM ({FUZZY_GENRE_SEARCH}))
JOIN cards USING (mid)"""

MORE_LIKE_THIS = f"WITH {MORE_LIKE_THIS_CTES} SELECT src_mid, rank, mid, score FROM alike WHERE rank <= 6"
