"""Brute-force reference implementations of the :mod:`reelrank.llm.queries` queries expressible in plain DuckDB SQL."""

_LOWERED = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_NUMBERED = "numbered AS MATERIALIZED (SELECT row_number() OVER () AS row, doc_id, text FROM documents)"

REPEATED_LINES = rf"""
WITH {_NUMBERED},
split AS (SELECT row, doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM numbered),
lines AS (SELECT row, doc_id, unnest(parts) AS text, generate_subscripts(parts, 1) AS place FROM split),
keyed AS (SELECT *, regexp_replace({_LOWERED}, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g') AS key FROM lines),
repeated AS (
    SELECT key, max(doc_id) AS keeper FROM (SELECT DISTINCT key, doc_id FROM keyed WHERE length(key) >= 20)
    GROUP BY key HAVING count(*) >= 3),
judged AS (
    SELECT *, keeper IS NOT NULL AND doc_id IS DISTINCT FROM keeper AS dropped
    FROM keyed LEFT JOIN repeated USING (key))
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
       sha256(coalesce(string_agg(text, chr(10) ORDER BY place) FILTER (NOT dropped), '')) AS kept_sha256
FROM judged GROUP BY row, doc_id
"""

NEAR_DUPLICATE_COMPONENTS = rf"""
WITH RECURSIVE {_NUMBERED},
split AS (SELECT row, regexp_extract_all({_LOWERED}, '[^\x20\x09-\x0D]+') AS parts FROM numbered),
words AS (SELECT row, len(parts) AS n, unnest(parts) AS word, generate_subscripts(parts, 1) AS place FROM split),
shingles AS MATERIALIZED (
    SELECT DISTINCT row, concat_ws(' ', word, lead(word) OVER onward, lead(word, 2) OVER onward) AS shingle
    FROM words WINDOW onward AS (PARTITION BY row ORDER BY place) QUALIFY place <= greatest(n - 2, 1)),
sizes AS (SELECT row, count(*) AS size FROM shingles GROUP BY row),
shared AS (SELECT a.row AS a, b.row AS b, count(*) AS n FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL),
links AS MATERIALIZED (
    SELECT a, b FROM shared JOIN sizes x ON x.row = a JOIN sizes y ON y.row = b
    WHERE 100 * n >= 85 * (x.size + y.size - n)),
reached(row, other) AS (SELECT row, row FROM numbered UNION SELECT row, b FROM reached JOIN links ON a = other),
components AS (SELECT r.row, min(doc_id) AS component_id FROM reached r JOIN numbered n ON n.row = other GROUP BY ALL)
SELECT doc_id, coalesce(size, 0) AS n_shingles, component_id, doc_id IS NOT DISTINCT FROM component_id AS kept
FROM numbered JOIN components USING (row) LEFT JOIN sizes USING (row)
"""

_WORDS = rf"regexp_extract_all({_LOWERED}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"

BENCHMARK_CONTAMINATION = f"""
WITH {_NUMBERED},
items AS (SELECT item_id::VARCHAR AS item_id, {_WORDS} AS parts, least(len(parts), 13) AS size FROM benchmark),
windows AS MATERIALIZED (
    SELECT DISTINCT item_id, size, parts[start : start + size - 1] AS run
    FROM (SELECT *, unnest(generate_series(1, len(parts) - size + 1)) AS start FROM items WHERE size > 0)),
split AS MATERIALIZED (SELECT row, doc_id, {_WORDS} AS parts FROM numbered),
words AS (SELECT row, unnest(parts) AS word, generate_subscripts(parts, 1) AS place FROM split),
ahead AS (
    SELECT *, list(word) OVER (PARTITION BY row ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING) AS next
    FROM words),
runs AS (SELECT row, place, next[1 : size] AS run FROM ahead, (SELECT DISTINCT size FROM windows)),
hits AS (SELECT row, item_id, unnest(range(place, place + size)) AS hit FROM runs JOIN windows USING (run)),
totals AS (
    SELECT row, count(DISTINCT hit) AS hit, count(DISTINCT item_id) AS items,
           string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS ids
    FROM hits GROUP BY row)
SELECT doc_id, len(parts) AS n_words, coalesce(hit, 0) AS n_hit, coalesce(items, 0) AS n_items,
       sha256(coalesce(ids, '')) AS items_sha256, n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM split LEFT JOIN totals USING (row)
"""
