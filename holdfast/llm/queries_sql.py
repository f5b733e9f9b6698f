"""DuckDB reference SQL that defines the expected results of the exact queries."""

_WORDS = r"regexp_extract_all(coalesce({}, ''), '[^\x20\x09-\x0D]+')"
_LOWER = "translate({}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

REPEATED_PASSAGES = f"""
WITH texts AS (SELECT doc_id, {_WORDS.format("text")} AS words FROM documents),
places AS (
    SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place, len(words) AS n_words
    FROM texts
),
windows AS (
    SELECT *, string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING
    ) AS phrase
    FROM places
),
judged AS (
    SELECT doc_id, place, word, place + 20 <= n_words
        AND row_number() OVER (PARTITION BY phrase ORDER BY doc_id, place) > 1 AS is_later
    FROM windows
),
marked AS (
    SELECT *, bool_or(is_later) OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN 19 PRECEDING AND CURRENT ROW
    ) AS is_removed
    FROM judged
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (is_removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT is_removed), ''))
        AS kept_sha256
FROM documents LEFT JOIN marked USING (doc_id)
GROUP BY doc_id
"""

NEAR_DUPLICATES = f"""
WITH RECURSIVE texts AS (
    SELECT doc_id, {_WORDS.format(_LOWER.format("text"))} AS words FROM documents
),
places AS (
    SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place, len(words) AS n_words
    FROM texts
),
shingles AS (
    SELECT DISTINCT doc_id, string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING
    ) AS shingle
    FROM places
    QUALIFY place = 0 OR place + 5 <= n_words
),
sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles
    FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
),
shared AS (
    SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS common
    FROM shingles x JOIN shingles y USING (shingle) GROUP BY ALL
),
links AS (
    SELECT a, b FROM shared JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * common >= 85 * (x.n_shingles + y.n_shingles - common)
),
reach AS (
    SELECT doc_id, doc_id AS other FROM sizes
    UNION SELECT doc_id, b FROM reach JOIN links ON other = a
)
SELECT doc_id, n_shingles, min(other) AS component_id, doc_id = min(other) AS kept
FROM sizes JOIN reach USING (doc_id)
GROUP BY doc_id, n_shingles
"""

URL_VERDICTS = f"""
WITH rules (verdict, rule_host, rule_path) AS (
    VALUES ('block', 'net', '/'), ('allow', 'example.net', '/en/'),
        ('block', 'example.com', '/de/'), ('allow', 'org', '/fr/')
),
parts AS (
    SELECT page_id, regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1) AS written,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
),
urls AS (SELECT row_number() OVER () AS row_no, *, {_LOWER.format("written")} AS host FROM parts)
SELECT page_id, host, path, rule_host || rule_path AS rule, coalesce(verdict, 'allow') AS verdict
FROM urls LEFT JOIN rules
    ON ends_with('.' || host, '.' || rule_host) AND starts_with(path, rule_path)
QUALIFY row_number() OVER (PARTITION BY row_no ORDER BY length(rule_host || rule_path) DESC) = 1
"""
