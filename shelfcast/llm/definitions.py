"""DuckDB reference SQL for the reports in ``queries``. Used by tests to validate the jobs; not designed to scale."""

_LOWERCASE_TEXT_SQL = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_WHITESPACE_TOKENS_SQL = (
    rf"regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[^\x20\x09-\x0D]+')"
)
_ALPHANUMERIC_TOKENS_SQL = (
    rf"regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)

NEAR_DUPLICATE_CLASSES_SQL = f"""
WITH RECURSIVE
worded AS (SELECT doc_id, {_WHITESPACE_TOKENS_SQL} AS words FROM documents),
placed AS (SELECT doc_id, len(words) AS n, unnest(words) AS word, unnest(range(len(words))) AS place FROM worded),
shingles AS (
    SELECT DISTINCT doc_id, shingle
    FROM (
        SELECT *, string_agg(word, ' ') OVER (
            PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING
        ) AS shingle
        FROM placed
    )
    WHERE place = 0 OR place + 5 <= n
),
sizes AS (SELECT doc_id, count(*) AS n_shingles FROM shingles GROUP BY doc_id),
links AS (
    SELECT one, other
    FROM (
        SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS shared
        FROM shingles a JOIN shingles b USING (shingle)
        GROUP BY ALL
    )
    JOIN sizes a ON a.doc_id = one
    JOIN sizes b ON b.doc_id = other
    WHERE 100 * shared >= 75 * (a.n_shingles + b.n_shingles - shared)
),
reach(doc_id, reached) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT doc_id, other FROM reach JOIN links ON one = reached
)
SELECT doc_id, coalesce(n_shingles, 0) AS n_shingles, min(reached) AS component_id, doc_id = min(reached) AS kept
FROM reach LEFT JOIN sizes USING (doc_id)
GROUP BY doc_id, n_shingles
"""

BENCHMARK_CONTAMINATION_SQL = f"""
WITH
worded AS (SELECT doc_id, {_ALPHANUMERIC_TOKENS_SQL} AS words FROM documents),
items AS (SELECT item_id, {_ALPHANUMERIC_TOKENS_SQL} AS words FROM benchmark),
windows AS (
    SELECT item_id, words[start + 1 : start + 13] AS phrase
    FROM (SELECT *, unnest(range(greatest(len(words) - 12, 1))) AS start FROM items WHERE len(words) > 0)
),
runs AS (
    SELECT doc_id, place, list(word) OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING
    ) AS run
    FROM (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM worded)
),
hits AS (
    SELECT doc_id, item_id::VARCHAR AS item, unnest(range(place, place + len(phrase))) AS place
    FROM (SELECT doc_id, place, run[:width] AS phrase FROM runs, (SELECT DISTINCT len(phrase) AS width FROM windows))
    JOIN windows USING (phrase)
)
SELECT
    doc_id,
    n_words,
    count(DISTINCT place) AS n_hit,
    count(DISTINCT item) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
    n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM (SELECT doc_id, len(words) AS n_words FROM worded) LEFT JOIN hits USING (doc_id)
GROUP BY doc_id, n_words
"""
