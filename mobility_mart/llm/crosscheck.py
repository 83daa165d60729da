"""Brute-force DuckDB reference queries for validating corpus jobs on small tables."""

_LOWERCASE_TEXT_SQL = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

EXACT_DUPLICATE_GROUPS = f"""
WITH lowered AS (SELECT doc_id, {_LOWERCASE_TEXT_SQL} AS text FROM documents)
SELECT doc_id,
       max(doc_id) OVER equal AS keep_id,
       count(*) OVER equal AS group_size,
       row_number() OVER (PARTITION BY text ORDER BY doc_id DESC NULLS LAST) = 1 AS kept,
       sha256(text) AS text_sha256
FROM lowered
WINDOW equal AS (PARTITION BY text)
"""

NEAR_DUPLICATE_GROUPS = rf"""
WITH RECURSIVE
split AS (
    SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[^\x20\x09-\x0D]+') AS words FROM documents
),
shingles AS (
    SELECT DISTINCT doc_id, unnest(
        [array_to_string(words[i:i + 2], ' ') FOR i IN range(1, greatest(len(words) - 1, 2))]
    ) AS shingle
    FROM split
    WHERE len(words) > 0
),
sizes AS (SELECT doc_id, count(*) AS n_shingles FROM shingles GROUP BY doc_id),
sized AS (SELECT * FROM shingles JOIN sizes USING (doc_id)),
links AS (
    SELECT one.doc_id, other.doc_id AS neighbour
    FROM sized AS one JOIN sized AS other USING (shingle)
    GROUP BY one.doc_id, other.doc_id, one.n_shingles, other.n_shingles
    HAVING 100 * count(*) >= 85 * (one.n_shingles + other.n_shingles - count(*))
),
reach AS (
    SELECT doc_id, doc_id AS reached FROM documents
    UNION
    SELECT reach.doc_id, links.neighbour FROM reach JOIN links ON links.doc_id = reach.reached
)
SELECT doc_id,
       coalesce(n_shingles, 0) AS n_shingles,
       min(reached) AS component_id,
       doc_id = min(reached) AS kept
FROM reach LEFT JOIN sizes USING (doc_id)
GROUP BY doc_id, sizes.n_shingles
"""
