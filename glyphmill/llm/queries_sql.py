"""DuckDB equivalents of the corpus queries that can be expressed in SQL. Expects views named after the tables."""

_WORDS_SQL = r"""
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
"""

NEAR_DUPLICATE_GROUPS = f"""
WITH RECURSIVE texts AS ({_WORDS_SQL}),
sets AS (
    SELECT doc_id, list_distinct([
        array_to_string(words[first:first + 4], ' ')
        FOR first IN range(1, greatest(len(words) - 3, sign(len(words)) + 1))
    ]) AS shingles
    FROM texts
),
members AS (SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets),
links AS (
    SELECT a.doc_id AS a, b.doc_id AS b
    FROM members a JOIN members b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 75 * (a.size + b.size - count(*))
),
reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents UNION SELECT doc_id, b FROM reached JOIN links ON other = a
)
SELECT doc_id, len(shingles) AS n_shingles, component_id, doc_id = component_id AS kept
FROM sets JOIN (SELECT doc_id, min(other) AS component_id FROM reached GROUP BY doc_id) USING (doc_id)
"""
