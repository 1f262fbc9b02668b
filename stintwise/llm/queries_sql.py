"""Brute-force (all-pairs) DuckDB reference implementations of the ``queries`` that can be expressed in SQL."""

BENCHMARK_CONTAMINATION = r"""
WITH texts AS (
    SELECT is_item, id, regexp_extract_all(lower(text), '[\pL\pM\pN]+') AS words
    FROM (SELECT TRUE AS is_item, item_id AS id, text FROM benchmark UNION SELECT FALSE, doc_id, text FROM documents)
),
widths AS (SELECT DISTINCT least(len(words), 5) AS width FROM texts WHERE is_item AND len(words) > 0),
shingles AS (
    SELECT is_item, id,
           unnest(list_distinct([array_to_string(words[i + 1:i + width], ' ') FOR i IN range(len(words) - width + 1)]))
               AS shingle
    FROM texts JOIN widths ON NOT is_item OR width = least(len(words), 5)
),
items AS (SELECT id AS item_id, shingle, count(*) OVER (PARTITION BY id) AS size FROM shingles WHERE is_item)
SELECT id AS doc_id, item_id, size::INTEGER AS item_shingles, count(*)::INTEGER AS shared_shingles,
       count(*) / size AS containment
FROM shingles JOIN items USING (shingle)
WHERE NOT is_item
GROUP BY id, item_id, size
HAVING 100 * count(*) >= 80 * size
"""

NEAR_DUPLICATE_GROUPS = r"""
WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
),
sets AS (
    SELECT doc_id,
           list_distinct([array_to_string(words[i + 1:i + 3], ' ') FOR i IN range(greatest(len(words) - 2, 1))])
               AS members
    FROM texts WHERE len(words) > 0
),
shingles AS (SELECT doc_id, len(members) AS size, unnest(members) AS shingle FROM sets),
links AS MATERIALIZED (
    SELECT a.doc_id, b.doc_id AS partner
    FROM shingles a JOIN shingles b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 85 * (a.size + b.size - count(*))
),
reached AS (
    SELECT doc_id, doc_id AS other FROM documents
    UNION
    SELECT reached.doc_id, partner FROM reached JOIN links ON links.doc_id = other
)
SELECT doc_id, coalesce(any_value(len(members)), 0) AS n_shingles, min(other) AS component_id,
       doc_id = min(other) AS kept
FROM reached LEFT JOIN sets USING (doc_id)
GROUP BY doc_id
"""
