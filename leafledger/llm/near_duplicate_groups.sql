-- The smallest id that each document reaches by Jaccard links of 0.9 on three-word shingles.
WITH RECURSIVE sets AS (
    SELECT doc_id, list_distinct([
               array_to_string(words[i:i + 2], ' ')
               FOR i IN range(1, 1 + greatest(len(words) - 2, least(1, len(words))))]) AS shingles
    FROM (SELECT doc_id, regexp_extract_all(
                     translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                     '[^ \t-\r]+') AS words
          FROM documents)
), members AS (
    SELECT doc_id, len(shingles) AS n, unnest(shingles) AS shingle FROM sets
), links AS MATERIALIZED (
    SELECT a.doc_id AS a, b.doc_id AS b
    FROM members a JOIN members b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.n, b.n
    HAVING 100 * count(*) >= 90 * (a.n + b.n - count(*))
), reached (doc_id, other) AS (
    SELECT doc_id, doc_id FROM sets
    UNION SELECT doc_id, b FROM reached JOIN links ON other = a
)
SELECT doc_id, len(shingles) AS n_shingles, component_id
FROM sets JOIN (SELECT doc_id, min(other) AS component_id FROM reached GROUP BY doc_id) USING (doc_id)
