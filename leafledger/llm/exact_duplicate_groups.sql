-- Documents that are equal but for white space; the longest stays, then the smallest id.
SELECT doc_id,
       first(doc_id) OVER (PARTITION BY bare ORDER BY length(text) DESC, doc_id) AS keep_id,
       count(*) OVER (PARTITION BY bare) AS group_size,
       doc_id = keep_id AS kept,
       sha256(bare) AS text_sha256
FROM (SELECT doc_id, coalesce(text, '') AS text FROM documents),
     LATERAL (SELECT regexp_replace(text, '[ \t-\r]', '', 'g') AS bare)
