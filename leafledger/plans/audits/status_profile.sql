-- The clean rows of each source by parse status and review flag.
-- needs: clean_bryophytes, clean_citations, clean_specimens
SELECT source, parse_status, needs_review, count(*) AS n_rows, count(*) - count(author) AS n_null_author
FROM (SELECT 'bryophytes' AS source, * FROM clean_bryophytes
      UNION ALL BY NAME SELECT 'citations' AS source, * FROM clean_citations
      UNION ALL BY NAME SELECT 'specimens' AS source, * FROM clean_specimens)
GROUP BY ALL
