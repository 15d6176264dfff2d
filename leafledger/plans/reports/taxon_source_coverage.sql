-- The rows of each binomial per source.
-- needs: binomial_mentions
SELECT binomial, count(*) FILTER (source = 'bryophytes') AS n_bryophytes,
       count(*) FILTER (source = 'citations') AS n_citations,
       count(*) FILTER (source = 'specimens') AS n_specimens, count(DISTINCT source_file) AS n_files,
       CASE n_citations WHEN count(*) THEN 'cited_only' WHEN 0 THEN 'held_only' ELSE 'both' END
           AS coverage
FROM binomial_mentions GROUP BY binomial
