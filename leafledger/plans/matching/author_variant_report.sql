-- The taxa that have several author spellings.
-- needs: reconcile_species
SELECT genus, epithet, infraspecific, count(*) AS n_spellings,
       string_agg(author, '|' ORDER BY author) AS authors, sum(n_rows)::BIGINT AS n_rows,
       first(author ORDER BY n_rows DESC, author) AS commonest_author,
       count(DISTINCT regexp_replace(author, '[^\p{L}\p{N}]', '', 'g')) = 1 AS only_punctuation
FROM reconcile_species WHERE author IS NOT NULL
GROUP BY genus, epithet, infraspecific HAVING count(*) > 1
