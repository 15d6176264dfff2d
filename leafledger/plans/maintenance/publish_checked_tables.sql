-- The verdict on each origin file, and the rows published from it.
WITH judged AS (
    SELECT origin_file,
           (id_species IS NOT NULL
               AND id_species NOT IN (SELECT id FROM stored_taxa WHERE taxon_rank = 'species'))
           OR (SELECT count(*) FROM stored_satellites s WHERE s.id = o.id) <> 1
           OR (origin_file IS NOT NULL AND origin_row IS NOT NULL
               AND count(*) OVER (PARTITION BY origin_file, coalesce(origin_sheet, ''), origin_row) > 1)
               AS is_bad
    FROM stored_occurrences o
)
SELECT origin_file, count(*) AS n_occurrences, count(*) FILTER (is_bad) AS n_bad,
       n_bad = 0 AS published,
       if(published, n_occurrences, 0) AS n_published_occurrences,
       if(published, n_occurrences, 0) AS n_published_satellites
FROM judged GROUP BY origin_file
