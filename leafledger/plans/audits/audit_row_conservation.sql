-- The rows of each file, and of each source, in every layer.
-- needs: single_source_facts, rejected_rows
WITH layers(source, source_file, layer) AS (
    SELECT 'bryophytes', source_file, 'staged' FROM bryophyte_rows
    UNION ALL SELECT 'citations', source_file, 'staged' FROM citation_rows
    UNION ALL SELECT 'specimens', source_file, 'staged' FROM specimen_rows
    UNION ALL SELECT source, source_file, 'facts' FROM single_source_facts
    UNION ALL SELECT source, source_file, 'rejected' FROM rejected_rows
    UNION ALL SELECT unnest(['bryophytes', 'citations', 'specimens']), NULL, NULL
)
SELECT source, source_file, count(*) FILTER (layer = 'staged') AS n_staged, n_staged AS n_clean,
       count(*) FILTER (layer = 'facts') AS n_facts, count(*) FILTER (layer = 'rejected') AS n_rejected,
       n_staged > 0 AND n_staged = n_facts + n_rejected AS balanced
FROM layers GROUP BY source, ROLLUP (source_file)
HAVING source_file IS NOT NULL OR grouping(source_file) = 1
