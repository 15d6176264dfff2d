-- The species that each specimen file adds.
-- needs: parse_taxon_names
WITH held AS (
    SELECT source_file, genus || ' ' || epithet AS binomial,
           min(source_file) OVER (PARTITION BY binomial) AS first_file,
           max(source_file) OVER (PARTITION BY binomial) AS last_file
    FROM parse_taxon_names
), files AS (
    SELECT source_file, count(DISTINCT binomial) AS n_taxa,
           count(DISTINCT binomial) FILTER (first_file = source_file) AS n_new,
           count(DISTINCT binomial) FILTER (first_file = last_file) AS n_exclusive
    FROM held GROUP BY source_file
)
SELECT source_file, row_number() OVER (ORDER BY source_file) AS file_no, n_taxa, n_new, n_exclusive,
       (sum(n_new) OVER (ORDER BY source_file))::BIGINT AS n_cumulative
FROM files
