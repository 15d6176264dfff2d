-- The tags that are recorded under several species.
-- needs: tagged_rows
SELECT tag AS registration_number, count(DISTINCT binomial) AS n_binomials,
       min(binomial) AS first_binomial, max(binomial) AS last_binomial,
       count(*) AS n_rows, count(DISTINCT source_file) AS n_files
FROM tagged_rows WHERE tag IS NOT NULL GROUP BY tag HAVING n_binomials > 1
