-- The binomials of specimens and citations, with their number of rows.
-- needs: name_parts
SELECT binomial, count(*) AS n_rows
FROM (SELECT species_raw FROM specimen_rows UNION ALL SELECT species_raw FROM citation_rows)
JOIN name_parts USING (species_raw)
WHERE binomial IS NOT NULL GROUP BY binomial
