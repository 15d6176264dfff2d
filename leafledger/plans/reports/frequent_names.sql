-- The normalized names on at least 0.2% of the named specimen and citation rows.
-- needs: normalize_taxon_names
SELECT name_normalized, count(*) AS approx_rows, (sum(count(*)) OVER ())::BIGINT AS n_total
FROM (SELECT species_raw FROM specimen_rows UNION ALL SELECT species_raw FROM citation_rows)
JOIN normalize_taxon_names USING (species_raw)
WHERE name_normalized <> '' GROUP BY name_normalized QUALIFY 500 * approx_rows >= n_total
