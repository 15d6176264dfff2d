-- The sectors that hold trees of threatened species.
-- needs: clean_specimens, load_species_status
SELECT source_file, sector, count(*) AS n_specimens, count(taxon) AS n_threatened,
       count(DISTINCT taxon) AS n_threatened_taxa, count(taxon) / count(*) AS threatened_share
FROM clean_specimens
LEFT JOIN (SELECT DISTINCT genus, epithet, genus || ' ' || epithet AS taxon
           FROM load_species_status WHERE conservation_code IN ('VU', 'EN')) USING (genus, epithet)
GROUP BY source_file, sector HAVING count(taxon) > 0
