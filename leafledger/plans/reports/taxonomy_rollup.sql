-- The stored occurrences and species at each rank.
-- needs: classified_occurrences
SELECT ['genus', 'family', 'phylum', 'all'][bit_count(grouping(phylum, family, genus)) + 1]
           AS rollup_level,
       phylum, family, genus, count(*) AS n_occurrences, count(DISTINCT id_species) AS n_species
FROM classified_occurrences GROUP BY ROLLUP (phylum, family, genus)
