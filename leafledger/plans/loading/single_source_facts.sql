-- The facts of each source, with the ids they get when it is loaded alone.
-- needs: taxon_mentions
WITH species_ids AS (
    SELECT source, species,
           row_number() OVER (PARTITION BY source ORDER BY min(mention_no)) AS id_species
    FROM taxon_mentions WHERE species IS NOT NULL GROUP BY source, species
)
SELECT source, $position, species, id_species, identification_qualifier AS qualifier,
       row_number() OVER (PARTITION BY source ORDER BY mention_no) AS id
FROM taxon_mentions LEFT JOIN species_ids USING (source, species)
WHERE species IS NOT NULL OR source = 'specimens'
