-- The living trees in a store that holds only specimens.
-- needs: single_source_facts, clean_specimens
WITH trees AS (
    FROM single_source_facts JOIN clean_specimens USING ($position) WHERE source = 'specimens'
), sectors AS (
    SELECT sector, row_number() OVER (ORDER BY min(id)) AS id_sector
    FROM trees WHERE sector IS NOT NULL GROUP BY sector
), statuses AS (
    SELECT reproductive_status, row_number() OVER (ORDER BY min(id)) AS id_reproductive_status
    FROM trees WHERE reproductive_status IS NOT NULL GROUP BY reproductive_status
)
SELECT id, id_species, 'LivingSpecimen' AS basis_of_record,
       source_file AS origin_file, source_sheet AS origin_sheet, source_row AS origin_row,
       identification_qualifier, id_sector, id_reproductive_status,
       registration_number, location_description
FROM trees LEFT JOIN sectors USING (sector) LEFT JOIN statuses USING (reproductive_status)
