-- The stored occurrences once the specimens are upserted into them.
-- needs: taxon_mentions, merged_species_keys
WITH matched AS (
    SELECT $position, mention_no, identification_qualifier, k.id AS id_species,
           (SELECT max(id) FROM stored_occurrences
            WHERE origin_file = source_file AND origin_sheet = source_sheet AND origin_row = source_row)
               AS stored_id
    FROM taxon_mentions m LEFT JOIN merged_species_keys k ON k.species = m.species AND is_chosen
    WHERE source = 'specimens'
), loaded AS (
    SELECT coalesce(stored_id, (SELECT coalesce(max(id), 0) FROM stored_occurrences)
                        + row_number() OVER (PARTITION BY stored_id ORDER BY mention_no)) AS id,
           id_species, 'LivingSpecimen' AS basis_of_record, source_file AS origin_file,
           source_sheet AS origin_sheet, source_row AS origin_row, identification_qualifier
    FROM matched
)
SELECT l.*,
       CASE WHEN s.id IS NULL THEN 'inserted'
            WHEN l.id_species IS DISTINCT FROM s.id_species
              OR l.basis_of_record IS DISTINCT FROM s.basis_of_record
              OR l.identification_qualifier IS DISTINCT FROM s.identification_qualifier THEN 'updated'
            ELSE 'unchanged' END AS outcome
FROM loaded l LEFT JOIN stored_occurrences s ON s.id = l.id
UNION ALL BY NAME
SELECT *, 'untouched' AS outcome FROM stored_occurrences ANTI JOIN loaded USING (id)
