-- Specimen and garden-bed rows with their binomial and their canonical tag.
-- needs: name_parts, tag_parts
SELECT source, $position, binomial, tag, registration_status, squeezed
FROM (SELECT 'specimens' AS source, * FROM specimen_rows
      UNION ALL BY NAME SELECT 'bed' AS source, * FROM bed_rows) r
JOIN name_parts n ON r.species_raw IS NOT DISTINCT FROM n.species_raw
JOIN tag_parts ON registration_number = typed_tag
