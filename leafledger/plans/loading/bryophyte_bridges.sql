-- The pairs that link loaded collections to their substrates and remarks.
-- needs: single_source_facts, bryophyte_items, bryophyte_dimensions
SELECT 'occurrence_' || dimension AS bridge, f.id AS id_occurrence, d.id AS id_value
FROM single_source_facts f
JOIN bryophyte_items USING (source_file, source_row)
JOIN bryophyte_dimensions d USING (dimension, name)
WHERE source = 'bryophytes'
