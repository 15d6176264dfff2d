-- The collections in a store that holds only bryophytes.
-- needs: single_source_facts, clean_bryophytes, bryophyte_dimensions
SELECT f.id, id_species, 'PreservedSpecimen' AS basis_of_record,
       source_file AS origin_file, source_row AS origin_row, qualifier AS identification_qualifier,
       l.id AS id_life_form, s.id AS id_identification_status, p.id AS id_plot,
       sample::BIGINT AS sample
FROM single_source_facts f
JOIN clean_bryophytes USING (source_file, source_row)
LEFT JOIN bryophyte_dimensions l ON l.dimension = 'life_form' AND l.name = life_form
LEFT JOIN bryophyte_dimensions p ON p.dimension = 'plot' AND p.name = plot
LEFT JOIN bryophyte_dimensions s
    ON s.dimension = 'identification_status' AND s.id = identification_status
WHERE source = 'bryophytes'
