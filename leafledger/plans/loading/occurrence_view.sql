-- Every occurrence of the integrated store as one complete record.
-- needs: integrate_sources, reconcile_species, build_taxonomy, clean_bryophytes, clean_specimens
-- needs: bryophyte_dimensions, bryophyte_items
WITH lists AS (
    SELECT source_file, source_row,
           string_agg(name, '+' ORDER BY name) FILTER (dimension = 'substrate') AS substrates,
           string_agg(name, ';' ORDER BY name) FILTER (dimension = 'remark') AS remarks
    FROM bryophyte_items GROUP BY ALL
), details AS (
    SELECT source_file, source_row, life_form, i.name AS identification_status, plot,
           p.detail AS coordinate, sample::BIGINT AS sample, substrates, lists.remarks
    FROM clean_bryophytes
    LEFT JOIN lists USING (source_file, source_row)
    LEFT JOIN bryophyte_dimensions p ON p.dimension = 'plot' AND p.name = plot
    LEFT JOIN bryophyte_dimensions i
        ON i.dimension = 'identification_status' AND i.id = identification_status
    UNION ALL BY NAME
    SELECT $position, sector, reproductive_status, registration_number FROM clean_specimens
)
SELECT o.id, basis_of_record, p.name AS phylum, f.name AS family, $species_key,
       identification_qualifier, details.* EXCLUDE ($position)
FROM integrate_sources o
JOIN details ON origin_file = source_file AND origin_row = source_row
            AND origin_sheet IS NOT DISTINCT FROM source_sheet
LEFT JOIN reconcile_species s ON s.id = id_species
LEFT JOIN build_taxonomy f ON f.taxon_rank = 'family' AND f.id = id_family
LEFT JOIN build_taxonomy p ON p.taxon_rank = 'phylum' AND p.id = id_phylum
WHERE fact_table = 'occurrence'
