-- Every fact of the integrated store, with the ids of its taxa.
-- needs: single_source_facts, reconcile_species, build_taxonomy
SELECT if(source = 'citations', 'bibliographic_citation', 'occurrence') AS fact_table,
       row_number() OVER (PARTITION BY source = 'citations' ORDER BY source, f.id) AS id,
       s.id AS id_species, id_genus, g.id_parent AS id_family, m.id_parent AS id_phylum,
       CASE source WHEN 'bryophytes' THEN 'PreservedSpecimen'
                   WHEN 'specimens' THEN 'LivingSpecimen' END AS basis_of_record,
       qualifier AS identification_qualifier,
       source_file AS origin_file, source_sheet AS origin_sheet, source_row AS origin_row
FROM single_source_facts f
LEFT JOIN reconcile_species s ON species = [$species_key]
LEFT JOIN build_taxonomy g ON g.taxon_rank = 'genus' AND g.id = id_genus
LEFT JOIN build_taxonomy m ON m.taxon_rank = 'family' AND m.id = g.id_parent
