-- The older database as flat records.
-- needs: classified_occurrences
SELECT o.id AS occurrence_id, basis_of_record,
       nullif(array_to_string([part FOR part IN [$species_key] IF part <> ''], ' '), '')
           AS scientific_name,
       family, genus, identification_qualifier,
       t.registration_number AS catalog_number, t.sector AS locality, b.plot
FROM classified_occurrences o
LEFT JOIN stored_satellites t ON t.subtype = 'arboretum' AND t.id = o.id
LEFT JOIN stored_satellites b ON b.subtype = 'bryophyte' AND b.id = o.id
