-- The unidentified trees and the qualifiers that only the database, or only the sheets, have.
-- needs: parse_taxon_names, split_epithets
WITH typed(check_name, origin_file, origin_sheet, origin_row, identification_qualifier) AS (
    SELECT 'unidentified', $position, NULL FROM parse_taxon_names
    WHERE parse_status = 'unparseable' AND source_file IN (SELECT origin_file FROM stored_occurrences)
    UNION ALL
    SELECT 'qualifier', source_file, NULL, source_row, identification_qualifier FROM split_epithets
    WHERE identification_qualifier IS NOT NULL
      AND source_file IN (SELECT origin_file FROM stored_occurrences)
), kept AS (
    SELECT 'unidentified', origin_file, origin_sheet, origin_row, NULL FROM stored_occurrences
    WHERE id_species IS NULL AND origin_file IN (SELECT source_file FROM specimen_rows)
    UNION ALL
    SELECT 'qualifier', origin_file, NULL, origin_row, identification_qualifier FROM stored_occurrences
    WHERE basis_of_record = 'PreservedSpecimen' AND identification_qualifier IS NOT NULL
      AND origin_file IN (SELECT source_file FROM bryophyte_rows)
)
SELECT *, 'clean_only' AS side FROM (FROM typed EXCEPT FROM kept)
UNION ALL
SELECT *, 'stored_only' FROM (FROM kept EXCEPT FROM typed)
