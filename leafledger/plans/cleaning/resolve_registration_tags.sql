-- The canonical tag of every specimen.
-- needs: tag_parts
SELECT $position, tag AS registration_number, registration_status
FROM specimen_rows r JOIN tag_parts ON r.registration_number IS NOT DISTINCT FROM typed_tag
