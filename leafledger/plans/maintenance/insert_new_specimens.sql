-- The first edit to arrive for each position that is not staged.
SELECT $position, edit_id, family, species_raw, registration_number, sector,
       location_description, reproductive_status
FROM specimen_edits ANTI JOIN specimen_rows USING ($position)
QUALIFY row_number() OVER (PARTITION BY $position ORDER BY received_at, edit_id) = 1
