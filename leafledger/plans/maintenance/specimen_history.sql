-- Every version of each specimen's name, tag and sector.
WITH states AS (
    FROM specimen_rows UNION BY NAME FROM specimen_edits
), versions AS (
    FROM states
    QUALIFY [species_raw, registration_number, sector] IS DISTINCT FROM
            lag([species_raw, registration_number, sector])
                OVER (PARTITION BY $position ORDER BY edited_at NULLS FIRST, edit_id)
)
SELECT $position, (row_number() OVER timeline)::INTEGER AS version_no,
       species_raw, registration_number, sector,
       edited_at AS valid_from, lead(edited_at) OVER timeline AS valid_to
FROM versions WINDOW timeline AS (PARTITION BY $position ORDER BY edited_at NULLS FIRST, edit_id)
