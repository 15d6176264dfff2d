-- The specimens with the family, name and tag of their latest edits.
-- needs: latest_edits
SELECT $position,
       if(edit_id IS NULL, s.family, e.family) AS family,
       if(edit_id IS NULL, s.species_raw, e.species_raw) AS species_raw,
       if(edit_id IS NULL, s.registration_number, e.registration_number) AS registration_number,
       s.sector, s.location_description, s.reproductive_status,
       CASE WHEN edit_id IS NULL THEN 'kept' WHEN loaded_at IS NULL THEN 'inserted' ELSE 'updated' END
           AS outcome
FROM specimen_rows s FULL JOIN latest_edits e USING ($position)
