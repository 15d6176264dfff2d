-- The row contents that edits removed from or added to each sheet.
-- needs: latest_edits
WITH before_edits AS (
    SELECT * EXCLUDE (source_row, loaded_at) FROM specimen_rows
), after_edits AS (
    SELECT * EXCLUDE (source_row, loaded_at) FROM specimen_rows ANTI JOIN latest_edits USING ($position)
    UNION ALL BY NAME
    SELECT * EXCLUDE (source_row, edit_id, edited_at, received_at) FROM latest_edits
)
SELECT *, 'removed' AS side, count(*) AS n_rows
FROM (FROM before_edits EXCEPT ALL FROM after_edits) GROUP BY ALL
UNION ALL
SELECT *, 'added', count(*) FROM (FROM after_edits EXCEPT ALL FROM before_edits) GROUP BY ALL
