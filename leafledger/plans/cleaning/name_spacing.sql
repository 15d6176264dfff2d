-- Each distinct tree name that was typed in a sheet or in an edit, with its repaired spacing.
WITH typed AS (
    SELECT species_raw FROM citation_rows
    UNION SELECT species_raw FROM specimen_rows
    UNION SELECT species_raw FROM specimen_edits
    UNION SELECT species_raw FROM bed_rows
    UNION SELECT species_raw FROM checklist_rows
), steps AS (
    SELECT species_raw,
           trim(regexp_replace(coalesce(species_raw, ''), '$space+', ' ', 'g'), ' ') AS squeezed,
           replace(replace(squeezed, '( ', '('), ' )', ')') AS closed
    FROM typed
)
SELECT species_raw, regexp_replace(closed, '([A-Za-zÀ-ÿ]\.) ?- ?', '\1-', 'g') AS name_normalized
FROM steps
