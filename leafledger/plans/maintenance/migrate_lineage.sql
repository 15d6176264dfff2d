-- The stored occurrences with their lineage ids, and their origins as read back through them.
WITH judged AS (
    SELECT *,
           CASE WHEN origin_file IS NULL OR origin_row IS NULL THEN 'no_origin'
                WHEN id = min(id) OVER (PARTITION BY origin_file, nullif(origin_sheet, ''), origin_row)
                    THEN 'linked'
                ELSE 'duplicate' END AS lineage_status
    FROM stored_occurrences
)
SELECT id, id_species, row_number() OVER (ORDER BY id) AS id_lineage, lineage_status,
       origin_file, nullif(origin_sheet, '') AS origin_sheet, origin_row
FROM judged WHERE lineage_status = 'linked'
UNION ALL BY NAME
SELECT id, id_species, lineage_status FROM judged WHERE lineage_status <> 'linked'
