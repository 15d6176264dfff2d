-- The stored occurrences that lack the one right detail row, per check.
WITH found AS (
    SELECT id, basis_of_record,
           id IN (SELECT id FROM stored_satellites WHERE subtype = 'bryophyte') AS is_moss,
           id IN (SELECT id FROM stored_satellites WHERE subtype = 'arboretum') AS is_tree
    FROM stored_occurrences
)
SELECT 'no_satellite' AS check_name, count(*) AS n_violations, min(id) AS first_id
FROM found WHERE NOT is_moss AND NOT is_tree
UNION ALL
SELECT 'both_satellites', count(*), min(id) FROM found WHERE is_moss AND is_tree
UNION ALL
SELECT 'wrong_satellite', count(*), min(id) FROM found
WHERE is_moss <> is_tree AND basis_of_record = if(is_moss, 'LivingSpecimen', 'PreservedSpecimen')
