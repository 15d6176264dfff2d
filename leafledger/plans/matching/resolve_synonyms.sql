-- The accepted name of each specimen binomial, found one step at a time.
-- needs: parse_taxon_names
WITH RECURSIVE names AS (
    SELECT genus || ' ' || epithet AS binomial, count(*) AS n_rows
    FROM parse_taxon_names WHERE parse_status = 'ok' GROUP BY ALL
), walks(binomial, at_id, visited) AS (
    SELECT binomial, first(name_id ORDER BY accepted_id IS NOT NULL, name_id), []::BIGINT[]
    FROM names JOIN name_register USING (binomial) GROUP BY binomial
    UNION ALL
    SELECT w.binomial, accepted_id, list_append(visited, at_id)
    FROM walks w JOIN name_register ON name_id = at_id
    WHERE accepted_id IS NOT NULL AND NOT list_contains(visited, at_id)
), ends AS (
    FROM walks QUALIFY len(visited) = max(len(visited)) OVER (PARTITION BY binomial)
)
SELECT n.binomial, n_rows,
       CASE WHEN at_id IS NULL THEN 'unlisted' WHEN list_contains(visited, at_id) THEN 'cycle'
            WHEN name_id IS NULL THEN 'dangling' WHEN len(visited) = 0 THEN 'accepted'
            ELSE 'synonym' END AS resolution,
       name_id AS accepted_name_id, r.binomial AS accepted_binomial,
       if(name_id IS NULL, NULL, len(visited))::INTEGER AS n_steps
FROM names n LEFT JOIN ends USING (binomial)
LEFT JOIN name_register r ON name_id = at_id AND accepted_id IS NULL
