-- The stored species and those that the specimens add; is_chosen marks the id a key resolves to.
-- needs: taxon_mentions
WITH kept AS (
    SELECT s.id, [g.name, s.name, s.infraspecific, a.name] AS species
    FROM stored_taxa s
    LEFT JOIN stored_taxa g ON g.taxon_rank = 'genus' AND g.id = s.id_parent
    LEFT JOIN stored_taxa a ON a.taxon_rank = 'author' AND a.id = s.id_author
    WHERE s.taxon_rank = 'species'
)
SELECT *, false AS is_new, id = max(id) OVER (PARTITION BY species) AS is_chosen FROM kept
UNION ALL
SELECT (SELECT coalesce(max(id), 0) FROM kept) + row_number() OVER (ORDER BY min(mention_no)),
       species, true, true
FROM taxon_mentions ANTI JOIN kept USING (species)
WHERE source = 'specimens' AND species IS NOT NULL GROUP BY species
