-- The phyla, families, genera and authors of the three sources, numbered by first appearance.
-- needs: rank_mentions
WITH entries AS (
    SELECT taxon_rank, name, parent_rank, parent_name,
           row_number() OVER (PARTITION BY taxon_rank ORDER BY min(mention_no)) AS id
    FROM rank_mentions GROUP BY taxon_rank, name, parent_rank, parent_name
)
SELECT taxon_rank, id, name, parent_name,
       (SELECT max(id) FROM entries p WHERE p.taxon_rank = e.parent_rank AND p.name = e.parent_name)
           AS id_parent
FROM entries e
