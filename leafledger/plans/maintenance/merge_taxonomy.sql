-- The stored phyla, families, genera and authors, followed by those that the specimens add.
-- needs: rank_mentions
WITH kept AS (
    SELECT t.taxon_rank, t.id, t.name, p.taxon_rank AS parent_rank, p.name AS parent_name
    FROM stored_taxa t
    LEFT JOIN stored_taxa p ON p.id = t.id_parent
        AND p.taxon_rank = CASE t.taxon_rank WHEN 'family' THEN 'phylum' WHEN 'genus' THEN 'family' END
    WHERE t.taxon_rank IN ('phylum', 'family', 'genus', 'author')
), seen AS (
    SELECT taxon_rank, name, parent_rank, parent_name, min(mention_no) AS first_no
    FROM rank_mentions WHERE source = 'specimens' GROUP BY ALL
), entries AS (
    SELECT *, false AS is_new FROM kept
    UNION ALL
    SELECT taxon_rank,
           (SELECT coalesce(max(id), 0) FROM kept WHERE kept.taxon_rank = seen.taxon_rank)
               + row_number() OVER (PARTITION BY taxon_rank ORDER BY first_no),
           name, parent_rank, parent_name, true
    FROM seen ANTI JOIN kept k
        ON [k.taxon_rank, k.name, k.parent_name] = [seen.taxon_rank, seen.name, seen.parent_name]
)
SELECT taxon_rank, id, name,
       (SELECT max(id) FROM entries p WHERE p.taxon_rank = e.parent_rank AND p.name = e.parent_name)
           AS id_parent,
       is_new
FROM entries e
