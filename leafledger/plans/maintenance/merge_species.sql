-- The stored and added species with their links, and the specimens that resolve to each.
-- needs: merged_species_keys, merge_taxonomy, taxon_mentions
SELECT id,
       (SELECT max(id) FROM merge_taxonomy WHERE taxon_rank = 'genus' AND name = species[1])
           AS id_genus,
       (SELECT max(id) FROM merge_taxonomy WHERE taxon_rank = 'author' AND name = species[4])
           AS id_author,
       species[2] AS epithet, species[3] AS infraspecific, is_new,
       if(is_chosen, coalesce(n, 0), 0) AS n_rows
FROM merged_species_keys
LEFT JOIN (SELECT species, count(*) AS n FROM taxon_mentions WHERE source = 'specimens' GROUP BY ALL)
    USING (species)
