-- The species of the three sources, numbered by first appearance.
-- needs: taxon_mentions, build_taxonomy
SELECT row_number() OVER (ORDER BY min(mention_no)) AS id, $species_key,
       (SELECT max(id) FROM build_taxonomy WHERE taxon_rank = 'genus' AND name = genus) AS id_genus,
       (SELECT max(id) FROM build_taxonomy WHERE taxon_rank = 'author' AND name = author) AS id_author,
       count(*) AS n_rows
FROM taxon_mentions WHERE species IS NOT NULL GROUP BY $species_key
