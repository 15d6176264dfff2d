-- Every mention of a phylum, family, genus or author, with the name of its parent.
-- needs: taxon_mentions
SELECT *
FROM (SELECT source, mention_no,
             unnest(['phylum', 'family', 'genus', 'author']) AS taxon_rank,
             unnest([phylum, family, genus, author]) AS name,
             unnest([NULL, 'phylum', 'family', NULL]) AS parent_rank,
             unnest([NULL, phylum, family, NULL]) AS parent_name
      FROM taxon_mentions)
WHERE name IS NOT NULL
