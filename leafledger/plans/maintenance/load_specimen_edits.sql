-- The trees of a store that took the specimens and then their latest edits.
-- needs: edit_mentions
WITH mentions AS (
    FROM edit_mentions
), families AS (
    SELECT family, row_number() OVER (ORDER BY min(mention_no)) AS id_family
    FROM mentions WHERE family IS NOT NULL GROUP BY family
), genera AS (
    FROM (
        SELECT genus, id_family, row_number() OVER (ORDER BY min(mention_no)) AS id_genus
        FROM mentions LEFT JOIN families USING (family)
        WHERE genus IS NOT NULL GROUP BY genus, id_family
    ) QUALIFY id_genus = max(id_genus) OVER (PARTITION BY genus)
), species_ids AS (
    SELECT species, row_number() OVER (ORDER BY min(mention_no)) AS id_species
    FROM mentions WHERE species IS NOT NULL GROUP BY species
), sectors AS (
    SELECT sector, row_number() OVER (ORDER BY min(mention_no)) AS id_sector
    FROM mentions WHERE sector IS NOT NULL GROUP BY sector
), trees AS (
    SELECT row_number() OVER (ORDER BY min(m.mention_no)) AS id, max(m.mention_no) AS mention_no
    FROM mentions m GROUP BY $position
)
SELECT id, id_species, id_genus, id_family, identification_qualifier,
       source_file AS origin_file, source_sheet AS origin_sheet, source_row AS origin_row,
       id_sector, tag AS registration_number
FROM trees
JOIN mentions USING (mention_no)
LEFT JOIN species_ids USING (species)
LEFT JOIN genera USING (genus)
LEFT JOIN sectors USING (sector)
