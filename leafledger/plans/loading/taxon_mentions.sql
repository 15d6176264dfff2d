-- The taxon of every row that the three loads see, numbered in load order.
-- needs: clean_bryophytes, split_epithets, decode_bryophyte_codes, clean_citations, clean_specimens
WITH trees AS (
    SELECT 'citations' AS source, * FROM clean_citations WHERE parse_status <> 'total_row'
    UNION ALL BY NAME SELECT 'specimens' AS source, * FROM clean_specimens
), mentions AS (
    SELECT 'bryophytes' AS source, source_file, NULL AS source_sheet, source_row,
           phylum_name AS phylum, family, genus, e.epithet, NULL AS infraspecific, author,
           identification_qualifier
    FROM clean_bryophytes
    JOIN split_epithets e USING (source_file, source_row)
    JOIN decode_bryophyte_codes USING (source_file, source_row)
    UNION ALL
    SELECT source, $position, NULL, family, genus,
           if(parse_status = 'morphospecies', format('{} [{}/{}#{}]', epithet, $position), epithet),
           infraspecific, author, identification_qualifier
    FROM trees
)
SELECT *,
       row_number() OVER (ORDER BY source, $position) AS mention_no,
       if(coalesce(genus, epithet) IS NULL, NULL, [$species_key]) AS species
FROM mentions
