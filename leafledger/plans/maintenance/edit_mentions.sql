-- The clean rows of two loads in turn: the specimens, and then their latest edits.
-- needs: latest_edits, name_parts, tag_parts
WITH typed AS (
    SELECT 1 AS load_no, * FROM specimen_rows
    UNION ALL BY NAME
    SELECT 2 AS load_no, * FROM latest_edits
)
SELECT load_no, $position, genus, infraspecific, author, identification_qualifier, tag,
       row_number() OVER (ORDER BY load_no, $position) AS mention_no,
       nullif(nullif(regexp_replace(family, $padding), ''), '-') AS family,
       regexp_replace(nullif(regexp_replace(sector, $padding), ''), '^([0-9]+)\.0\z', '\1') AS sector,
       nullif(regexp_replace(location_description, $padding), '') AS location_description,
       nullif(regexp_replace(reproductive_status, $padding), '') AS reproductive_status,
       if(parse_status = 'morphospecies',
          format('{} [{}/{}#{}]', clean_epithet, $position), clean_epithet) AS own_epithet,
       if(coalesce(genus, own_epithet) IS NULL, NULL,
          [genus, own_epithet, infraspecific, author]) AS species
FROM typed t
JOIN name_parts n ON t.species_raw IS NOT DISTINCT FROM n.species_raw
JOIN tag_parts ON t.registration_number IS NOT DISTINCT FROM typed_tag
