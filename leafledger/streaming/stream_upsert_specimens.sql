-- The clean specimens once every position holds its latest edit.
-- needs: latest_edits, name_parts, tag_parts
SELECT $position, edit_id, nullif(nullif(regexp_replace(family, $padding), ''), '-') AS family,
       genus, clean_epithet AS epithet, parse_status, tag AS registration_number,
       regexp_replace(nullif(regexp_replace(sector, $padding), ''), '^([0-9]+)\.0\z', '\1') AS sector,
       'unparseable' IN (parse_status, registration_status) AS needs_review
FROM (FROM specimen_rows ANTI JOIN latest_edits USING ($position) UNION ALL BY NAME FROM latest_edits) r
JOIN name_parts n ON r.species_raw IS NOT DISTINCT FROM n.species_raw
JOIN tag_parts ON r.registration_number IS NOT DISTINCT FROM typed_tag
