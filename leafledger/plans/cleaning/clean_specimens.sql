-- Specimens with parsed names and tags.
-- needs: name_parts, tag_parts
SELECT $position,
       nullif(nullif(regexp_replace(family, $padding), ''), '-') AS family,
       genus, clean_epithet AS epithet, infraspecific, author, identification_qualifier,
       name_raw, name_normalized, parse_status,
       regexp_replace(nullif(regexp_replace(sector, $padding), ''), '^([0-9]+)\.0\z', '\1') AS sector,
       nullif(regexp_replace(location_description, $padding), '') AS location_description,
       nullif(regexp_replace(reproductive_status, $padding), '') AS reproductive_status,
       tag AS registration_number,
       coalesce(regexp_replace(typed_tag, $padding), '') AS registration_number_raw,
       registration_status,
       genus IS NOT NULL AS reconcile_across_sources,
       'unparseable' IN (parse_status, registration_status) AS needs_review
FROM specimen_rows r
JOIN name_parts n ON r.species_raw IS NOT DISTINCT FROM n.species_raw
JOIN tag_parts ON r.registration_number IS NOT DISTINCT FROM typed_tag
