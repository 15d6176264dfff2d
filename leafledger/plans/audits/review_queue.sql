-- The flagged rows with their reasons and their cells as typed.
-- needs: clean_citations, clean_specimens, clean_bed_inventory
SELECT 'citations' AS source, $position,
       parse_status = 'unparseable' AS bad_name, c.quantity IS NULL AS bad_value,
       r.family AS typed_family, r.species_raw AS typed_name, r.quantity AS typed_value
FROM clean_citations c JOIN citation_rows r USING ($position) WHERE needs_review
UNION ALL
SELECT 'specimens', $position, parse_status = 'unparseable', registration_status = 'unparseable',
       r.family, r.species_raw, r.registration_number
FROM clean_specimens JOIN specimen_rows r USING ($position) WHERE needs_review
UNION ALL
SELECT 'bed', $position, c.species_raw IS NULL,
       height_m IS NULL AND NOT regexp_full_match(coalesce(height, ''), '$space*'),
       r.family, r.species_raw, height
FROM clean_bed_inventory c JOIN bed_rows r USING ($position) WHERE needs_review
