-- Garden-bed rows without placeholders, with their heights in metres.
-- needs: species_cells, typed_numbers
SELECT $position, c.family, c.species_raw, c.origin, c.phytogeographic_domain,
       c.conservation_status, c.registration_number, c.sector_location,
       if(number IN (15124, 15125), NULL, number) AS height_m,
       c.species_raw IS NULL OR (c.height IS NOT NULL AND height_m IS NULL) AS needs_review
FROM species_cells c
JOIN bed_rows r USING ($position)
LEFT JOIN typed_numbers ON replace(r.height, ',', '.') = typed_number
WHERE source_no = 0
