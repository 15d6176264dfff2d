-- Checklist rows without placeholders, with their endemism as a flag.
-- needs: species_cells
SELECT $position, c.family, c.species_raw, c.origin, c.phytogeographic_domain, c.conservation_status,
       CASE WHEN lower(c.endemism) IN ('sim', 's', 'endêmica') THEN true
            WHEN lower(c.endemism) IN ('não', 'nao', 'n', 'não endêmica') THEN false END AS is_endemic,
       r.distribution
FROM species_cells c JOIN checklist_rows r USING ($position)
WHERE source_no = 1
