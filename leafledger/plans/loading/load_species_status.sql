-- What bed rows, then checklist rows, first say about each species, and all its biomes.
-- needs: species_cells, name_parts
WITH statements AS (
    SELECT $species_key, origin, conservation_status,
           row_number() OVER (ORDER BY source_no, $position) AS place,
           CASE WHEN lower(endemism) IN ('sim', 's', 'endêmica') THEN true
                WHEN lower(endemism) IN ('não', 'nao', 'n', 'não endêmica') THEN false END AS endemic,
           [regexp_replace(item, $padding) FOR item IN string_split(phytogeographic_domain, ',')]
               AS biomes
    FROM species_cells JOIN name_parts n ON typed_name = n.species_raw
    WHERE genus IS NOT NULL
)
SELECT $species_key,
       arg_min(origin, place) AS origin,
       coalesce(arg_min(conservation_status, place), 'NA') AS conservation_code,
       arg_min(endemic, place) AS is_endemic,
       nullif(array_to_string(list_sort(list_distinct(
           [biome FOR biome IN flatten(list(biomes)) IF lower(biome) NOT IN ('', 'na')])), ','), '')
           AS domains
FROM statements GROUP BY $species_key
