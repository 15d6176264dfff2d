-- The codes that no legend explains.
WITH cells AS (
    SELECT 'phylum' AS legend, ['M', 'H'] AS known, phylum AS cell,
           source_file, '' AS source_sheet, source_row
    FROM bryophyte_rows
    UNION ALL
    SELECT 'substrate', ['RZ', 'S', 'TD', 'TV', 'A'], unnest(string_split(substrate, '+')),
           source_file, '', source_row
    FROM bryophyte_rows
    UNION ALL
    SELECT 'conservation_status', ['NE', 'LC', 'NT', 'VU', 'EN', 'NA'], conservation_status, $position
    FROM bed_rows
), unknown AS (
    SELECT DISTINCT legend, regexp_replace(cell, $padding) AS code, $position
    FROM cells WHERE code <> '' AND NOT list_contains(known, upper(code))
)
SELECT legend, code, count(*) AS n_rows, min(source_file) AS first_file,
       first(source_row ORDER BY $position) AS first_row
FROM unknown GROUP BY legend, code
