-- The filler text in each text column of the older database.
WITH columns(table_name, column_name, cells) AS (
    SELECT 'stored_taxa', unnest(['taxon_rank', 'name', 'infraspecific']),
           unnest([list(taxon_rank), list(name), list(infraspecific)])
    FROM stored_taxa
    UNION ALL
    SELECT 'stored_occurrences',
           unnest(['basis_of_record', 'origin_file', 'origin_sheet', 'identification_qualifier']),
           unnest([list(basis_of_record), list(origin_file), list(origin_sheet),
                   list(identification_qualifier)])
    FROM stored_occurrences
    UNION ALL
    SELECT 'stored_satellites', unnest(['subtype', 'plot', 'sector', 'registration_number']),
           unnest([list(subtype), list(plot), list(sector), list(registration_number)])
    FROM stored_satellites
)
SELECT table_name, column_name, count(cell) AS n_filled,
       count(*) FILTER (lower(regexp_replace(cell, $padding))
           IN ('', 'n/a', '-', 'sem identificação', 'sem observações registradas')) AS n_placeholders
FROM (SELECT table_name, column_name, unnest(list_append(cells, NULL)) AS cell FROM columns)
GROUP BY ALL
