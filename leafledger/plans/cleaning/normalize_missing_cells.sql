-- The descriptive cells of specimens, with blanks and filler words turned into null.
WITH squeezed AS (
    SELECT $position,
           list_count([family, sector, location_description, reproductive_status]) AS n_typed,
           trim(regexp_replace(COLUMNS('^(family|sector|location_description|reproductive_status)'),
                               '$space+', ' ', 'g'), ' ')
    FROM specimen_rows
), nulled AS (
    SELECT *, list_transform(
        [family, sector, location_description, reproductive_status],
        lambda cell: if(
            lower(cell) IN ('', 'n/a', '-', 'sem identificação', 'sem observações registradas'),
            NULL, cell)) AS cells
    FROM squeezed
)
SELECT $position, cells[1] AS family, cells[2] AS sector, cells[3] AS location_description,
       cells[4] AS reproductive_status, (n_typed - list_count(cells))::INTEGER AS n_nulled
FROM nulled
