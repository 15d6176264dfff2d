-- The distinct substrates and remarks of every clean bryophyte, with their place in the cell.
-- needs: clean_bryophytes, substrate_legend
WITH lists AS (
    SELECT source_file, source_row, 'substrate' AS dimension, string_split(substrate, '+') AS items
    FROM clean_bryophytes
    UNION ALL
    SELECT source_file, source_row, 'remark', string_split(remarks, ';') FROM clean_bryophytes
), items AS (
    SELECT source_file, source_row, dimension,
           regexp_replace(unnest(items), $padding) AS item, generate_subscripts(items, 1) AS place
    FROM lists
)
SELECT source_file, source_row, dimension, coalesce(meaning, item) AS name, min(place) AS place
FROM items LEFT JOIN substrate_legend ON dimension = 'substrate' AND code = upper(item)
WHERE item <> '' GROUP BY ALL
