-- The values, null among them, that fill more than a hundredth of a staged column.
WITH staged AS (
    SELECT 'bryophytes' AS source, to_json(r) AS cells FROM bryophyte_rows r
    UNION ALL SELECT 'citations', to_json(r) FROM citation_rows r
    UNION ALL SELECT 'specimens', to_json(r) FROM specimen_rows r
), cells AS (
    SELECT source, unnest(json_keys(cells)) AS column_name, cells FROM staged
)
SELECT source, column_name, json_extract_string(cells, column_name) AS value, count(*) AS n_rows,
       (sum(count(*)) OVER (PARTITION BY source, column_name))::BIGINT AS n_all_rows
FROM cells WHERE column_name NOT IN ('source_sheet', 'source_row', 'loaded_at')
GROUP BY source, column_name, value
QUALIFY 100 * n_rows > n_all_rows
