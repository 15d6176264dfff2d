-- What a cast to integers would make of each numeric column.
-- needs: typed_numbers
WITH cells AS (
    SELECT unnest(['sample', 'identification_status']) AS column_name,
           unnest([sample, identification_status]) AS typed_number, $position, '' AS sheet_order
    FROM bryophyte_rows
    UNION ALL SELECT 'quantity', quantity, $position, source_sheet FROM citation_rows
), judged AS (
    SELECT *, row_number() OVER (ORDER BY source_file, sheet_order, source_row) AS place,
           if(regexp_full_match(digits, '[+-]?[0-9]+'), try_cast(digits AS BIGINT), NULL) AS whole,
           CASE WHEN abs(number) < 0.1 THEN 0
                WHEN abs(number) < 1e19 THEN try_cast(try_cast(digits AS DECIMAL(38, 0)) AS BIGINT) END AS rounded,
           CASE WHEN regexp_full_match(coalesce(typed_number, ''), '$space*') THEN 'blank'
                WHEN whole IS NOT NULL THEN 'whole'
                WHEN rounded IS NOT NULL THEN 'rounded'
                ELSE 'refused' END AS outcome
    FROM cells LEFT JOIN typed_numbers USING (typed_number)
), every AS (
    SELECT column_name, unnest(['blank', 'whole', 'rounded', 'refused']) AS outcome
    FROM (SELECT unnest(['sample', 'identification_status', 'quantity']) AS column_name)
)
SELECT column_name, outcome, count(place) AS n_cells, sum(rounded)::DECIMAL(38, 0) AS value_sum,
       arg_min(source_file, place) AS first_file, arg_min(source_sheet, place) AS first_sheet,
       arg_min(source_row, place) AS first_row
FROM every LEFT JOIN judged USING (column_name, outcome) GROUP BY ALL
