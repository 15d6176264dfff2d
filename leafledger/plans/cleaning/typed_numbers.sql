-- Each distinct cell of the numeric columns that is a plain, finite decimal, with its value.
WITH cells AS (
    SELECT quantity AS typed_number FROM citation_rows
    UNION SELECT replace(height, ',', '.') FROM bed_rows
    UNION SELECT unnest([sample, identification_status]) FROM bryophyte_rows
)
SELECT typed_number,
       regexp_replace(typed_number, $padding) AS digits,
       try_cast(digits AS DOUBLE) AS number
FROM cells
WHERE regexp_full_match(digits, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
  AND isfinite(number)
