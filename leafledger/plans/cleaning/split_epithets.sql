-- The bare epithet and the qualifier of every bryophyte.
WITH steps AS (
    SELECT source_file, source_row,
           regexp_replace(epithet, $padding) AS typed,
           split_part(typed, '.', 1) AS initial,
           regexp_matches(typed, '^(cf|aff)\.?($space|\z)')
               OR initial IN ('', typed) OR regexp_matches(initial, '$space') AS has_no_genus,
           regexp_replace(if(has_no_genus, typed, typed[length(initial) + 2:]), $padding) AS bare,
           regexp_extract(bare, '^(cf|aff)\.?($space|\z)', 1) AS qualifier,
           regexp_replace(bare, '^(cf|aff)\.?($space+|\z)', '') AS rest
    FROM bryophyte_rows
)
SELECT source_file, source_row,
       if(rest IN ('', 'sp', 'sp.'), NULL, rest) AS epithet,
       nullif(qualifier, '') || '.' AS identification_qualifier
FROM steps
