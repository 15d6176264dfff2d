-- Every citation's number, its family from its own sheet, or the one that would leak in.
-- needs: citation_sums
SELECT $position,
       row_number() OVER whole AS row_no,
       last_value(own_family IGNORE NULLS) OVER sheet AS family,
       max(source_row) FILTER (own_family IS NOT NULL) OVER sheet AS family_row,
       if(family IS NULL, last_value(own_family IGNORE NULLS) OVER whole, NULL) AS leaked_family
FROM citation_sums
WINDOW whole AS (ORDER BY $position ROWS UNBOUNDED PRECEDING),
       sheet AS (PARTITION BY source_file, source_sheet ORDER BY source_row ROWS UNBOUNDED PRECEDING)
