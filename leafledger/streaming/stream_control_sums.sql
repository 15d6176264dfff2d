-- Whether the last row of each citation sheet states the sum of the others.
-- needs: citation_sums
WITH marked AS (
    SELECT *, is_candidate AND source_row = max(source_row) OVER (PARTITION BY source_file, source_sheet)
                  AS is_closing
    FROM citation_sums
)
SELECT source_file, source_sheet, count(*) AS n_rows, max(source_row) AS last_row,
       max(number) FILTER (is_closing) AS stated_total,
       coalesce(sum(number) FILTER (NOT is_closing), 0) AS item_sum,
       CASE WHEN stated_total IS NULL THEN 'no_total'
            WHEN stated_total = item_sum THEN 'match'
            ELSE 'mismatch' END AS verdict
FROM marked GROUP BY source_file, source_sheet
