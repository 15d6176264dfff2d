-- The verdict on every possible total, and on every sheet without one.
-- needs: citation_sums
SELECT $position, number AS found_sum, expected_sum,
       CASE WHEN number IS NULL THEN 'no_total'
            WHEN number = expected_sum THEN 'match'
            ELSE 'mismatch' END AS verdict
FROM (SELECT DISTINCT source_file, source_sheet FROM citation_rows)
LEFT JOIN (FROM citation_sums WHERE is_candidate) USING (source_file, source_sheet)
