-- Every citation with its quantity and the sum of those above it in its sheet.
-- needs: typed_numbers
SELECT $position, species_raw, number,
       nullif(regexp_replace(family, $padding), '') AS own_family,
       number IS NOT NULL AND regexp_full_match(concat(family, species_raw), '$space*')
           AS is_candidate,
       coalesce(sum(number) OVER (PARTITION BY source_file, source_sheet ORDER BY source_row
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)
           AS expected_sum
FROM citation_rows LEFT JOIN typed_numbers ON quantity = typed_number
