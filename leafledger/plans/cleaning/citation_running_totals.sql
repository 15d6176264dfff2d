-- Every citation's quantity and the sum of those above it in its sheet.
-- needs: citation_sums
SELECT $position, species_raw, number AS quantity, expected_sum AS sum_above FROM citation_sums
