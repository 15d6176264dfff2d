-- The bryophytes that have a binomial, with their plot and sample.
-- needs: clean_bryophytes, split_epithets
SELECT source_file, plot, sample, genus || ' ' || e.epithet AS binomial
FROM clean_bryophytes JOIN split_epithets e USING (source_file, source_row)
WHERE binomial IS NOT NULL
