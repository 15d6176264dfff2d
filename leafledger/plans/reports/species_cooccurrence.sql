-- The pairs of bryophyte species that share two samples or more.
-- needs: plot_records
WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY binomial) AS n
    FROM (SELECT DISTINCT * FROM plot_records WHERE plot IS NOT NULL AND sample IS NOT NULL)
)
SELECT a.binomial AS binomial_a, b.binomial AS binomial_b, count(*) AS n_both, a.n AS n_a, b.n AS n_b,
       count(*) * (SELECT count(DISTINCT (source_file, plot, sample)) FROM members) / (a.n * b.n) AS lift
FROM members a JOIN members b USING (source_file, plot, sample)
WHERE a.binomial < b.binomial GROUP BY a.binomial, b.binomial, a.n, b.n HAVING count(*) > 1
