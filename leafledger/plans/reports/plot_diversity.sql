-- The richness and Shannon index of each plot.
-- needs: plot_records
WITH shares AS (
    SELECT *, count(*) OVER (PARTITION BY source_file, plot, binomial) AS n,
           count(*) OVER (PARTITION BY source_file, plot) AS total
    FROM plot_records
)
SELECT source_file, plot, count(*) AS n_records, count(DISTINCT sample) AS n_samples,
       count(DISTINCT binomial) AS richness, count(*) FILTER (n = 1) AS n_singletons,
       avg(ln(total / n)) AS shannon
FROM shares GROUP BY source_file, plot
