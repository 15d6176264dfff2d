-- The verdict on each binomial of specimens and citations, by its closest published names.
-- needs: typed_binomials, closest_published
SELECT binomial, n_rows, suggestion, distance, coalesce(n_candidates, 0) AS n_candidates,
       CASE WHEN distance = 0 THEN 'listed' WHEN distance IS NULL THEN 'unlisted'
            WHEN n_candidates = 1 THEN 'corrected' ELSE 'ambiguous' END AS verdict
FROM typed_binomials LEFT JOIN closest_published USING (binomial)
