-- The groups of binomials that single edits connect.
-- needs: typed_binomials, one_byte_spellings
WITH RECURSIVE names AS (
    FROM typed_binomials JOIN one_byte_spellings USING (binomial)
), links AS MATERIALIZED (
    SELECT a.binomial AS one, b.binomial AS other
    FROM (SELECT *, length(spelling) + unnest([-1, 0, 1]) AS other_length FROM names) a
    JOIN names b ON other_length = length(b.spelling)
    WHERE levenshtein(a.spelling, b.spelling) = 1
), reached(binomial, member) AS (
    SELECT binomial, binomial FROM names
    UNION SELECT binomial, other FROM reached JOIN links ON one = member
)
SELECT r.binomial, own.n_rows, first(member ORDER BY m.n_rows DESC, member) AS preferred,
       count(*) AS cluster_size
FROM reached r JOIN names own USING (binomial) JOIN names m ON m.binomial = member
GROUP BY r.binomial, own.n_rows
