-- The closest published names of each typed binomial. Two edits spare one third of a name.
-- needs: name_parts, one_byte_spellings
WITH typed AS (
    SELECT *, length(spelling) // 3 AS third FROM one_byte_spellings SEMI JOIN name_parts USING (binomial)
), published AS (
    SELECT *, unnest(range(length(spelling) - 2, length(spelling) + 3)) AS typed_length
    FROM one_byte_spellings SEMI JOIN name_register USING (binomial)
), pairs AS (
    SELECT t.binomial, p.binomial AS candidate,
           if(contains(p.spelling, t.spelling[:third]) OR contains(p.spelling, t.spelling[third + 1:2 * third])
                  OR contains(p.spelling, t.spelling[2 * third + 1:]),
              levenshtein(t.spelling, p.spelling), 3) AS edits
    FROM typed t JOIN published p ON typed_length = length(t.spelling)
), closest AS (
    FROM pairs WHERE edits <= 2 QUALIFY edits = min(edits) OVER (PARTITION BY binomial)
)
SELECT binomial, min(candidate) AS suggestion, min(edits)::INTEGER AS distance, count(*) AS n_candidates
FROM closest GROUP BY binomial
