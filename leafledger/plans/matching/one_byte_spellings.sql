-- Typed and published binomials with one byte per character, since levenshtein() counts bytes.
-- needs: name_parts
WITH names AS (
    SELECT binomial FROM name_parts WHERE binomial IS NOT NULL UNION SELECT binomial FROM name_register
), alphabet AS (
    SELECT letter, chr((row_number() OVER (ORDER BY letter))::INTEGER) AS byte
    FROM (SELECT DISTINCT unnest(regexp_extract_all(binomial, '(?s).')) AS letter FROM names)
)
SELECT binomial,
       translate(binomial, (SELECT string_agg(letter, '' ORDER BY letter) FROM alphabet),
                           (SELECT string_agg(byte, '' ORDER BY letter) FROM alphabet)) AS spelling
FROM names
