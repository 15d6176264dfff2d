-- Every specimen's name, respelt where it has exactly one close published match.
-- needs: name_parts, correct_taxon_names
WITH matched AS (
    SELECT $position, r.species_raw AS typed_name, identification_qualifier, name_normalized,
           string_split(suggestion, ' ') AS words,
           regexp_extract(name_normalized, '^[^ ]+( (cf|aff)\.?)? [a-zà-ÿ×]+') AS head
    FROM specimen_rows r
    JOIN name_parts n ON r.species_raw IS NOT DISTINCT FROM n.species_raw
    LEFT JOIN correct_taxon_names c ON c.binomial = n.binomial AND verdict = 'corrected'
)
SELECT $position, typed_name,
       if(words IS NULL, typed_name,
          array_to_string([words[1], identification_qualifier] || words[2:], ' ')
              || name_normalized[length(head) + 1:]) AS species_raw
FROM matched
