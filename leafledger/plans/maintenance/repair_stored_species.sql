-- Each stored species with its repaired key, the id kept for that key, and its occurrences then.
WITH stripped AS (
    SELECT s.id, g.name AS genus, s.infraspecific, a.name AS author,
           regexp_replace(s.name, $padding) AS typed,
           regexp_replace(typed, '^((cf|aff)\.?($space+|\z))+', '') AS rest,
           if(lower(rest) IN ('sp', 'sp.', '', 'n/a', '-', 'sem identificação', 'sem observações registradas'),
              NULL, rest) AS epithet
    FROM stored_taxa s
    LEFT JOIN stored_taxa g ON g.taxon_rank = 'genus' AND g.id = s.id_parent
    LEFT JOIN stored_taxa a ON a.taxon_rank = 'author' AND a.id = s.id_author
    WHERE s.taxon_rank = 'species'
), merged AS (
    SELECT *, if(coalesce(genus, epithet) IS NULL, NULL, max(id) OVER (PARTITION BY $species_key)) AS kept_id
    FROM stripped
), counts AS (
    SELECT kept_id AS id, count(*) AS n_occurrences,
           count(*) FILTER (typed <> rest OR lower(regexp_replace(identification_qualifier, $padding))
               NOT IN ('', 'n/a', '-', 'sem identificação', 'sem observações registradas')) AS n_qualified
    FROM stored_occurrences JOIN merged ON merged.id = id_species GROUP BY kept_id
)
SELECT id, kept_id, $species_key,
       coalesce(n_occurrences, 0) AS n_occurrences, coalesce(n_qualified, 0) AS n_qualified
FROM merged LEFT JOIN counts USING (id)
