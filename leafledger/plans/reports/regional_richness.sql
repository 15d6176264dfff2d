-- The checklist species of each country.
-- needs: load_species_checklist
WITH countries AS (
    SELECT place_id AS country_id, name AS country FROM gazetteer WHERE kind = 'country'
), found AS (
    SELECT country_id, kind, place_id, genus || ' ' || epithet AS taxon,
           count(DISTINCT country_id) OVER (PARTITION BY genus, epithet) AS n_countries
    FROM load_species_checklist SEMI JOIN countries USING (country_id) WHERE epithet IS NOT NULL
)
SELECT country_id, country, count(DISTINCT taxon) AS n_species,
       count(DISTINCT taxon) FILTER (n_countries = 1) AS n_exclusive,
       count(DISTINCT place_id) FILTER (kind = 'state') AS n_states
FROM countries LEFT JOIN found USING (country_id) GROUP BY ALL
