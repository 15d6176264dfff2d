-- The countries, states and free-text areas of each checklist species.
-- needs: name_parts
WITH items AS (
    SELECT $species_key,
           trim(regexp_replace(unnest(string_split(distribution, ',')), '$space+', ' ', 'g'), ' ')
               AS item
    FROM checklist_rows JOIN name_parts USING (species_raw) WHERE genus IS NOT NULL
), places AS (
    FROM gazetteer WHERE kind IN ('country', 'state')
    QUALIFY row_number() OVER (PARTITION BY lower(name) ORDER BY kind = 'state', place_id) = 1
)
SELECT DISTINCT $species_key, coalesce(kind, 'area') AS kind, coalesce(name, item) AS place_name,
       place_id, if(places.kind = 'country', place_id, country_id) AS country_id
FROM items LEFT JOIN places ON lower(name) = lower(item)
WHERE lower(item) NOT IN ('', 'na')
