-- Every species of the five sources after their names are corrected, with its facts, status and range.
-- needs: taxon_mentions, name_parts, closest_published, species_cells
WITH suggested AS (
    SELECT binomial, trim(regexp_replace(suggestion, '$space+', ' ', 'g'), ' ') AS name,
           regexp_extract(name, '^([A-ZÀ-Ý][a-zà-ÿ]+)(?: (?:cf|aff)\.?)? ([a-zà-ÿ×]+)', ['genus', 'epithet']) AS fix
    FROM closest_published WHERE distance > 0 AND n_candidates = 1
), fixes AS (
    FROM suggested WHERE fix.epithet <> '' AND name NOT IN (fix.genus || ' sp', fix.genus || ' sp.')
), typed AS (
    SELECT 1 AS source_no, $position, species_raw FROM citation_rows
    UNION ALL BY NAME SELECT 2 AS source_no, $position, species_raw FROM specimen_rows
    UNION ALL BY NAME SELECT * REPLACE (3 + source_no AS source_no, typed_name AS species_raw) FROM species_cells
        WHERE typed_name IN (SELECT species_raw FROM name_parts WHERE genus IS NOT NULL)
    UNION ALL BY NAME SELECT 3 AS source_no, $position, species_raw FROM bed_rows
        WHERE species_raw IN (SELECT species_raw FROM name_parts WHERE parse_status = 'morphospecies')
), mentions AS (
    SELECT *, row_number() OVER (ORDER BY source_no, $position) AS place
    FROM (
        SELECT typed.*, fix IS NOT NULL AS is_corrected,
               CASE parse_status
                    WHEN 'unparseable' THEN NULL
                    WHEN 'morphospecies' THEN [NULL, format('{} [{}/{}#{}]', clean_epithet, $position), NULL, NULL]
                    ELSE [coalesce(fix.genus, genus), coalesce(fix.epithet, epithet), infraspecific, author]
               END AS species
        FROM typed JOIN name_parts USING (species_raw) LEFT JOIN fixes USING (binomial)
        UNION ALL BY NAME SELECT 0 AS source_no, $position, species FROM taxon_mentions WHERE source = 'bryophytes')
    WHERE species IS NOT NULL
), places AS (
    FROM gazetteer WHERE kind IN ('country', 'state')
    QUALIFY row_number() OVER (PARTITION BY lower(name) ORDER BY kind = 'state', place_id) = 1
), ranges AS (
    SELECT species, count(DISTINCT name) FILTER (kind = 'country') AS n_countries,
           count(DISTINCT name) FILTER (kind = 'state') AS n_states,
           count(DISTINCT item) FILTER (kind IS NULL) AS n_areas
    FROM (SELECT species, trim(regexp_replace(unnest(string_split(distribution, ',')), '$space+', ' ', 'g'), ' ') AS item
          FROM mentions)
    LEFT JOIN places ON lower(name) = lower(item)
    WHERE lower(item) NOT IN ('', 'na') GROUP BY species
)
SELECT row_number() OVER (ORDER BY min(place)) AS id,
       species[1] AS genus, species[2] AS epithet, species[3] AS infraspecific, species[4] AS author,
       count(*) FILTER (source_no IN (0, 2, 3)) AS n_occurrences, count(*) FILTER (source_no = 1) AS n_citations,
       count(*) FILTER (is_corrected) AS n_corrected, arg_min(origin, place) AS origin,
       if(max(source_no) >= 3 AND species[1] IS NOT NULL,
          coalesce(arg_min(conservation_status, place), 'NA'), NULL) AS conservation_code,
       arg_min(CASE WHEN lower(endemism) IN ('sim', 's', 'endêmica') THEN true
                    WHEN lower(endemism) IN ('não', 'nao', 'n', 'não endêmica') THEN false END, place) AS is_endemic,
       len(list_distinct([
           biome FOR biome IN [
               regexp_replace(item, $padding) FOR item IN flatten(list(string_split(phytogeographic_domain, ',')))]
           IF lower(biome) NOT IN ('', 'na')])) AS n_domains,
       coalesce(max(n_countries), 0) AS n_countries, coalesce(max(n_states), 0) AS n_states,
       coalesce(max(n_areas), 0) AS n_areas
FROM mentions LEFT JOIN ranges USING (species) GROUP BY species
