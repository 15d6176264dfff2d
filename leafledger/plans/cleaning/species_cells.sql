-- The cleaned cells that bed rows (source 0) and checklist rows (source 1) share.
WITH typed AS (
    SELECT 0 AS source_no, * FROM bed_rows
    UNION ALL BY NAME SELECT 1 AS source_no, * FROM checklist_rows
), tidy AS (
    SELECT source_no, $position, species_raw AS typed_name,
           nullif(regexp_replace(COLUMNS(* EXCLUDE (source_no, $position, loaded_at)), $padding), '')
    FROM typed
)
SELECT * REPLACE (
    if(family IN ('na', 'NA', 'sem id', 'SEM ID'), NULL, family) AS family,
    if(species_raw IN ('na', 'NA', 'sem id', 'SEM ID'), NULL, species_raw) AS species_raw,
    CASE WHEN lower(origin) IN ('na', 'sem id') THEN NULL
         WHEN lower(origin) IN ('exótico', 'exótica') THEN 'Exótica'
         ELSE origin END AS origin,
    if(lower(phytogeographic_domain) IN ('na', 'sem id'), NULL, phytogeographic_domain)
        AS phytogeographic_domain,
    upper(conservation_status) AS conservation_status
)
FROM tidy
