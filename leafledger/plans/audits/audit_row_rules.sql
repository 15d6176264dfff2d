-- The rows in scope of each rule, and those that break it.
-- needs: clean_citations, clean_specimens
WITH species AS (
    FROM stored_taxa WHERE taxon_rank = 'species' AND name IS NOT NULL
), mosses AS (
    FROM stored_occurrences WHERE basis_of_record = 'PreservedSpecimen'
), clean AS (
    FROM clean_citations UNION ALL BY NAME FROM clean_specimens
)
SELECT 'epithet_not_sp' AS rule_name, count(*) AS n_checked,
       count(*) FILTER (lower(regexp_replace(name, $padding)) IN ('sp', 'sp.')) AS n_violations
FROM species
UNION ALL
SELECT 'epithet_without_qualifier', count(*),
       count(*) FILTER (regexp_matches(name, '^(cf|aff)\.?($space|\z)'))
FROM species
UNION ALL SELECT 'bryophyte_has_no_sheet', count(*), count(origin_sheet) FROM mosses
UNION ALL SELECT 'bryophyte_has_species', count(*), count(*) - count(id_species) FROM mosses
UNION ALL
SELECT 'status_known', count(*), count(*) - count(*) FILTER (
           parse_status IN ('ok', 'genus_only', 'morphospecies', 'unparseable', 'total_row'))
FROM clean
UNION ALL
SELECT 'unparseable_flagged', count(*), count(*) FILTER (needs_review IS NOT TRUE)
FROM clean WHERE parse_status = 'unparseable'
UNION ALL
SELECT 'total_not_flagged', count(*), count(*) FILTER (needs_review IS NOT FALSE)
FROM clean WHERE parse_status = 'total_row'
