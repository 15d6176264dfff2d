-- The links of the older database that lead nowhere, per relation.
WITH relations(relation, child, parent) AS (
    VALUES ('family_phylum', 'family', 'phylum'), ('genus_family', 'genus', 'family'),
           ('species_genus', 'species', 'genus'), ('species_author', 'authored species', 'author'),
           ('occurrence_species', 'occurrence', 'species'),
           ('bryophyte_occurrence', 'bryophyte', 'occurrence'),
           ('arboretum_occurrence', 'arboretum', 'occurrence')
), links(child, link) AS (
    SELECT taxon_rank, id_parent FROM stored_taxa
    UNION ALL SELECT 'authored ' || taxon_rank, id_author FROM stored_taxa
    UNION ALL SELECT 'occurrence', id_species FROM stored_occurrences
    UNION ALL SELECT subtype, id FROM stored_satellites
), targets(owner, id) AS (
    SELECT taxon_rank, id FROM stored_taxa UNION SELECT 'occurrence', id FROM stored_occurrences
)
SELECT relation, count(link) AS n_checked, count(link) FILTER (id IS NULL) AS n_orphans,
       count(DISTINCT link) FILTER (id IS NULL) AS n_missing_ids,
       min(link) FILTER (id IS NULL) AS first_missing_id
FROM relations LEFT JOIN links USING (child) LEFT JOIN targets ON owner = parent AND id = link
GROUP BY relation
