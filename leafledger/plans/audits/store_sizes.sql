-- The rows of each final table after the bryophyte load, and after all three loads.
-- needs: rank_mentions, single_source_facts, bryophyte_dimensions, bryophyte_bridges, load_specimens
WITH entries(table_name, is_early) AS (
    SELECT taxon_rank, bool_or(source = 'bryophytes') FROM rank_mentions
    GROUP BY taxon_rank, name, parent_name
    UNION ALL
    SELECT 'species', bool_or(source = 'bryophytes') FROM single_source_facts
    WHERE species IS NOT NULL GROUP BY species
    UNION ALL
    SELECT unnest(CASE source WHEN 'bryophytes' THEN ['occurrence', 'occurrence_bryophyte']
                              WHEN 'specimens' THEN ['occurrence', 'occurrence_arboretum']
                              ELSE ['bibliographic_citation'] END), source = 'bryophytes'
    FROM single_source_facts
    UNION ALL SELECT dimension, true FROM bryophyte_dimensions
    UNION ALL SELECT bridge, true FROM bryophyte_bridges
    UNION ALL SELECT 'sector', false FROM load_specimens WHERE id_sector > 0 GROUP BY id_sector
    UNION ALL
    SELECT 'reproductive_status', false FROM load_specimens WHERE id_reproductive_status > 0
    GROUP BY id_reproductive_status
    UNION ALL
    SELECT unnest(['phylum', 'family', 'genus', 'author', 'species', 'life_form', 'plot', 'substrate',
                   'remark', 'sector', 'reproductive_status', 'occurrence', 'occurrence_bryophyte',
                   'occurrence_arboretum', 'occurrence_substrate', 'occurrence_remark',
                   'bibliographic_citation']), NULL
)
SELECT table_name, count(*) FILTER (is_early) AS n_early, count(is_early) AS n_rows
FROM entries GROUP BY table_name
