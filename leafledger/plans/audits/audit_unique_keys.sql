-- The repeated keys of the older database, per check.
WITH keys(check_name, n) AS (
    SELECT 'taxon_id', count(*) FROM stored_taxa GROUP BY taxon_rank, id
    UNION ALL
    SELECT 'species_key', count(*) FROM stored_taxa WHERE taxon_rank = 'species'
    GROUP BY id_parent, name, infraspecific, id_author
    UNION ALL
    SELECT 'author_name', count(*) FROM stored_taxa WHERE taxon_rank = 'author' GROUP BY name
    UNION ALL
    SELECT 'occurrence_id', count(*) FROM stored_occurrences GROUP BY id
    UNION ALL
    SELECT 'occurrence_origin', count(*) FROM stored_occurrences
    WHERE origin_file IS NOT NULL AND origin_row IS NOT NULL
    GROUP BY origin_file, coalesce(origin_sheet, ''), origin_row
    UNION ALL
    SELECT 'satellite_id', count(*) FROM stored_satellites GROUP BY id, subtype
    UNION ALL
    SELECT unnest(['taxon_id', 'species_key', 'author_name', 'occurrence_id', 'occurrence_origin',
                   'satellite_id']), 0
)
SELECT check_name, sum(n)::BIGINT AS n_checked, count(*) FILTER (n > 1) AS n_repeated_keys,
       n_checked - count(*) FILTER (n > 0) AS n_extra_rows
FROM keys GROUP BY check_name
