-- What each publication cites per family.
-- needs: clean_citations
SELECT source_file, source_sheet, family, count(*) AS n_citations,
       coalesce(sum(trunc(quantity)::BIGINT), 0)::BIGINT AS n_individuals,
       count(*) - count(quantity) AS n_without_quantity,
       count(DISTINCT [$species_key]) FILTER (reconcile_across_sources)
           + count(*) FILTER (parse_status = 'morphospecies') AS n_taxa
FROM clean_citations WHERE parse_status NOT IN ('total_row', 'unparseable') GROUP BY ALL
