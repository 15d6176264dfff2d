-- Citations with their family filled down, their name parsed and their totals marked.
-- needs: citation_sums, name_parts
SELECT $position,
       last_value(own_family IGNORE NULLS) OVER (ORDER BY $position ROWS UNBOUNDED PRECEDING)
           AS family,
       genus, clean_epithet AS epithet, infraspecific, author, identification_qualifier,
       number AS quantity, name_raw, name_normalized,
       if(is_candidate AND number = expected_sum, 'total_row', n.parse_status) AS parse_status,
       genus IS NOT NULL AS reconcile_across_sources,
       number IS NULL
           OR (n.parse_status = 'unparseable' AND NOT (is_candidate AND number = expected_sum))
           AS needs_review
FROM citation_sums r JOIN name_parts n ON r.species_raw IS NOT DISTINCT FROM n.species_raw
