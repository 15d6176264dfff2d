-- The citations in a store that holds nothing else.
-- needs: single_source_facts, clean_citations
SELECT id, id_species, source_sheet AS source, trunc(quantity)::BIGINT AS quantity,
       identification_qualifier,
       source_file AS origin_file, source_sheet AS origin_sheet, source_row AS origin_row
FROM single_source_facts f JOIN clean_citations USING ($position)
WHERE f.source = 'citations'
