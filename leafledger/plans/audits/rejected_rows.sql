-- The bryophytes and citations that become no record.
-- needs: taxon_mentions, clean_citations
SELECT source, source_file, r.source_sheet, source_row, m.family, 'no_taxon' AS reject_reason
FROM taxon_mentions m JOIN bryophyte_rows r USING (source_file, source_row)
WHERE source = 'bryophytes' AND species IS NULL
UNION ALL
SELECT 'citations', $position, family, if(parse_status = 'total_row', 'total_row', 'no_taxon')
FROM clean_citations WHERE genus IS NULL AND epithet IS NULL
