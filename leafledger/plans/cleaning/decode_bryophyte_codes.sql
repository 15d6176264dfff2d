-- The decoded phylum and item lists of every clean bryophyte.
-- needs: clean_bryophytes, bryophyte_items
SELECT source_file, source_row,
       CASE upper(phylum) WHEN 'M' THEN 'Musgos' WHEN 'H' THEN 'Hepáticas' ELSE phylum END
           AS phylum_name,
       coalesce(string_agg(name, '+' ORDER BY place) FILTER (dimension = 'substrate'), '')
           AS substrates,
       coalesce(string_agg(name, ';' ORDER BY place) FILTER (dimension = 'remark'), '')
           AS remark_items
FROM clean_bryophytes LEFT JOIN bryophyte_items USING (source_file, source_row)
GROUP BY source_file, source_row, phylum
