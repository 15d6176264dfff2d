-- The stored occurrences whose row is no longer staged.
SELECT id, origin_file, origin_sheet, origin_row,
       if(origin_file IN (SELECT source_file FROM specimen_rows
                          UNION SELECT source_file FROM bryophyte_rows), 'row_gone', 'file_gone') AS reason
FROM stored_occurrences
WHERE origin_file IS NOT NULL AND origin_row IS NOT NULL
  AND NOT if(coalesce(origin_sheet, '') = '',
             EXISTS (FROM bryophyte_rows WHERE source_file = origin_file AND source_row = origin_row),
             EXISTS (FROM specimen_rows WHERE source_file = origin_file
                     AND source_sheet = origin_sheet AND source_row = origin_row))
