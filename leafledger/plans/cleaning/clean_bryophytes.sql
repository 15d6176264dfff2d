-- Bryophytes with tidy cells and their block values filled down.
-- needs: rewrite_remarks
WITH tidy AS (
    SELECT source_file, source_row,
           nullif(regexp_replace(COLUMNS(* EXCLUDE ($position, loaded_at)), $padding), '')
    FROM bryophyte_rows
)
SELECT source_file, source_row,
       last_value(regexp_replace(plot, '4\*', '4') IGNORE NULLS) OVER so_far AS plot,
       last_value(sample IGNORE NULLS) OVER so_far AS sample,
       last_value(regexp_replace(substrate, '$space+', ' ', 'g') IGNORE NULLS) OVER so_far
           AS substrate,
       life_form, remarks, identification_status::INTEGER AS identification_status,
       phylum, family, genus, epithet, author
FROM tidy JOIN rewrite_remarks USING (source_file, source_row)
WINDOW so_far AS (ORDER BY source_file, source_row ROWS UNBOUNDED PRECEDING)
