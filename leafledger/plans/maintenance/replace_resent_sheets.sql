-- The staged specimens, with every resent sheet in the place of its earlier state.
SELECT * EXCLUDE (loaded_at) FROM resent_specimens
UNION ALL
SELECT * EXCLUDE (loaded_at)
FROM specimen_rows ANTI JOIN resent_specimens USING (source_file, source_sheet)
