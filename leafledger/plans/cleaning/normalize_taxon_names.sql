-- Each distinct name in the four tree sources, with its repaired spacing and its number of rows.
-- needs: name_spacing
SELECT species_raw, name_normalized, count(*) AS n_rows
FROM (SELECT species_raw FROM citation_rows
      UNION ALL SELECT species_raw FROM specimen_rows
      UNION ALL SELECT species_raw FROM bed_rows
      UNION ALL SELECT species_raw FROM checklist_rows)
JOIN name_spacing USING (species_raw) GROUP BY ALL
