-- The heights that are more than four times off the median of their genus.
-- needs: clean_bed_inventory, name_parts
WITH heights AS (
    SELECT $position, genus, height_m
    FROM clean_bed_inventory JOIN bed_rows r USING ($position)
    JOIN name_parts n ON n.species_raw = r.species_raw
    WHERE height_m IS NOT NULL
), genera AS (
    SELECT genus, list(height_m ORDER BY height_m)[(count(*) + 1) // 2] AS median_m,
           count(*) AS n_heights
    FROM heights GROUP BY genus HAVING count(*) >= 5
)
SELECT *, CASE WHEN height_m <= 0 OR height_m < median_m / 4 THEN 'low'
               WHEN height_m > 4 * median_m THEN 'high' END AS direction
FROM heights JOIN genera USING (genus) WHERE direction IS NOT NULL
