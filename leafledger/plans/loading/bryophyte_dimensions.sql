-- The entries of the five bryophyte dimensions.
-- needs: clean_bryophytes, bryophyte_items, substrate_legend
SELECT 'life_form' AS dimension, row_number() OVER (ORDER BY min((source_file, source_row))) AS id,
       life_form AS name, NULL AS detail
FROM clean_bryophytes WHERE life_form IS NOT NULL GROUP BY life_form
UNION ALL
SELECT 'plot', row_number() OVER (ORDER BY min((source_file, source_row))), plot,
       (SELECT first(coordinate ORDER BY place_id) FROM gazetteer WHERE kind = 'plot' AND name = plot)
FROM clean_bryophytes WHERE plot IS NOT NULL GROUP BY plot
UNION ALL
SELECT dimension, row_number() OVER (PARTITION BY dimension ORDER BY name), name, min(code)
FROM bryophyte_items LEFT JOIN substrate_legend ON dimension = 'substrate' AND meaning = name
GROUP BY dimension, name
UNION ALL
SELECT 'identification_status', unnest([1, 2, 3]),
       unnest(['Identificada', 'Parcialmente Identificada', 'Dúvida']), NULL
