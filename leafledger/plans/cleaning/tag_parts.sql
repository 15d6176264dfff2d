-- The canonical form of each distinct typed tag.
WITH tags AS (
    SELECT typed_tag,
           trim(regexp_replace(coalesce(typed_tag, ''), '$space+', ' ', 'g'), ' ') AS squeezed,
           regexp_extract(upper(squeezed), 'AZUL ?-? ?([0-9]+)', 1) AS blue
    FROM (SELECT registration_number AS typed_tag FROM specimen_rows
          UNION SELECT registration_number FROM bed_rows
          UNION SELECT registration_number FROM specimen_edits)
)
SELECT typed_tag,
       squeezed,
       CASE WHEN lower(squeezed) IN ('', 'na', 'n/a') THEN 'null'
            WHEN blue <> '' THEN 'azul'
            WHEN regexp_full_match(lower(squeezed), 'rbrv ?[0-9]+') THEN 'amarelo'
            WHEN regexp_full_match(squeezed, '[0-9]+') THEN 'azul'
            ELSE 'unparseable' END AS registration_status,
       CASE registration_status
            WHEN 'azul' THEN 'LACRE AZUL ' || if(blue <> '', blue, squeezed)
            WHEN 'amarelo' THEN squeezed END AS tag
FROM tags
