-- The distinct edits of each UTC day.
-- needs: name_parts, tag_parts
SELECT make_timestamp(epoch_us(edited_at))::DATE AS edit_day, count(*) AS n_edits,
       count(*) FILTER ('unparseable' IN (parse_status, registration_status)) AS n_needs_review,
       count(*) FILTER (epoch_us(received_at) - epoch_us(edited_at) > 86400000000) AS n_late
FROM (SELECT DISTINCT * FROM specimen_edits) e
JOIN name_parts n ON e.species_raw IS NOT DISTINCT FROM n.species_raw
JOIN tag_parts ON registration_number IS NOT DISTINCT FROM typed_tag
GROUP BY edit_day
