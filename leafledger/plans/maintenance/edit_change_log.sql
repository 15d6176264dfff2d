-- The cells in which the whole store differs before and after the latest edits are loaded.
-- needs: edit_mentions
WITH mentions AS (
    FROM edit_mentions JOIN range(1, 3) states(state) ON load_no <= state
), named AS (
    SELECT state, mention_no, unnest(map_entries(MAP {
        'family': if(family IS NULL, NULL, [family]),
        'genus': if(genus IS NULL, NULL, [family, genus]),
        'author': if(author IS NULL, NULL, [author]),
        'species': species,
        'sector': if(sector IS NULL, NULL, [sector]),
        'reproductive_status': if(reproductive_status IS NULL, NULL, [reproductive_status]),
        'occurrence': [source_file, source_sheet, source_row::TEXT],
        'occurrence_arboretum': [source_file, source_sheet, source_row::TEXT]
    }), max_depth := 2)
    FROM mentions
), entries AS (
    SELECT state, key, value, max(mention_no) AS last_mention,
           (row_number() OVER (PARTITION BY state, key ORDER BY min(mention_no)))::TEXT AS id
    FROM named WHERE value IS NOT NULL GROUP BY state, key, value
), resolved AS (
    SELECT *, (max(ids['genus']::BIGINT) OVER (PARTITION BY state, genus))::TEXT AS highest_genus
    FROM mentions JOIN (
        SELECT state, mention_no, map_from_entries(list((key, id))) AS ids
        FROM named JOIN entries USING (state, key, value) GROUP BY state, mention_no
    ) USING (state, mention_no)
), cells AS (
    SELECT e.state, key AS table_name, id AS row_key, unnest(map_entries(CASE key
        WHEN 'genus' THEN MAP {'id_family': ids['family'], 'name': genus}
        WHEN 'species' THEN MAP {
            'id_genus': highest_genus, 'id_author': ids['author'],
            'epithet': own_epithet, 'infraspecific': infraspecific}
        WHEN 'occurrence' THEN MAP {
            'id_species': ids['species'], 'basis_of_record': 'LivingSpecimen',
            'origin_file': source_file, 'origin_sheet': source_sheet,
            'origin_row': source_row::TEXT, 'origin_source': 'specimens',
            'identification_qualifier': identification_qualifier}
        WHEN 'occurrence_arboretum' THEN MAP {
            'id_sector': ids['sector'], 'id_reproductive_status': ids['reproductive_status'],
            'registration_number': tag, 'location_description': location_description}
        ELSE MAP {'name': value[1]} END)) AS cell
    FROM entries e JOIN resolved r ON r.state = e.state AND mention_no = last_mention
), compared AS (
    SELECT table_name, row_key, if(min(state) = 2, 'inserted', 'updated') AS change,
           cell.key AS column_name,
           max(cell.value) FILTER (state = 1) AS old_value,
           max(cell.value) FILTER (state = 2) AS new_value
    FROM cells GROUP BY table_name, row_key, column_name
)
FROM compared WHERE old_value IS DISTINCT FROM new_value
UNION ALL
SELECT table_name, row_key, change, NULL, NULL, NULL
FROM compared WHERE change = 'inserted'
GROUP BY table_name, row_key, change HAVING count(new_value) = 0
