-- The first ten positions that the edit feed repeats.
SELECT $position, (row_number() OVER (ORDER BY $position))::INTEGER AS key_no,
       count(*) AS n_rows, count(DISTINCT edit_id) AS n_edits, count(*) OVER () AS n_repeated_keys
FROM specimen_edits GROUP BY $position HAVING count(*) > 1 QUALIFY key_no <= 10
