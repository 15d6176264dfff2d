-- All pairs of specimen files whose trees overlap by 80% or more.
WITH trees AS (
    SELECT DISTINCT source_file,
           trim(regexp_replace(species_raw, '$space+', ' ', 'g'), ' ') AS name,
           trim(regexp_replace(registration_number, '$space+', ' ', 'g'), ' ') AS tag
    FROM specimen_rows WHERE name <> '' AND tag <> ''
), sized AS (
    SELECT *, count(*) OVER (PARTITION BY source_file) AS n FROM trees
)
SELECT a.source_file AS file_a, b.source_file AS file_b, count(*) AS n_shared,
       count(*) / (a.n + b.n - count(*)) AS similarity
FROM sized a JOIN sized b USING (name, tag) WHERE a.source_file < b.source_file
GROUP BY a.source_file, b.source_file, a.n, b.n HAVING similarity >= 0.8
