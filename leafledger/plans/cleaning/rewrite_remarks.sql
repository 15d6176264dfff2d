-- The remarks of every bryophyte with their shorthand spelt out.
WITH steps AS (
    SELECT source_file, source_row,
           nullif(regexp_replace(remark, $padding), '') AS typed,
           regexp_replace(typed, 'poste de cimento', 'cimento', 'gi') AS posts,
           regexp_replace(posts, 'cimento de placa[^;]*pau[\s-]?brasil', 'cimento', 'gi') AS signs,
           regexp_replace(signs, 'acro\s*\[\s*fotos\s*\]', 'acro', 'gi') AS photos,
           regexp_replace(photos, '\bacro\b', 'acrocárpico', 'gi') AS acro,
           regexp_replace(acro, '\bpleuro\b', 'pleurocárpico', 'gi') AS pleuro
    FROM bryophyte_rows
)
SELECT source_file, source_row,
       regexp_replace(pleuro, '\bc\s*[./]?\s*esp\b', 'com esporófito', 'gi') AS remarks
FROM steps
