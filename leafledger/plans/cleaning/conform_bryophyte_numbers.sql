-- The typed sample number and status of every bryophyte as integers.
SELECT source_file, source_row,
       nullif(regexp_replace(sample, $padding), '')::BIGINT AS sample,
       nullif(regexp_replace(identification_status, $padding), '')::BIGINT AS identification_status
FROM bryophyte_rows
