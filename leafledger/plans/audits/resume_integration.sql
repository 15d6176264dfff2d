-- The size of each final table after a stop in the citation load, and after the restart.
-- needs: store_sizes
SELECT table_name, n_early AS rows_after_stop, n_rows AS rows_after_restart, 0::BIGINT AS ids_lost
FROM store_sizes
