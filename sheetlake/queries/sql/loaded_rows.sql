-- uses: load_paths, typed_rows
-- The rows of a bronze load without run_id, which is new each time.
SELECT *
FROM load_paths
JOIN typed_rows USING (row_id)
WHERE load_path IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY row_hash_raw ORDER BY load_path = 'recovered', row_id) = 1
