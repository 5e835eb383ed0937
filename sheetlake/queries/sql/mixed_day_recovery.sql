-- uses: open_entries, dated_rows, raw_row_hash
SELECT row_id, sheet_name, source_id, error_date, row_hash_raw
FROM dated_rows
JOIN raw_row_hash USING (row_id)
JOIN open_entries USING (sheet_name, source_id, error_date)
WHERE n_rows > 0 AND bad_rows_now = 0 AND NOT is_resolved AND row_hash_raw NOT IN (SELECT row_hash_raw FROM bronze_ads)
QUALIFY n_rows = count(*) OVER (PARTITION BY sheet_name, source_id, error_date)
