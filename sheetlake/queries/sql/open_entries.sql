-- uses: tab_day_counts
SELECT m.*, coalesce(n_error, 0) AS bad_rows_now, coalesce(n_valid, 0) AS valid_rows_now,
    coalesce(bad_rows_now = 0 AND n_rows > 0 AND valid_rows_now = n_rows, false) AS is_resolved
FROM error_manifest m
LEFT JOIN tab_day_counts d ON (d.sheet_name, d.source_id, d.report_date) = (m.sheet_name, m.source_id, m.error_date)
WHERE status = 'open'
