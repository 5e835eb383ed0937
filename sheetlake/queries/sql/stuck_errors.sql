-- uses: open_entries
SELECT sheet_name, source_id, error_date, n_rows, bad_rows_now, valid_rows_now,
    CASE WHEN report_date IS NULL THEN 'undated'
         WHEN bad_rows_now > 0 THEN 'still_failing'
         WHEN valid_rows_now = 0 THEN 'rows_gone'
         WHEN n_rows IS NULL OR n_rows < 1 THEN 'no_count'
         WHEN valid_rows_now > n_rows THEN 'more_rows'
         ELSE 'fewer_rows' END AS cause,
    (DATE '2025-05-01' - report_date)::INTEGER AS age_days
FROM (SELECT *, try_cast(regexp_extract(error_date, '^\d{4}-\d\d-\d\d$') AS DATE) AS report_date FROM open_entries)
WHERE NOT is_resolved
