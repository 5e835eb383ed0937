-- uses: dated_rows, corrupt_cells, report_columns
WITH affected AS (
    SELECT column_name, report_date FROM corrupt_cells JOIN dated_rows USING (row_id)
)
SELECT count(*) FILTER (outcome = 'valid') AS n_valid_rows,
    count(*) FILTER (outcome = 'error') AS n_bad_rows,
    count(*) FILTER (outcome = 'blank') AS n_blank_rows,
    count(*) FILTER (report_date IS NULL) AS n_date_errors,
    n_bad_rows > 0 AS has_errors,
    (SELECT coalesce(list(column_name ORDER BY column_no), [])
     FROM report_columns SEMI JOIN affected USING (column_name)) AS affected_columns,
    (SELECT coalesce(list_sort(list(DISTINCT report_date::VARCHAR)), [])
     FROM affected WHERE report_date IS NOT NULL) AS affected_dates,
    (SELECT min(report_date) FROM affected) AS first_affected_date,
    (SELECT max(report_date) FROM affected) AS last_affected_date
FROM dated_rows
