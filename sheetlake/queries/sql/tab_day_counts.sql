-- uses: dated_rows
SELECT sheet_name, source_id, error_date AS report_date, count(*) FILTER (outcome = 'valid') AS n_valid,
    count(*) FILTER (outcome = 'error') AS n_error, count(*) FILTER (outcome = 'blank') AS n_blank
FROM dated_rows
GROUP BY sheet_name, source_id, error_date
