-- uses: dated_rows, corrupt_cells, report_columns
WITH bad AS (
    SELECT sheet_name, source_id, error_date, count(DISTINCT row_id) AS n_rows, list(column_name) AS seen,
        (SELECT list(column_name ORDER BY column_no) FROM report_columns) AS in_order
    FROM dated_rows
    LEFT JOIN corrupt_cells USING (row_id, sheet_name)
    WHERE outcome = 'error'
    GROUP BY sheet_name, source_id, error_date
)
SELECT * EXCLUDE (seen, in_order), [c FOR c IN in_order IF list_contains(seen, c)] AS own_columns FROM bad
