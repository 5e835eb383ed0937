-- uses: row_triage, corrupt_cells
WITH tabs AS (
    SELECT sheet_name, source_id, count(*) FILTER (outcome = 'valid') AS n_valid,
        count(*) FILTER (outcome = 'error') AS n_error, count(*) FILTER (outcome = 'blank') AS n_blank,
        count(*) FILTER (outcome = 'no_key') AS n_no_key, n_error / nullif(n_valid + n_error, 0) AS error_rate
    FROM row_triage GROUP BY sheet_name, source_id
), worst AS (
    SELECT sheet_name, source_id, column_name AS worst_column
    FROM row_triage JOIN corrupt_cells USING (row_id, sheet_name)
    WHERE outcome = 'error'
    GROUP BY sheet_name, source_id, column_name
    QUALIFY row_number() OVER (PARTITION BY sheet_name, source_id ORDER BY count(*) DESC, column_name) = 1
)
SELECT *, if(error_rate IS NULL, NULL, rank() OVER (ORDER BY error_rate DESC NULLS LAST)) AS error_rank
FROM tabs
LEFT JOIN worst USING (sheet_name, source_id)
