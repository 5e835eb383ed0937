-- uses: valid_rows, incremental_filter, recovered_rows
SELECT row_id,
    CASE WHEN row_id IN (SELECT row_id FROM recovered_rows) THEN 'recovered'
         WHEN row_id IN (SELECT row_id FROM incremental_filter) THEN 'regular' END AS load_path
FROM valid_rows
