-- uses: named_cells
SELECT fetched_at, column_name, n_rows, n_rows - count(cell) AS n_null,
    count(*) FILTER (cell = '') AS n_empty, count(*) FILTER (cell <> '') AS n_filled
FROM (
    SELECT fetched_at, count(DISTINCT (sheet_name, row_no)) AS n_rows,
        unnest((SELECT list(DISTINCT column_name) FROM named_cells WHERE column_name IS NOT NULL)) AS column_name
    FROM named_cells GROUP BY fetched_at)
LEFT JOIN named_cells USING (fetched_at, column_name)
GROUP BY fetched_at, column_name, n_rows
