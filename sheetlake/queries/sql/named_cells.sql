-- uses: header_names
SELECT sheet_name, fetched_at, row_no, source_id, column_name, cells[position] AS cell
FROM sheet_grids
JOIN sheet_registry USING (sheet_name)
SEMI JOIN (FROM sheet_grids WHERE row_no = 3) USING (sheet_name, fetched_at)
LEFT JOIN (FROM header_names WHERE outcome = 'kept') USING (sheet_name, fetched_at)
WHERE row_no > 3
