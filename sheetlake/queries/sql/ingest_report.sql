-- uses: header_names, report_columns
WITH newest AS (
    SELECT sheet_name, fetched_at, bool_or(row_no = 3) AS is_read, count(*) FILTER (row_no > 3) AS n_data,
        (SELECT list(column_name) FROM report_columns) AS expected
    FROM sheet_grids GROUP BY sheet_name, fetched_at
    QUALIFY fetched_at = max(fetched_at) OVER (PARTITION BY sheet_name)
), named AS (
    SELECT sheet_name, fetched_at, list(column_name) AS kept FROM header_names WHERE outcome = 'kept' GROUP BY ALL
)
SELECT sheet_name, source_id, fetched_at,
    CASE WHEN is_read THEN 'read' WHEN fetched_at IS NULL THEN 'never_fetched' ELSE 'no_header' END AS state,
    if(is_read, n_data, 0) AS n_rows,
    if(is_read, list_sort([c FOR c IN expected IF NOT list_contains(coalesce(kept, []), c)]), []) AS missing_columns,
    list_sort([c FOR c IN coalesce(kept, []) IF NOT list_contains(expected, c)]) AS extra_columns
FROM sheet_registry
LEFT JOIN newest USING (sheet_name)
LEFT JOIN named USING (sheet_name, fetched_at)
