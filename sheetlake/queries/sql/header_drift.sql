-- uses: header_names
WITH pairs AS (
    SELECT sheet_name, fetched_at, lag(fetched_at) OVER (PARTITION BY sheet_name ORDER BY fetched_at) AS earlier
    FROM sheet_grids WHERE row_no = 3
), positions AS (
    SELECT p.sheet_name, p.fetched_at, column_name,
        max(position) FILTER (h.fetched_at = p.earlier) AS old_position,
        max(position) FILTER (h.fetched_at = p.fetched_at) AS new_position
    FROM pairs p
    JOIN header_names h ON h.sheet_name = p.sheet_name AND h.fetched_at IN (p.earlier, p.fetched_at)
    WHERE outcome = 'kept' AND earlier IS NOT NULL
    GROUP BY p.sheet_name, p.fetched_at, column_name
)
SELECT sheet_name, fetched_at, column_name,
    CASE WHEN old_position IS NULL THEN 'added' WHEN new_position IS NULL THEN 'removed' ELSE 'moved' END AS change,
    old_position, new_position
FROM positions
WHERE old_position IS DISTINCT FROM new_position
