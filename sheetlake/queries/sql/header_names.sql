SELECT *,
    CASE WHEN column_name = '' THEN 'empty'
         WHEN position > min(position) OVER (PARTITION BY sheet_name, fetched_at, column_name) THEN 'repeated'
         ELSE 'kept' END AS outcome
FROM (
    SELECT *, regexp_replace(
        replace(regexp_replace(lower(coalesce(header, '')), '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g'), ' ', '_'),
        '[.()%/-]', '', 'g') AS column_name
    FROM (
        SELECT sheet_name, fetched_at, generate_subscripts(cells, 1)::INTEGER AS position, unnest(cells) AS header
        FROM sheet_grids WHERE row_no = 3))
