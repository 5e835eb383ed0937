-- uses: watermark_records, incremental_filter, recovered_rows
WITH stored AS (
    SELECT source_id, max(sheet_name) AS stored_tab, max(record_date) AS stored_date, max(updated_at) AS stored_at
    FROM watermark_records GROUP BY source_id
), moved AS (
    SELECT source_id, max(tanggal)::DATE AS new_date
    FROM incremental_filter ANTI JOIN recovered_rows USING (row_id) GROUP BY source_id
), tabs AS (
    SELECT source_id, arg_max(sheet_name, sheet_no) AS last_tab FROM sheet_registry GROUP BY source_id
)
SELECT source_id, coalesce(last_tab, stored_tab, source_id) AS sheet_name,
    coalesce(new_date, stored_date) AS last_processed_date,
    if(new_date IS NULL, coalesce(stored_at, ''), '2025-05-01T00:00:00') AS updated_at
FROM stored
FULL JOIN moved USING (source_id)
LEFT JOIN tabs USING (source_id)
