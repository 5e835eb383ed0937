SELECT coalesce(nullif(w.source_id, ''), r.source_id, sheet_name) AS source_id, sheet_name, updated_at,
    try_cast(regexp_extract(last_processed_date, '^[\t-\r\x85\pZ]*(\d{4}-\d\d-\d\d)', 1) AS DATE) AS record_date,
    coalesce(w.source_id, '') = '' AS old_shape
FROM sheet_watermarks w
LEFT JOIN sheet_registry r USING (sheet_name)
