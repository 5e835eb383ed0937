-- uses: open_entries
SELECT sheet_name, source_id, error_date, affected_columns, '2025-05-01T00:00:00' AS resolved_at, path,
    'fixed' AS status
FROM open_entries
WHERE is_resolved
