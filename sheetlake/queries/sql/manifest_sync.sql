-- uses: open_entries, error_groups, validation_report
SELECT sheet_name, source_id, error_date, (SELECT affected_columns FROM validation_report) AS affected_columns, n_rows,
    '2025-05-01T00:00:00' AS reported_at, 'quarantine/load_date=20250501/run_key=2025050100' AS path, 'open' AS status
FROM error_groups
UNION ALL
SELECT * EXCLUDE (bad_rows_now, valid_rows_now, is_resolved)
FROM open_entries
WHERE bad_rows_now = 0 AND NOT is_resolved
