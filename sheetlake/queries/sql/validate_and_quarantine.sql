-- uses: row_triage
SELECT r.*, error_reason, '20250501' AS load_date, '2025050100' AS run_key
FROM sheet_rows r
JOIN row_triage USING (row_id)
WHERE outcome = 'error'
