-- uses: row_triage, parse_dates
SELECT t.*, tanggal::DATE AS report_date, coalesce(strftime(tanggal, '%Y-%m-%d'), 'INVALID_DATE') AS error_date
FROM row_triage t
JOIN parse_dates USING (row_id)
WHERE outcome <> 'no_key'
