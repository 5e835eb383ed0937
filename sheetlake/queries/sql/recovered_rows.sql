-- uses: valid_rows, fix_records, incremental_filter
SELECT row_id, source_id, sheet_name, tanggal, biaya,
    row_id NOT IN (SELECT row_id FROM incremental_filter) AS behind_watermark
FROM (SELECT *, strftime(tanggal, '%Y-%m-%d') AS error_date FROM valid_rows)
SEMI JOIN fix_records USING (sheet_name, source_id, error_date)
