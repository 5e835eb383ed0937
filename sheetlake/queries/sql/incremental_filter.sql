-- uses: valid_rows, watermark_state
SELECT row_id, source_id, sheet_name, tanggal, last_processed_date
FROM valid_rows
LEFT JOIN watermark_state USING (source_id)
WHERE last_processed_date IS NULL OR tanggal > last_processed_date::TIMESTAMP
