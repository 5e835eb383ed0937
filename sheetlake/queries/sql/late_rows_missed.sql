-- uses: keyed_valid_rows, load_paths, keyed_bronze, watermark_state
SELECT row_id, source_id, sheet_name, ad_key.tanggal AS tanggal, ad_key.toko AS toko, biaya,
    (last_processed_date - ad_key.tanggal)::INTEGER AS days_behind
FROM keyed_valid_rows
JOIN load_paths USING (row_id)
JOIN watermark_state USING (source_id)
ANTI JOIN keyed_bronze USING (ad_key)
WHERE load_path IS NULL
