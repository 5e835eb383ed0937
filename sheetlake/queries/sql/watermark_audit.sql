-- uses: watermark_state
SELECT source_id, last_processed_date AS stored_date, bronze_date,
    CASE WHEN stored_date IS NULL THEN if(bronze_date IS NULL, 'new', 'state_lost')
         WHEN bronze_date IS NULL THEN 'no_rows'
         WHEN stored_date > bronze_date THEN 'ahead'
         WHEN stored_date < bronze_date THEN 'behind'
         ELSE 'agrees' END AS verdict,
    (DATE '2025-05-01' - bronze_date)::INTEGER AS lag_days
FROM (
    SELECT source_id FROM sheet_registry
    UNION SELECT source_id FROM watermark_state
    UNION SELECT source_id FROM bronze_ads)
LEFT JOIN watermark_state USING (source_id)
LEFT JOIN (SELECT source_id, max(tanggal)::DATE AS bronze_date FROM bronze_ads GROUP BY source_id) USING (source_id)
