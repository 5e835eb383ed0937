-- uses: watermark_records
SELECT source_id, max(record_date) AS last_processed_date, count(*) AS n_records,
    count(*) FILTER (old_shape) AS n_old_shape
FROM watermark_records
GROUP BY source_id
