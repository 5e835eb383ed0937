-- uses: keyed_bronze
SELECT DISTINCT * FROM bronze_ads WHERE snapshot_ts >= TIMESTAMP '2025-03-01'
UNION ALL
SELECT * EXCLUDE ad_key FROM keyed_bronze WHERE snapshot_ts < TIMESTAMP '2025-03-01'
QUALIFY row_number() OVER (PARTITION BY ad_key ORDER BY snapshot_ts DESC, run_id DESC, row_hash_raw DESC) = 1
