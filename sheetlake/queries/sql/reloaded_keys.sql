-- uses: keyed_bronze
SELECT DISTINCT ad_key FROM keyed_bronze WHERE snapshot_ts >= TIMESTAMP '2025-02-01'
