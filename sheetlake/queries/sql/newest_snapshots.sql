-- uses: keyed_bronze
SELECT *
FROM keyed_bronze
QUALIFY row_number() OVER (PARTITION BY ad_key ORDER BY snapshot_ts DESC, run_id DESC, row_hash_raw DESC) = 1
