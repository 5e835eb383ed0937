-- uses: typed_rows
-- The rows of the February backfill without run_id, which is new each time.
SELECT *
FROM typed_rows
ANTI JOIN bronze_ads USING (row_hash_raw)
WHERE tanggal::DATE BETWEEN DATE '2025-02-01' AND DATE '2025-02-28'
QUALIFY row_number() OVER (PARTITION BY row_hash_raw ORDER BY row_id) = 1
