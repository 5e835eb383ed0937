-- uses: keyed_bronze
WITH snapshots AS (
    SELECT DISTINCT *, [biaya, pesanan_sku, pendapatan_kotor, impresi_iklan_produk, jumlah_klik_iklan_produk] AS figures
    FROM keyed_bronze
), marked AS (
    SELECT *, figures IS DISTINCT FROM
        lag(figures) OVER (PARTITION BY ad_key ORDER BY snapshot_ts, run_id, row_hash_raw) AS is_start
    FROM snapshots
), numbered AS (
    SELECT *, count_if(is_start) OVER (PARTITION BY ad_key ORDER BY snapshot_ts, run_id, row_hash_raw) AS number
    FROM marked
), versions AS (
    SELECT ad_key, number::INTEGER AS version,
        biaya, pesanan_sku, pendapatan_kotor, impresi_iklan_produk, jumlah_klik_iklan_produk,
        count(*) AS n_snapshots, min(snapshot_ts) AS valid_from
    FROM numbered GROUP BY ALL
)
SELECT ad_key.*, * EXCLUDE ad_key, lead(valid_from) OVER (PARTITION BY ad_key ORDER BY version) AS valid_to
FROM versions
