-- uses: silver_source
WITH repaired AS (
    SELECT * FROM silver_ads
    QUALIFY row_number() OVER (
        PARTITION BY tanggal, toko, id_campaign, id_produk, coalesce(id_video, '')
        ORDER BY snapshot_ts DESC, run_id DESC, row_hash_raw DESC, row_hash_clean DESC,
            nama_kampanye DESC, jenis_materi_iklan DESC, judul_video DESC, id_video DESC, akun_tiktok DESC,
            status DESC, jenis_otorisasi DESC, mata_uang DESC, spend DESC, orders_sku DESC, cpo DESC,
            revenue_gross DESC, roi DESC, impressions DESC, clicks DESC, ctr DESC, cvr DESC, vtr_2s DESC,
            vtr_6s DESC, vtr_25 DESC, vtr_50 DESC, vtr_75 DESC, vtr_100 DESC) = 1
), pairs AS (
    SELECT t, s,
        CASE WHEN t.tanggal IS NULL THEN 'insert' WHEN s.tanggal IS NULL THEN 'target_only'
             WHEN t.row_hash_clean = s.row_hash_clean THEN 'unchanged' ELSE 'update' END AS action
    FROM repaired t
    FULL JOIN silver_source s
        ON t.tanggal IS NOT DISTINCT FROM s.tanggal
        AND t.toko IS NOT DISTINCT FROM s.toko
        AND t.id_campaign IS NOT DISTINCT FROM s.id_campaign
        AND t.id_produk IS NOT DISTINCT FROM s.id_produk
        AND coalesce(t.id_video, '') = coalesce(s.id_video, '')
)
SELECT t.* FROM pairs WHERE action IN ('unchanged', 'target_only')
UNION ALL
SELECT s.* REPLACE (t.id_video AS id_video) FROM pairs WHERE action = 'update'
UNION ALL
SELECT s.* FROM pairs WHERE action = 'insert'
