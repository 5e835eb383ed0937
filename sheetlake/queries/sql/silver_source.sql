-- uses: newest_snapshots, scaled_keys, snapshot_rates
WITH typed AS (
    SELECT ad_key.tanggal AS tanggal,
        upper(regexp_replace(
            COLUMNS('^(toko|nama_|id_|jenis_|judul_|akun_|status|mata_)'),
            '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')),
        spend, pesanan_sku AS orders_sku, cpo, revenue_gross, r.roi, impresi_iklan_produk AS impressions,
        jumlah_klik_iklan_produk AS clicks, ctr, cvr, vtr_2s, vtr_6s, vtr_25, vtr_50, vtr_75, vtr_100,
        snapshot_ts, snapshot_date, run_id, row_hash_raw
    FROM newest_snapshots
    JOIN scaled_keys USING (ad_key)
    JOIN snapshot_rates r USING (ad_key)
    WHERE problem IS NULL
), listed AS (
    SELECT *, list_concat(
        [spend, orders_sku, cpo, revenue_gross, roi::VARCHAR::DECIMAL(38, 9), impressions, clicks],
        [ctr, cvr, vtr_2s, vtr_6s, vtr_25, vtr_50, vtr_75, vtr_100]::VARCHAR[]::DECIMAL(38, 9)[]) AS figures
    FROM typed
)
SELECT * EXCLUDE figures, sha256(array_to_string(list_concat(
    [tanggal::VARCHAR, toko, id_campaign],
    [coalesce(part, '') FOR part IN [
        id_video, nama_kampanye, id_produk, jenis_materi_iklan, judul_video, akun_tiktok, status, jenis_otorisasi,
        mata_uang]],
    [regexp_replace(figure::VARCHAR, '\.?0*$', '') FOR figure IN figures]), '||')) AS row_hash_clean
FROM listed
