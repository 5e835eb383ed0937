-- uses: valid_rows, parse_dates, raw_row_hash
SELECT v.* EXCLUDE (source_id, sheet_name, whole) REPLACE (
        d.waktu_posting AS waktu_posting, whole[1] AS biaya, whole[2] AS pesanan_sku, whole[3] AS biaya_per_pesanan,
        whole[4] AS impresi_iklan_produk, whole[5] AS jumlah_klik_iklan_produk),
    source_id, sheet_name, TIMESTAMP '2025-05-01' AS snapshot_ts, DATE '2025-05-01' AS snapshot_date, row_hash_raw
FROM (
    SELECT *, [
        if(number % 2 = 0.5, floor(number), round(number))::BIGINT
        FOR number IN [biaya, pesanan_sku, biaya_per_pesanan, impresi_iklan_produk, jumlah_klik_iklan_produk]] AS whole
    FROM valid_rows) v
JOIN parse_dates d USING (row_id)
JOIN raw_row_hash USING (row_id)
