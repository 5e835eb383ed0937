-- uses: row_triage, parse_dates, parse_numbers
SELECT r.* REPLACE (
    d.tanggal AS tanggal,
    coalesce(n.biaya, 0) AS biaya,
    coalesce(n.pesanan_sku, 0) AS pesanan_sku,
    coalesce(n.biaya_per_pesanan, 0) AS biaya_per_pesanan,
    coalesce(n.pendapatan_kotor, 0) AS pendapatan_kotor,
    coalesce(n.impresi_iklan_produk, 0) AS impresi_iklan_produk,
    coalesce(n.jumlah_klik_iklan_produk, 0) AS jumlah_klik_iklan_produk)
FROM sheet_rows r
JOIN parse_dates d USING (row_id)
JOIN parse_numbers n USING (row_id)
WHERE row_id IN (SELECT row_id FROM row_triage WHERE outcome = 'valid')
