-- uses: typed_rows, keyed_valid_rows, load_paths, newest_snapshots
SELECT *
FROM (
    SELECT row_id,
        unnest([
            'biaya', 'pesanan_sku', 'biaya_per_pesanan', 'pendapatan_kotor', 'impresi_iklan_produk',
            'jumlah_klik_iklan_produk']) AS column_name,
        s.sheet_name,
        unnest([
            s.biaya, s.pesanan_sku, s.biaya_per_pesanan, s.pendapatan_kotor, s.impresi_iklan_produk,
            s.jumlah_klik_iklan_produk]) AS sheet_value,
        unnest([
            b.biaya, b.pesanan_sku, b.biaya_per_pesanan, b.pendapatan_kotor, b.impresi_iklan_produk,
            b.jumlah_klik_iklan_produk]) AS bronze_value,
        b.snapshot_ts
    FROM typed_rows s
    JOIN load_paths USING (row_id)
    JOIN keyed_valid_rows USING (row_id)
    JOIN newest_snapshots b USING (ad_key)
    WHERE load_path IS NULL)
WHERE sheet_value IS DISTINCT FROM bronze_value
