-- uses: valid_rows, raw_row_hash
SELECT row_id, sheet_name, first(row_id) OVER copies AS kept_row_id, first(sheet_name) OVER copies AS kept_sheet_name,
    figures <> first(figures) OVER copies AS figures_differ
FROM (SELECT *, [pesanan_sku, biaya_per_pesanan, pendapatan_kotor, jumlah_klik_iklan_produk] AS figures FROM valid_rows)
JOIN raw_row_hash USING (row_id)
WINDOW copies AS (PARTITION BY row_hash_raw ORDER BY row_id)
QUALIFY row_id <> kept_row_id
