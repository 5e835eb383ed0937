-- uses: silver_source
SELECT t, s,
    CASE WHEN t.tanggal IS NULL THEN 'insert' WHEN s.tanggal IS NULL THEN 'target_only'
         WHEN t.row_hash_clean = s.row_hash_clean THEN 'unchanged' ELSE 'update' END AS action
FROM silver_ads t
FULL JOIN silver_source s
    ON t.tanggal = s.tanggal AND t.toko = s.toko AND t.id_campaign = s.id_campaign AND t.id_produk = s.id_produk
    AND coalesce(t.id_video, '') = coalesce(s.id_video, '')
