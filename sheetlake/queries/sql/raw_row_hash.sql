-- uses: keyed_valid_rows
SELECT row_id, sha256(concat_ws('||',
    strftime(tanggal, '%Y-%m-%d %H:%M:%S'),
    coalesce(ad_key.toko, ''), coalesce(ad_key.id_campaign, ''), coalesce(ad_key.id_produk, ''), ad_key.id_video,
    regexp_replace(biaya::VARCHAR, '\.?0*$', ''), regexp_replace(impresi_iklan_produk::VARCHAR, '\.?0*$', '')
)) AS row_hash_raw
FROM keyed_valid_rows
