-- uses: silver_source
SELECT tanggal, toko, id_campaign, id_produk, id_video, row_hash_clean FROM silver_source
