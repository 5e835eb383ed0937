-- uses: newest_snapshots
SELECT * EXCLUDE ad_key REPLACE (
    ad_key.tanggal AS tanggal, ad_key.toko AS toko, ad_key.id_campaign AS id_campaign,
    ad_key.id_produk AS id_produk, ad_key.id_video AS id_video)
FROM newest_snapshots
