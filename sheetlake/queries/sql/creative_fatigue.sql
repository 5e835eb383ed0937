-- uses: latest_snapshot
SELECT toko, ((tanggal - waktu_posting::DATE) // 7)::INTEGER AS age_week, count(*) AS n_ad_days,
    sum(impresi_iklan_produk)::BIGINT AS impressions, sum(coalesce(jumlah_klik_iklan_produk, 0))::BIGINT AS clicks,
    sum(coalesce(pesanan_sku, 0))::BIGINT AS orders_sku, clicks / nullif(impressions, 0) AS ctr
FROM latest_snapshot
WHERE waktu_posting::DATE <= tanggal
GROUP BY 1, 2
