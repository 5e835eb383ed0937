-- uses: shop_daily_kpis
SELECT toko, tanggal, n_ads, spend, revenue_gross, orders_sku FROM shop_daily_kpis
