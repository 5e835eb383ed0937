SELECT *, revenue_gross / nullif(spend, 0) AS roi
FROM (
    SELECT CASE grouping(month, toko, id_campaign)
            WHEN 0 THEN 'campaign' WHEN 1 THEN 'shop' WHEN 3 THEN 'month' ELSE 'total' END AS level,
        month, toko, id_campaign, count(*) AS n_rows, count(DISTINCT id_produk) AS n_products, sum(spend) AS spend,
        sum(coalesce(revenue_gross, 0)) AS revenue_gross, sum(coalesce(orders_sku, 0))::BIGINT AS orders_sku
    FROM (SELECT *, date_trunc('month', tanggal)::DATE AS month FROM silver_ads)
    GROUP BY ROLLUP (month, toko, id_campaign))
WHERE n_rows > 0
