-- uses: silver_source
SELECT *, revenue_gross / nullif(spend, 0) AS roi, spend / nullif(orders_sku, 0) AS cpo,
    clicks / nullif(impressions, 0) AS ctr, orders_sku / nullif(clicks, 0) AS cvr
FROM (
    SELECT toko, tanggal, count(*) AS n_ads, sum(spend) AS spend, sum(coalesce(revenue_gross, 0)) AS revenue_gross,
        sum(coalesce(orders_sku, 0))::BIGINT AS orders_sku, sum(impressions)::BIGINT AS impressions,
        sum(coalesce(clicks, 0))::BIGINT AS clicks
    FROM silver_source
    GROUP BY toko, tanggal)
