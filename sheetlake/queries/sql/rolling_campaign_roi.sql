WITH campaign_days AS (
    SELECT toko, id_campaign, tanggal, sum(spend) AS spend, sum(coalesce(revenue_gross, 0)) AS revenue
    FROM silver_ads GROUP BY 1, 2, 3
)
SELECT d.toko, d.id_campaign, d.tanggal,
    sum(e.spend) FILTER (d.tanggal - e.tanggal < 7) AS spend_7d,
    sum(e.revenue) FILTER (d.tanggal - e.tanggal < 7) AS revenue_7d,
    revenue_7d / nullif(spend_7d, 0) AS roi_7d,
    sum(e.revenue) FILTER (d.tanggal - e.tanggal >= 7)
        / nullif(sum(e.spend) FILTER (d.tanggal - e.tanggal >= 7), 0) AS roi_prior_7d
FROM campaign_days d
JOIN campaign_days e
    ON e.toko IS NOT DISTINCT FROM d.toko AND e.id_campaign IS NOT DISTINCT FROM d.id_campaign
    AND d.tanggal - e.tanggal BETWEEN 0 AND 13
GROUP BY 1, 2, 3
