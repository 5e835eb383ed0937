WITH shop_days AS (
    SELECT toko, tanggal, 1000 * (sum(spend) / sum(impressions)) AS cpm
    FROM silver_ads WHERE toko <> ''
    GROUP BY toko, tanggal HAVING sum(spend) > 0 AND sum(impressions) > 0
)
SELECT *, median(cpm) OVER (PARTITION BY toko) AS shop_median_cpm, cpm / shop_median_cpm AS ratio
FROM shop_days
QUALIFY round(ratio, 9) > 5 OR round(ratio, 9) < 0.2
