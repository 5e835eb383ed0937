SELECT toko, month,
    row_number() OVER (PARTITION BY toko, month ORDER BY revenue_gross DESC, id_produk)::INTEGER AS position,
    id_produk, revenue_gross, spend,
    revenue_gross / nullif(sum(revenue_gross) OVER (PARTITION BY toko, month), 0) AS revenue_share
FROM (
    SELECT toko, date_trunc('month', tanggal)::DATE AS month, id_produk,
        sum(coalesce(revenue_gross, 0)) AS revenue_gross, sum(spend) AS spend
    FROM silver_ads
    WHERE toko <> '' AND id_produk <> ''
    GROUP BY 1, 2, 3)
QUALIFY position <= 3
