WITH metrics AS (
    SELECT toko, unnest(['ctr', 'cvr', 'roi']) AS metric, unnest([ctr, cvr, roi]) AS reported,
        unnest([clicks, orders_sku, revenue_gross])::DOUBLE AS numerator,
        unnest([impressions, clicks, spend])::DOUBLE AS denominator,
        unnest([0.001, 0.001, 0.01])::DOUBLE AS tolerance
    FROM silver_ads
)
SELECT toko, metric, count(recomputed) AS n_computable, count(recomputed) FILTER (reported IS NULL) AS n_missing,
    count(*) FILTER (round(abs(reported - recomputed), 9) > tolerance) AS n_wrong
FROM (SELECT *, if(denominator > 0, numerator / denominator, NULL) AS recomputed FROM metrics)
GROUP BY toko, metric
