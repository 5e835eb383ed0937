-- uses: silver_source
SELECT toko, count(*) AS n_rows,
    if(count(DISTINCT revenue_gross) = 1, 0, regr_slope(ln(revenue_gross), ln(spend))) AS elasticity,
    regr_intercept(ln(revenue_gross), ln(spend)) AS intercept,
    if(count(DISTINCT revenue_gross) = 1, NULL, regr_r2(ln(revenue_gross), ln(spend))) AS r2
FROM silver_source
WHERE spend > 0 AND revenue_gross > 0 AND toko <> ''
GROUP BY toko
HAVING count(*) >= 3 AND count(DISTINCT spend) >= 2
