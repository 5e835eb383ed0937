-- uses: keyed_bronze, closed_rules
WITH factors AS (
    SELECT run_id, row_hash_raw, [biaya, biaya_per_pesanan, pendapatan_kotor]::DECIMAL(38, 9)[] AS typed,
        replace(coalesce(min(factor), 1)::DECIMAL(18, 3)::VARCHAR, '.', '')::HUGEINT AS f
    FROM keyed_bronze
    LEFT JOIN closed_rules r ON r.toko = ad_key.toko AND ad_key.tanggal BETWEEN start_date AND end_date
    GROUP BY 1, 2, 3
    HAVING count(DISTINCT factor) <= 1 AND f <> 0
), rescaled AS (
    SELECT run_id, row_hash_raw, [
        (sign(x) * sign(f) * ((2000 * abs(x) + abs(f)) // (2 * abs(f))))::DECIMAL(28, 0) * 0.000000001
        FOR x IN [replace(amount::VARCHAR, '.', '')::HUGEINT FOR amount IN typed]] AS scaled
    FROM factors
)
SELECT toko, date_trunc('month', tanggal)::DATE AS month, count(*) AS n_rows,
    sum(spend) AS spend_before, sum(scaled[1]) AS spend_after,
    sum(coalesce(revenue_gross, 0)) AS revenue_before, sum(coalesce(scaled[3], 0)) AS revenue_after
FROM silver_ads
JOIN rescaled USING (run_id, row_hash_raw)
WHERE [spend, cpo, revenue_gross] IS DISTINCT FROM scaled
GROUP BY 1, 2
