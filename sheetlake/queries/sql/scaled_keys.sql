-- uses: newest_snapshots, closed_rules
-- Decimals would be divided as doubles, so the division is done on billionths and thousandths.
WITH covered AS (
    SELECT ad_key, [biaya, biaya_per_pesanan, pendapatan_kotor]::DECIMAL(38, 9)[] AS typed, count(factor) AS n_rules,
        CASE WHEN count(DISTINCT factor) > 1 THEN 'conflict' WHEN min(factor) = 0 THEN 'zero_factor' END AS problem,
        if(problem IS NULL, coalesce(min(factor), 1), NULL)::DECIMAL(18, 3) AS scale_factor
    FROM newest_snapshots
    LEFT JOIN closed_rules r ON r.toko = ad_key.toko AND ad_key.tanggal BETWEEN start_date AND end_date
    GROUP BY 1, 2
), divided AS (
    SELECT *, [
        (sign(x) * sign(f) * ((2000 * abs(x) + abs(f)) // (2 * abs(f))))::DECIMAL(28, 0) * 0.000000001
        FOR x IN [replace(amount::VARCHAR, '.', '')::HUGEINT FOR amount IN typed]] AS scaled
    FROM (SELECT *, replace(scale_factor::VARCHAR, '.', '')::HUGEINT AS f FROM covered)
)
SELECT ad_key, scale_factor, scaled[1] AS spend, scaled[2] AS cpo, scaled[3] AS revenue_gross, problem, n_rules
FROM divided
