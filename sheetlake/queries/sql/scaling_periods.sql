-- uses: closed_rules
WITH cuts AS (
    SELECT toko, first_day, lead(first_day) OVER (PARTITION BY toko ORDER BY first_day) - 1 AS last_day
    FROM (SELECT DISTINCT toko, unnest([start_date, end_date + 1]) AS first_day
          FROM closed_rules WHERE start_date <= end_date)
)
SELECT toko, first_day, last_day, count(*) AS n_rules,
    if(count(DISTINCT factor) = 1, nullif(min(factor), 0), NULL) AS scale_factor,
    CASE WHEN count(DISTINCT factor) > 1 THEN 'conflict' WHEN min(factor) = 0 THEN 'zero_factor' END AS problem
FROM cuts
JOIN closed_rules USING (toko)
WHERE first_day BETWEEN start_date AND end_date
GROUP BY toko, first_day, last_day
