-- uses: closed_rules, latest_snapshot
WITH rules AS (
    SELECT toko, start_date, end_date, scale_factor, factor, count(*) AS copies,
        coalesce(toko IS NOT NULL AND start_date <= end_date, false) AS usable, factor = 0 AS zero_factor
    FROM closed_rules GROUP BY 1, 2, 3, 4, 5
)
SELECT * EXCLUDE factor,
    (SELECT count(*) FROM rules o
     WHERE r.usable AND o.usable AND o.toko = r.toko AND o.factor <> r.factor
        AND o.start_date <= r.end_date AND r.start_date <= o.end_date) AS n_conflicts,
    (SELECT count(*) FROM latest_snapshot s
     WHERE s.toko = r.toko AND s.tanggal BETWEEN r.start_date AND r.end_date) AS covered_keys
FROM rules r
