-- uses: latest_snapshot
SELECT toko, tanggal + 1 AS gap_start, lead(tanggal) OVER (PARTITION BY toko ORDER BY tanggal) - 1 AS gap_end,
    (gap_end - tanggal)::INTEGER AS n_days
FROM (SELECT DISTINCT toko, tanggal FROM latest_snapshot WHERE toko <> '')
QUALIFY n_days > 0
