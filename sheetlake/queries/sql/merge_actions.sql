-- uses: merge_pairs
SELECT coalesce(t.tanggal, s.tanggal) AS tanggal, coalesce(t.toko, s.toko) AS toko, action, count(*) AS n_rows
FROM merge_pairs
GROUP BY ALL
