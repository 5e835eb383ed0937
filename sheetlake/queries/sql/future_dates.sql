-- uses: valid_rows
SELECT source_id, count(*) FILTER (tanggal::DATE > DATE '2025-05-01') AS n_rows, max(tanggal)::DATE AS newest_date,
    max(tanggal::DATE) FILTER (tanggal::DATE <= DATE '2025-05-01') AS newest_plausible_date,
    (newest_date - DATE '2025-05-01')::INTEGER AS days_ahead
FROM valid_rows
GROUP BY source_id
HAVING n_rows > 0
