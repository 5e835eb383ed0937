SELECT source_id, date_trunc('hour', snapshot_ts) AS window_start, count(*) AS n_rows,
    max(tanggal)::DATE AS newest_date, max(snapshot_ts::DATE - tanggal::DATE)::INTEGER AS max_delay_days,
    count(*) FILTER (snapshot_ts::DATE - tanggal::DATE > 1) AS n_delayed
FROM bronze_ads
GROUP BY 1, 2
