-- uses: keyed_bronze
SELECT run_id, min(snapshot_ts) AS snapshot_ts, count(*) AS n_rows,
    count(*) - count(DISTINCT row_hash_raw) AS repeated_rows, count(DISTINCT source_id) AS n_sources,
    min(tanggal)::DATE AS first_date, max(tanggal)::DATE AS last_date, count(DISTINCT ad_key) AS n_keys,
    count(DISTINCT ad_key) FILTER (run_id = first_run) AS new_keys
FROM (SELECT *, first(run_id) OVER (PARTITION BY ad_key ORDER BY snapshot_ts, run_id) AS first_run FROM keyed_bronze)
GROUP BY run_id
