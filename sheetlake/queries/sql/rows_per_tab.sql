-- uses: sheet_ingest
SELECT sheet_name, source_id, count(DISTINCT fetched_at) AS n_fetches, count(*) AS n_rows
FROM sheet_ingest
GROUP BY ALL
