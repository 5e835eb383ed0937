-- uses: merge_pairs
WITH pairs AS (
    SELECT t, s,
        CASE WHEN s.snapshot_ts > (SELECT coalesce(max(snapshot_ts), '-infinity') FROM silver_ads) THEN action
             WHEN action <> 'insert' THEN 'target_only' END AS action
    FROM merge_pairs
)
SELECT t.* FROM pairs WHERE action IN ('unchanged', 'target_only')
UNION ALL
SELECT s.* REPLACE (t.id_video AS id_video) FROM pairs WHERE action = 'update'
UNION ALL
SELECT s.* FROM pairs WHERE action = 'insert'
