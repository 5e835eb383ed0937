-- uses: merge_pairs
SELECT t.* FROM merge_pairs WHERE action IN ('unchanged', 'target_only')
UNION ALL
SELECT s.* REPLACE (t.id_video AS id_video) FROM merge_pairs WHERE action = 'update'
UNION ALL
SELECT s.* FROM merge_pairs WHERE action = 'insert'
