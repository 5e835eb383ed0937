-- uses: open_entries
SELECT source_id, count(*) AS open_entries, count(*) FILTER (bad_rows_now > 0) AS still_failing,
    count(*) FILTER (is_resolved) AS resolved, count(*) FILTER (bad_rows_now = 0 AND valid_rows_now = 0) AS absent,
    count(*) - still_failing - resolved - absent AS count_mismatch,
    sum(if(is_resolved, n_rows, 0))::BIGINT AS recovered_rows
FROM open_entries
GROUP BY source_id
