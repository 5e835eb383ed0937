-- uses: corrupt_cells, parse_dates
WITH emptiness AS (
    SELECT row_id, source_id, sheet_name,
        regexp_full_match(coalesce(id_campaign, ''), '[\t-\r\x85\pZ]*') AS keyless,
        list_bool_and([
            lower(regexp_replace(coalesce(cell, ''), '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g'))
                IN ('', '-', 'nan', 'none', 'nat')
            FOR cell IN cells]) AS blank
    FROM (SELECT *, [*COLUMNS(* EXCLUDE (row_id, source_id, sheet_name))] AS cells FROM sheet_rows)
), faults AS (
    SELECT row_id, concat_ws('|',
        if(row_id IN (SELECT row_id FROM corrupt_cells), 'numeric_mixed', NULL),
        if(tanggal IS NULL, 'date_unparsable', NULL)) AS reason
    FROM parse_dates
)
SELECT row_id, source_id, sheet_name,
    CASE WHEN keyless THEN 'no_key' WHEN blank THEN 'blank' WHEN reason <> '' THEN 'error' ELSE 'valid' END AS outcome,
    if(outcome = 'error', reason, NULL) AS error_reason
FROM emptiness
JOIN faults USING (row_id)
