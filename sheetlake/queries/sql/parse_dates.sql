WITH cells AS (
    SELECT row_id, name, regexp_replace(cell, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS t,
        regexp_split_to_array(t, '[-./]') AS p
    FROM (SELECT row_id, unnest(['tanggal', 'waktu_posting']) AS name, unnest([tanggal, waktu_posting]) AS cell
          FROM sheet_rows)
), parsed AS (
    SELECT row_id, name, CASE
        WHEN regexp_full_match(t, '\d{4}[-./]\d\d?[-./]\d\d?')
            THEN try_cast(concat_ws('-', p[1], p[2], p[3]) AS TIMESTAMP)
        WHEN regexp_full_match(t, '\d\d?[-./]\d\d?[-./]\d{4}')
            THEN try_cast(concat_ws('-', p[3], p[2], p[1]) AS TIMESTAMP)
        WHEN regexp_full_match(t, '\d\d?[-./]\d\d?[-./]\d\d')
            THEN try_cast(concat_ws('-', if(p[3] >= '69', '19', '20') || p[3], p[2], p[1]) AS TIMESTAMP)
        WHEN regexp_full_match(t, '\d{3,6}') AND try_cast(t AS INTEGER) <= 106751
            THEN (DATE '1899-12-30' + t::INTEGER)::TIMESTAMP
        WHEN regexp_full_match(t, '\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):[0-5]\d(:[0-5]\d)?')
            THEN try_cast(left(t || ':00', 19) AS TIMESTAMP)
        END AS moment
    FROM cells
)
SELECT row_id,
    max(moment) FILTER (name = 'tanggal' AND year(moment) BETWEEN 1678 AND 2261) AS tanggal,
    max(moment) FILTER (name = 'waktu_posting' AND year(moment) BETWEEN 1678 AND 2261) AS waktu_posting
FROM parsed
GROUP BY row_id
